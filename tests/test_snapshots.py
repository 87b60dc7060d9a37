"""Dated snapshots: exact round trip, idempotent re-runs and incremental pick-up."""

import os
import tempfile

from accrue.streaming.snapshots import read_snapshot, refresh_snapshots
from tests.frames import frame

# made-up ledger lines, including a repeated row and nulls
GL_ROWS = [
    {"posted_date": "2020-01-31", "department": "Sales", "model_line": "Travel", "account_type": "Expense",
     "debit": "10.00", "credit": None, "memo": "taxi", "src_seq": 1},
    {"posted_date": "2020-01-31", "department": "Sales", "model_line": "Travel", "account_type": "Expense",
     "debit": "10.00", "credit": None, "memo": "taxi", "src_seq": 1},
    {"posted_date": "2020-02-29", "department": None, "model_line": "Rent", "account_type": "Expense",
     "debit": None, "credit": "0.00", "memo": "bürо — long memo " * 20, "src_seq": 2},
]
MORE_ROWS = [
    {"posted_date": "2020-03-01", "department": "Ops", "model_line": "Rent", "account_type": "Asset",
     "debit": "5.00", "credit": "1.00", "memo": None, "src_seq": 3},
]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_snapshot_round_trip_rerun_and_incremental(spark):
    base = tempfile.mkdtemp(prefix="snapshots-")
    source = os.path.join(base, "source")
    store = os.path.join(base, "store")
    gl = frame(spark, "gl", GL_ROWS)
    gl.write.parquet(os.path.join(source, "gl.parquet"))

    counts = refresh_snapshots(spark, source, store, "2024-05-01", tables=["gl"]).collect()
    assert [(r["table"], r["n_rows"]) for r in counts] == [("gl", 3)]
    assert rows_of(read_snapshot(spark, store, "gl", "2024-05-01")) == rows_of(gl)

    # the same date again reads nothing new and stores nothing twice
    again = refresh_snapshots(spark, source, store, "2024-05-01", tables=["gl"]).collect()
    assert again[0]["n_rows"] == 3

    # a file landed later is picked up on the next refresh of that date
    more = frame(spark, "gl", MORE_ROWS)
    more.write.mode("append").parquet(os.path.join(source, "gl.parquet"))
    later = refresh_snapshots(spark, source, store, "2024-05-01", tables=["gl"]).collect()
    assert later[0]["n_rows"] == 4
    assert rows_of(read_snapshot(spark, store, "gl", "2024-05-01")) == rows_of(gl.unionByName(more))

    # a new date starts a full copy of its own
    fresh = refresh_snapshots(spark, source, store, "2024-05-02", tables=["gl"]).collect()
    assert fresh[0]["n_rows"] == 4
    assert read_snapshot(spark, store, "gl", "2024-05-01").count() == 4

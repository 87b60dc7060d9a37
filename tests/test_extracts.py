"""CSV extracts round-trip exactly; repeated column names become addressable."""

import datetime as dt
import os
import tempfile

import pytest

from accrue.sources.extracts import dedupe_columns, read_csv_extract, unique_names

SCHEMA = "lead_id BIGINT, stage STRING, effective_date DATE, amount DECIMAL(18,2)"


def test_malformed_csv_row_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    path = os.path.join(folder, "bad.csv")
    with open(path, "w") as f:
        f.write("lead_id,stage,effective_date,amount\n1,New,2020-01-01,1.00\nnot-a-number,New,,\n")
    with pytest.raises(Exception):
        read_csv_extract(spark, path, SCHEMA).collect()
    permissive = read_csv_extract(spark, path, SCHEMA, mode="PERMISSIVE").collect()
    assert len(permissive) == 2 and permissive[1]["lead_id"] is None


def test_unique_names():
    assert unique_names(["id", "name", "id", "id", "id_1"]) == ["id", "name", "id_2", "id_3", "id_1"]
    assert unique_names(["a", "b"]) == ["a", "b"]


def test_dedupe_columns_after_join(spark):
    left = spark.createDataFrame([("r1", "P1")], "id STRING, policy STRING")
    right = spark.createDataFrame([("r9", "P1")], "id STRING, policy STRING")
    joined = left.join(right, left["policy"] == right["policy"])
    assert joined.columns == ["id", "policy", "id", "policy"]
    renamed = dedupe_columns(joined)
    assert renamed.columns == ["id", "policy", "id_1", "policy_1"]
    assert renamed.select("id", "id_1").collect()[0] == ("r1", "r9")
    assert dedupe_columns(joined, drop=True).columns == ["id", "policy"]

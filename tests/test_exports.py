"""Landing order of exports; the records are made up."""

import json
import os

from accrue.sources.exports import land_record_exports, read_record_export


def test_files_of_unequal_size_land_in_source_order(spark, scratch_dir):
    sizes, number = {"a.json": 3, "b.json": 900, "c.json": 0, "d.json": 40}, 0
    folder = os.path.join(scratch_dir, "exports", "audits.json")
    os.makedirs(folder)
    for name, size in sizes.items():
        with open(os.path.join(folder, name), "w") as file:
            for _ in range(size):
                file.write(json.dumps({"id": "x", "fields": {"label": str(number), "audit_status": " "}}) + "\n")
                number += 1
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # several blocks per file
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 1
        rows = read_record_export(spark, folder, "audits", seq_base=100)
        got = sorted((r["src_seq"], int(r["label"]), r["audit_status"]) for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(101 + i, i, None) for i in range(number)]
    landed = land_record_exports(spark, os.path.join(scratch_dir, "exports"), os.path.join(scratch_dir, "landed"), ["audits"])
    assert [tuple(r) for r in landed.collect()] == [("audits", number)]


def test_rows_are_numbered_without_sorting_them(spark, scratch_dir, capsys):
    folder = os.path.join(scratch_dir, "audits.json")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as file:
        file.write(json.dumps({"id": "x", "fields": {"label": "L", "audit_status": "Verified"}}) + "\n")
    rows = read_record_export(spark, folder, "audits")
    rows.explain()
    plan = capsys.readouterr().out
    assert "row_number" not in plan and "SortMergeJoin" not in plan
    assert [tuple(r) for r in rows.collect()] == [("L", "Verified", 1)]

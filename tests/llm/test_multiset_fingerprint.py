"""Fingerprints: edits against plain string slicing, and the rules that sums promise."""

import hashlib

from pyspark.sql import functions as F

from accrue.llm.multiset_fingerprint import (
    EXACT_MASK, SKETCH_MODULUS, combine, edit_sensitivity, fingerprint, fingerprint_report, likeness,
)


def edits(rows):
    """Expected (n_chars, digest of the edited text) per id, for rows with different ids."""
    rows = sorted((i, t or "") for i, t in rows)
    out = {}
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        changed = text[: len(text) - cut] + following[:cut]
        out[i] = (len(text), hashlib.sha256(changed.encode()).hexdigest())
    return out


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = fingerprint_report(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in got} == edits(rows)
    assert len(got) == len(rows)
    texts = dict(rows)
    by_print = {}
    for r in got:
        assert by_print.setdefault(r["fingerprint"], texts[r["doc_id"]]) == texts[r["doc_id"]]
    assert len(by_print) == len(set(texts.values()))
    long = [r for r in got if r["n_chars"] > 1000]
    assert sum(r["near_edited"] > 0.5 for r in long) > 0.95 * len(long)
    assert sum(r["near_next"] < 0.5 for r in long) > 0.9 * len(long)


def test_odd_rows(spark):
    rows = [(5, "abcdé😀gh"), (-3, None), (9, ""), (7, "one\ntwo"), (11, "x" * 50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_chars"], r["edited_sha256"]) for r in edit_sensitivity(df).collect()}
    assert got == edits(rows)
    assert edit_sensitivity(df.where("false")).count() == 0
    repeated = df.union(df).union(spark.createDataFrame([(None, "no id")], df.schema))
    again = edit_sensitivity(repeated).collect()
    assert sorted(r["doc_id"] for r in again if r["doc_id"] is not None) == sorted(i for i, _ in rows)
    assert len(again) == len(rows) + 1
    single = edit_sensitivity(df.where("doc_id = 11")).first()
    assert single["fingerprint"] == single["edited_fingerprint"] and single["near_next"] == 1.0


def test_paragraphs_can_be_inserted_and_deleted_in_any_order(spark):
    texts = {1: "first one\nsecond two\nthird", 2: "third\nfirst one\nsecond two", 3: "first one\nthird", 4: "second two", 5: "first one\nthird\n"}
    prints = fingerprint(spark.createDataFrame(list(texts.items()), "id long, text string"), ["id"])
    got = {r["id"]: (r["exact"], r["sketch"]) for r in prints.collect()}
    assert got[1] == got[2] and len({str(v) for v in got.values()}) == 4
    pair = spark.createDataFrame([(*got[3], *got[4], *got[1])], "a array<long>, b array<long>, c array<long>, d array<long>, e array<long>, f array<long>")
    row = pair.select(
        combine(F.col("a"), F.col("c"), EXACT_MASK + 1).alias("exact"),
        combine(F.col("b"), F.col("d"), SKETCH_MODULUS).alias("sketch"),
        combine(F.col("f"), F.col("d"), SKETCH_MODULUS, -1).alias("less"),
        likeness(F.col("b"), F.col("b")).alias("same"),
    ).first()
    assert (row["exact"], row["sketch"]) == got[1]
    assert row["less"] == got[3][1] and row["same"] == 1.0

"""The stages on made-up documents: each decision takes effect and clean documents stay."""

import random

from pyspark.sql import functions as F

from accrue.llm.language_id import held_out
from corpus_pipeline import STAGES, keep_known_languages, run


def test_decisions_and_odd_rows(spark, scratch_dir, documents_schema):
    rng = random.Random(8)
    vocabulary = {"en": ["the", "house", "window", "thing", "with"], "de": ["das", "haus", "fenster", "ding", "mit"]}

    def prose(lang, count):
        return " ".join(rng.choice(vocabulary[lang]) + rng.choice(["", "s", "er", "en", "ing"]) + rng.choice("abcdefgh") for _ in range(count))

    item = prose("en", 30)
    texts = {i: (prose(lang, 80), lang) for i, lang in enumerate(["en", "de"] * 20)}
    texts |= {i: (f"Home page\n{texts[i][0]}", texts[i][1]) for i in range(12)}
    texts |= {100: (texts[20][0] + " more", None), 101: (f"{prose('en', 9)} {item}", "en"), 102: ("123", "en"), 103: (None, None), None: (prose("de", 50), None)}
    rows = [(i, text, lang, None, len(text or "")) for i, (text, lang) in texts.items()]
    docs = spark.createDataFrame(rows, documents_schema)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = {r["doc_id"]: r for r in run(spark, scratch_dir).collect()}
    assert set(got) == {*range(40), None}
    assert "home</w>" not in got[3]["decoded"] and got[None]["lang"] == "de"
    for name, stage in STAGES:
        empty = stage(spark, docs.where("false"), scratch_dir)
        assert empty.count() == 0, name
        assert name == STAGES[-1][0] or empty.columns == docs.columns, name


def test_readable_documents_stay_without_labels(spark, scratch_dir, documents_schema):
    rows = [(i, "the house with windows", None, None, 22) for i in range(20)] + [(100, "12 !?", None, None, 5), (101, None, None, None, 0)]
    docs = spark.createDataFrame(rows, documents_schema)
    got = keep_known_languages(spark, docs, scratch_dir).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in got) == [(i, None) for i in range(20)]
    labelled = docs.withColumn("lang", F.when(held_out(), "en"))
    got = {r["doc_id"]: r["lang"] for r in keep_known_languages(spark, labelled, scratch_dir).collect()}
    assert set(got) == {*range(20)} and set(got.values()) == {"en", None}


def test_further_columns_come_through(spark, scratch_dir, documents_schema):
    rows = [(i, f"the house with {i} windows", "en", None, 24) for i in range(20)]
    own = {name: F.col("doc_id") * 2 for name in ("score", "lang_pred", "n_lines", "n_dropped", "kept", "item", "h1")}
    docs = spark.createDataFrame(rows, documents_schema).withColumns(own)
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in STAGES[:-1]:
        got = stage(spark, docs, scratch_dir)
        assert got.columns == docs.columns, name
        assert all(r[c] == 2 * r["doc_id"] for r in got.collect() for c in own), name

"""Language identification by held-out accuracy, and defined results for odd rows. The short texts are made up."""

import random
import zlib

from accrue.llm.language_id import identify, language_report


def test_held_out_accuracy(spark, sf001):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = language_report(spark, sf001).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(docs)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    assert all(0 <= r["score"] <= 1 for r in got)
    tested = [r for r in got if r["held_out"] and docs[r["doc_id"]]["lang"]]
    right = sum(r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in tested)
    assert right > 0.97 * len(tested), right / len(tested)


def test_odd_rows(spark):
    words = {"en": "the house with three windows", "de": "das Haus mit drei Fenstern", "nl": "het huis met drie ramen", "xx": "qqq zzz kkk"}
    rows = [(i, f"{words[k]} {i}", k, 1.5) for i in range(200) for k in words]
    rows += [(None, "the windows", None, 1.5), (1000, None, "en", 1.5), (1001, "12 !? \n", "en", 1.5), (1002, "", None, 1.5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = identify(df).collect()
    assert len(got) == len(rows)
    assert all(r["lang_pred"] == r["lang"] for r in got if r["lang"] and r["doc_id"] < 1000)
    assert {r["doc_id"]: (r["lang_pred"], r["score"]) for r in got if (r["doc_id"] or 0) >= 1000} == {i: ("und", 0.0) for i in (1000, 1001, 1002)}
    assert [r["lang_pred"] for r in got if r["doc_id"] is None] == ["en"]
    assert identify(df.where("false")).count() == 0
    assert {r["lang_pred"] for r in identify(df.where("lang = 'de'")).collect()} == {"de", "und"} - {"und"}


def test_every_language_is_learned(spark):
    """Made-up languages, each with words of its own."""
    rng = random.Random(5)
    words = {f"x{k}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6)) for _ in range(8)] for k in range(230)}
    rows = [(i * 1000 + k, " ".join(rng.choices(own, k=20)), lang) for k, (lang, own) in enumerate(words.items()) for i in range(12)]
    got = identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    right = [r["lang"] for r in got if r["lang_pred"] == r["lang"]]
    assert len(got) == len(rows) and len(set(right)) == 230
    assert len(right) > 0.97 * len(rows), len(right) / len(rows)

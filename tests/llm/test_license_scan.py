"""Licence scans against a plain search of every position, with made-up texts."""

import os
import re

import pytest

from accrue.llm.license_scan import NOTICES, PHRASES, common_words, license_report, scan_licenses
from tests.conftest import data_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip("no such copy of the tables")
    texts = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    got = license_report(spark, source).collect()
    key = lambda row: tuple((v is None, v or 0) for v in row[:4]) + row[4:]
    assert sorted((tuple(r)[:6] for r in got), key=key) == sorted(((r["doc_id"], *expected(r["text"])) for r in texts), key=key)
    assert all(set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and (r["score"] > 0) == (r["labels"] != "") for r in got)


def test_changed_notices_and_odd_rows(spark):
    notice = NOTICES[0][0].split()
    changed = [w for i, w in enumerate(notice) if i != 6]
    changed[12] = "program"
    changed.insert(9, "natural")
    unlike = [w if i % 3 else "x" for i, w in enumerate(notice)]
    many = "filler " * 30000 + "CC-BY-NC, " * 500 + " ".join(changed)
    by_nc = next(t for t, label in NOTICES if label == "cc-by-nc")
    rows = [(1, None), (2, ""), (3, "..."), (4, " ".join(changed)), (5, " ".join(unlike)), (6, many), (7, "under the MIT license"), (7, "under the MIT license"),
            (None, "Apache License, Version 2.0"), (8, "éunder the mit license"), (9, by_nc), (10, "mit license")]
    df = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, key string")
    got = scan_licenses(df)
    assert got.columns == ["doc_id", "text", "key", "n_words", "licenses"]
    found = sorted((r["doc_id"] or 0, sorted({s["label"] for s in r["licenses"]}), sum(s["exact"] for s in r["licenses"])) for r in got.collect())
    assert found == [(0, ["apache-2"], 1), (1, [], 0), (2, [], 0), (3, [], 0), (4, ["mit"], 0), (5, [], 0), (6, ["cc-by-nc", "mit"], 500),
                     (7, ["mit"], 1), (7, ["mit"], 1), (8, [], 0), (9, ["cc-by-nc"], 0), (10, [], 0)]
    assert scan_licenses(df.where("false")).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(df, phrases=[("mit license", "mit")])


def test_common_words():
    assert [common_words(a.split(), b.split()) for a, b in [("a b c d", "a x c d"), ("a b", ""), ("a a b", "b a a"), ("a b c", "a b c")]] == [3, 0, 2, 3]

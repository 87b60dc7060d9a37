"""Passage removal against a dictionary of all windows, with made-up documents."""

import hashlib
import random
import re

from accrue.llm import passage_dedup
from accrue.llm.passage_dedup import WINDOW, drop_repeated_passages, passage_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    smallest = {}
    for i, words in texts:
        for k in range(len(words) - WINDOW + 1):
            key = tuple(words[k : k + WINDOW])
            smallest[key] = min(i, smallest.get(key, i))
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if smallest[tuple(words[k : k + WINDOW])] < i:
                gone.update(range(k, k + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in expected(rows)]
    assert sorted(tuple(r) for r in passage_report(spark, sf001).collect()) == want
    assert sum(r[2] for r in want) > 1000


def test_common_passages_and_odd_rows(spark, monkeypatch):
    rng = random.Random(2)

    def words(count):
        return " ".join(str(rng.randrange(30)) for _ in range(count))

    passage, repeated = words(60), "a b " * 60
    rows = [(i, f"{words(rng.randrange(40))} {passage} {words(5)}") for i in range(40)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, repeated), (104, repeated + "\x1c c"), (-7, passage[:-3]), (105, words(49)), (3, rows[3][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, mark int")
    for hot in (2000, 5):
        monkeypatch.setattr(passage_dedup, "HOT", hot)
        assert sorted(tuple(r) for r in drop_repeated_passages(df).collect()) == expected(rows)
    assert drop_repeated_passages(df.where("false")).count() == 0
    without_id = drop_repeated_passages(spark.createDataFrame([(None, passage), (9, passage)], "doc_id long, text string"))
    assert sorted((r["n_removed"], r["doc_id"]) for r in without_id.collect()) == [(0, 9), (60, None)]

"""Line removal against a plain count of lines, with made-up documents."""

import hashlib
from collections import Counter

from accrue.llm.line_runs import dedup_lines, line_dedup_report

WS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WS))


def expected(rows, min_docs):
    counts = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if counts[key(x)] < min_docs]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def test_matches_a_plain_count(spark):
    rows = [(i, f"Menu\nown {i % 7}\n\n  MENU\t\nÉtat {i}\nend\n") for i in range(12)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "état 1\nmenu "), (None, "menu\nx"), (7, rows[7][1])]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for min_docs in (2, 3, 13, 100):
        for batches in (1, 5):
            got = dedup_lines(df, min_docs=min_docs, batches=batches)
            assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, min_docs)


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, n_lines string, text string, key string, h1 int, __x int"
    assert dedup_lines(spark.createDataFrame([], schema)).count() == 0
    row = dedup_lines(spark.createDataFrame([(1, "a", "b\nc", "k", 5, 6)], schema)).first()
    assert (row["text"], row["n_lines"], row["n_dropped"], row["key"], row["h1"]) == ("b\nc", 2, 0, "k", 5)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in expected(rows, 10)}
    got = {r[0]: tuple(r)[1:] for r in line_dedup_report(spark, sf001).collect()}
    assert got == want
    assert sum(d for _, d, _ in want.values()) > 0

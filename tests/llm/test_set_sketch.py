"""Near-duplicate groups against all pairs compared, with made-up documents."""

import random
import re
from itertools import combinations

import numpy as np

from accrue.llm.set_sketch import REGISTERS, joint_estimate, merge, near_duplicate_report, near_duplicates, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, size):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows, size, percent):
    """Smallest id of each document's group, from every pair that shares a shingle."""
    sets = {i: shingle_set(t, size) for i, t in rows}
    holders, parent = {}, {i: i for i in sets}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in {p for ids in holders.values() for p in combinations(ids, 2)}:
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return sorted((i, len(sets[i]), root(i), root(i) == i) for i in sets)


def test_whole_table(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = expected(rows, 3, 85)
    assert sorted(tuple(r) for r in near_duplicate_report(spark, sf001).collect()) == want
    assert sum(not r[3] for r in want) > 50


def test_made_up_copies_and_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, t) for i, t in enumerate([None, "", " \n", "one", "ONE ", "one two", "One\ttwo", "é one", "É one"])]
    base = [str(rng.randrange(10**6)) for _ in range(300)]
    for i in range(120):  # a chain of documents, each a little further from the first
        base[rng.randrange(300)] = str(rng.randrange(10**6))
        rows.append((1000 - i, " ".join(base)))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, id string")
    for words, percent in ((5, 80), (3, 95)):
        got = near_duplicates(df, words, (percent, 100))
        assert sorted(tuple(r) for r in got.collect()) == expected(rows, words, percent)
    assert near_duplicates(df.where("false")).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(50)))
    rows = [(None, text), (7, text), (7, text), (3, text + " end"), (None, "alone")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["component_id"], r["kept"]) for r in got if r["n_shingles"] > 1) == [
        ("3", 3, True), ("7", 3, False), ("7", 3, False), ("None", 3, False)]
    assert [(r["component_id"], r["kept"]) for r in got if r["n_shingles"] == 1] == [(None, True)]


def test_rows_without_id_do_not_join_unlike_documents(spark):
    a, b, c = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc")
    rows = [(5, a), (9, b), (None, f"{a} end"), (None, f"{b} end"), (None, c), (None, c), (None, f"{c} end")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in got) == [
        ("5", "5", True), ("9", "9", True), ("None", "5", False), ("None", "9", False),
        ("None", "None", False), ("None", "None", False), ("None", "None", True)]


def test_estimates_and_merging():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 2**63, 30000).astype(np.uint64))
    a, b, union = values[:15000], values[3000:25000], values[:25000]
    rows = sketch([a, b, union, values[:0]])
    assert (merge(rows[0], rows[1]) == rows[2]).all() and not rows[3].any()
    found = joint_estimate(
        np.array([(rows[0] > rows[1]).sum()]), np.array([(rows[0] < rows[1]).sum()]), np.array([len(a)]), np.array([len(b)]))[0]
    assert abs(found - 12000 / 25000) < 4 * (0.25 / REGISTERS) ** 0.5

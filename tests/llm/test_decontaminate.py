"""Leaks: planted passages with replaced words are found and other texts left alone. All texts are made up."""

import random

import numpy as np

from accrue.llm.decontaminate import LEAST_WORDS, MASKS, decontaminate, find_leaks, leak_report, seeds


def test_masks_survive_two_replaced_words():
    words = np.arange(100, 113).astype(np.uint64)
    known = set(seeds(words)[0].tolist())
    for a in range(13):
        for b in range(13):
            changed = words.copy()
            changed[[a, b]] = 7
            assert known & set(seeds(changed)[0].tolist()), (a, b)
    assert all(m[0] == m[-1] == "1" for m in MASKS)


def test_masks_hit_every_leak():
    """The fewest replaced words that keep all masks from a stretch are more than a leak of that length may have."""
    span = max(map(len, MASKS))
    hit = np.zeros(1 << span, bool)  # the last words of a stretch as bits, one if they agree
    for mask in MASKS:
        hit |= np.arange(1 << span) & int(mask, 2) == int(mask, 2)
    fewest = np.full(1 << span, 1000)
    fewest[0] = 0
    needed = [0]
    for _ in range(200):
        last = np.minimum(fewest[: 1 << span - 1], fewest[1 << span - 1 :])
        fewest = np.stack([last + 1, last], axis=1).ravel()
        fewest[hit] = 1000
        needed.append(fewest.min())
    for item in range(LEAST_WORDS, 200):
        for length in range(1, item + 1):
            for replaced in range(length // 5 + 1):
                if length - replaced >= min(13, 0.8 * item):
                    assert replaced < needed[length], (item, length, replaced)


def test_short_items(spark):
    words = "a b c d e f g h i j".split()
    items = [(n, " ".join(words[:n])) for n in (1, 3, 7, 10)] + [(0, "")]
    docs = [(1, "x a b C, d e f g"), (2, "x b c d"), (3, "a b c x e f x h i j"), (4, "a b x d")]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"], r["start"]) for r in got.collect()) == [
        (1, 1, 1), (1, 3, 1), (1, 7, 1), (3, 1, 0), (3, 3, 0), (3, 10, 0), (4, 1, 0)]


def test_items_without_id(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(20)) for letter in "abcd"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    long_id = 2**60 + 1
    benchmark = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (long_id, texts[2]), (5, texts[2])], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()} == {(0, None), (1, None), (2, long_id), (2, 5)}
    assert [r["doc_id"] for r in decontaminate(docs, benchmark).collect()] == [3]


def test_planted_leaks(spark):
    rng = random.Random(4)

    def words(count):
        return [f"w{rng.randrange(500)}" for _ in range(count)]

    items = [(i, words(rng.randrange(13, 50))) for i in range(30)] + [(99, words(5))]
    docs, planted = [(1000, None), (1001, ""), (1002, "w1")], set()
    for i in range(300):
        text = words(rng.randrange(300))
        if i % 3 == 0:
            item, passage = items[i // 3 % 30]
            passage = list(passage)
            for at in rng.sample(range(len(passage)), len(passage) // 8):
                passage[at] = "other"
            at = rng.randrange(len(text) + 1)
            text[at:at] = [w.upper() + "," * (rng.random() < 0.2) for w in passage]
            planted.add((i, item))
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame([(*r, 1) for r in docs + docs[3:8]], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(200, None)], "item_id long, text string")
    leaks = find_leaks(df, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in leaks.collect()} == planted
    clean = decontaminate(df, benchmark)
    assert clean.columns == df.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in planted}
    assert find_leaks(df.where("false"), benchmark).count() == find_leaks(df, benchmark.where("false")).count() == 0


def leaks_by_hand(docs, items):
    """Pairs of document and item with a stretch that the rule accepts, from every alignment and every stretch."""
    numbers = {}
    found = set()
    gap = max((len(own) for _, own in items), default=0)
    text, owner = [-1] * gap, [None] * gap
    for doc_id, words in docs:
        text += [numbers.setdefault(w, len(numbers)) for w in words] + [-1] * gap
        owner += [doc_id] * len(words) + [None] * gap
    text = np.array(text)
    for item_id, own in items:
        if not own:
            continue
        equal = np.stack([text[at : len(text) - gap + at] == numbers.get(word, -2) for at, word in enumerate(own)])
        least = min(13, 0.8 * len(own))
        for place in np.flatnonzero(equal.sum(0) >= least):
            column = equal[:, place].tolist()
            for start in range(len(own)):
                for end in range(start + 1, len(own) + 1):
                    agreeing = sum(column[start:end])
                    if agreeing >= least and 5 * agreeing >= 4 * (end - start):
                        found.add((owner[place + column.index(True)], item_id))
    return found


def test_whole_table(spark, sf001):
    """The report names the same pairs as a search through every alignment."""
    plain = str.maketrans({c: " " for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"})

    def read(name, key):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").select(key, "text").collect()
        return [(i, (text or "").translate(plain).lower().split()) for i, text in rows]

    want = leaks_by_hand(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert want and {(r["doc_id"], r["item_id"]) for r in leak_report(spark, sf001).collect()} == want


def test_leaks_with_scattered_replacements(spark):
    """Long items of which a document has a part, with every fourth to seventh word replaced."""
    rng = random.Random(8)
    items = [(i, [f"i{i}w{k}" for k in range(rng.randrange(8, 60))]) for i in range(20)]
    docs = []
    for i in range(400):
        own = items[i % 20][1]
        start = rng.randrange(len(own) - 7)
        part, every = own[start : start + rng.randrange(8, 40)], rng.randrange(4, 8)
        docs.append((i, ["x"] * rng.randrange(3) + ["other" if k % every == every - 1 else w for k, w in enumerate(part)]))
    want = leaks_by_hand(docs, items)
    got = find_leaks(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string"),
    )
    assert 50 < len(want) < 350
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_phrase_that_everything_has(spark):
    """A phrase in every document and every item pairs them all, but only real leaks are reported."""
    phrase = "all of them have these six words"
    items = [(i, f"{phrase} " + " ".join(f"i{i}w{k}" for k in range(12))) for i in range(200)]
    docs = [(i, "long " * 5000 + phrase + f" d{i}") for i in range(50)] + [(99, items[7][1])]
    got = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in got.collect()] == [(99, 7, 0, 19)]

"""Token alignment against encoding every text whole, token by token."""

import hashlib
import os
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from accrue.llm.token_alignment import BLOCK, PLACE_BITS, align_tokens, alignment_report, byte_level_bytes, pack, unpack
from tests.conftest import data_root

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(rows):
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    as_byte = byte_level_bytes()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found, holders = [], Counter()
    for doc_id, text in rows:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spans = []
        for ids, token_bytes in ((a, [bytes(as_byte[c] for c in first.id_to_token(i)) for i in a]), (b, [piece(i) for i in b])):
            ends = np.cumsum([len(t) for t in token_bytes]).tolist()
            spans.append([(e - len(t), e, i) for t, e, i in zip(token_bytes, ends, ids)])
            if text and b"".join(token_bytes) != f" {text}".encode():
                a = b = []
        if not a:
            found.append((doc_id, 0, 0, 0, [], ""))
            continue
        links, j = [], 0
        for start, end, i in spans[0]:
            while spans[1][j][1] <= start:
                j += 1
            k = j
            while k < len(spans[1]) and spans[1][k][0] < end:
                links.append((i, spans[1][k][2]))
                k += 1
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [([], []) for _ in common]
        for side in (0, 1):
            for start, _, i in spans[side]:
                groups[bisect_right(common, start)][side].append(str(i))
        written = ";".join("|".join(map(",".join, group)) for group in groups)
        holders.update(set(links))
        found.append((doc_id, len(a), len(b), len(common), links, hashlib.sha256(written.encode()).hexdigest()))
    highest = {}
    for (i, _), n in holders.items():
        highest[i] = max(n, highest.get(i, 0))
    return [(d, a, b, g, len(x), sum(holders[p] == highest[p[0]] for p in x), sum(holders[p] for p in x), h) for d, a, b, g, x, h in found]


def same(got, want):
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip("no such copy of the tables")
    rows = [tuple(r) for r in spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()]
    same(alignment_report(spark, source).collect(), expected(rows))


def test_odd_texts(spark):
    texts = [None, "", " ", "  two  spaces   here ", "line\n\n next\t tab \n", "<|endoftext|> </s> <s><unk>", "a▁b c", "a b  c 　 d", "é日本語 👍🏽 x", "\x1c \x00 y",
             "don't  'll '", "x" * 3000, "word " * 20000, "same", "same"]
    rows = [(i if i % 5 else None, t) for i, t in enumerate(texts, 1)] + [(99, "same"), (99, "same")]
    df = spark.createDataFrame([(i, t, "mine") for i, t in rows], "doc_id long, text string, pair string").repartition(3)
    same(align_tokens(df, *FILES).collect(), expected(rows))
    assert align_tokens(df.where("false"), *FILES).count() == 0


def test_bitmaps_hold_every_posting():
    rng = np.random.default_rng(2)
    postings = np.unique(np.r_[rng.integers(0, 50 << PLACE_BITS, 3000), rng.choice(BLOCK, 9000, replace=False)])
    times = rng.integers(1, 9, len(postings))
    rows = pack(postings, times)
    places = unpack(rows["bits"], np.array(rows["docs"]))
    keys = np.repeat(np.array(rows["pair"]) << PLACE_BITS, rows["docs"]) | places
    weights = np.repeat([1 << max(p - 1, 0) for p in rows["plane"]], rows["docs"])
    names, group = np.unique(keys, return_inverse=True)
    assert (names == postings).all() and (np.bincount(group, weights) == times).all()

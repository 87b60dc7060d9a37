"""The encoder against the tokenizers library, with made-up texts."""

import hashlib
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from accrue.llm.word_bpe import WordBpe, bpe_report, decode_ids, encode_texts, round_trip
from accrue.llm.word_cache import column_slices

ODD = [
    "", " ", "<|endoftext|>Hi <|ENDOFTEXT|> x<|startoftext|>", "ΑΣ ΟΔΟΣ'S I'll won't 123 ½ Ⅷ İstanbul",
    "a\x1cb \x1f\x85x\xa0y​z　w", "aaaaaaa bbbb -------- ______ 日本語の文章です。", "é Å ﬁ \u0000 \U0001f600", "q" * 5000,
]


@pytest.fixture(scope="module")
def files():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def both(files):
    library = Tokenizer.from_file(files)
    library.no_truncation()
    library.no_padding()
    return WordBpe.from_file(files), library


def test_odd_texts(both):
    own, library = both
    for text, ids in zip(ODD, own.encode(ODD)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want, text
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False), text


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs", "Cn", "Co"]), max_size=60))
def test_any_text(both, text):
    own, library = both
    assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_forgetting_words_changes_nothing(both, monkeypatch):
    own, _ = both
    want = [x.tolist() for x in own.encode(["one two three", "two"])]
    monkeypatch.setattr("accrue.llm.word_cache.MOST_WORDS", 0)
    assert [x.tolist() for x in own.encode(["one two three", "two"])] == want


def test_only_one_run_of_a_large_batch_becomes_python_values(monkeypatch):
    monkeypatch.setattr("accrue.llm.word_cache.MOST_CHARS", 5_000)
    texts = ["x" * 1000 + str(i) for i in range(2_000)] + [None, "", "é" * 9_000]
    batch = pa.RecordBatch.from_pydict({"i": range(len(texts)), "text": texts})
    tracemalloc.start()
    seen = 0
    for rows, part in column_slices(batch, "text"):
        assert rows.column("i").to_pylist() == [*range(seen, seen + len(part))] and part == texts[seen : seen + len(part)]
        seen += len(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert seen == len(texts) and peak < 500_000  # all texts take 2 MB


def test_whole_table(spark, sf001, both):
    _, library = both
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: r for r in bpe_report(spark, sf001).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        row = got[doc_id]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_empty_table_nulls_and_clashing_columns(spark, files):
    schema = "doc_id long, text string, ids string, decoded int"
    assert round_trip(spark.createDataFrame([], schema), files).count() == 0
    rows = round_trip(spark.createDataFrame([(1, None, "x", 2), (1, None, "x", 2), (None, "a", "x", 2)], schema), files).collect()
    assert [(r["doc_id"], bytes(r["ids"]) == b"", r["decoded"]) for r in rows] == [(1, True, ""), (1, True, ""), (None, False, "a</w>")]
    steps = decode_ids(encode_texts(spark.createDataFrame([(3, "Two words")], "doc_id long, text string"), files), files)
    assert steps.first()["decoded"] == "two</w> words</w>"

"""Token records: exact round trips, broken frames and odd rows, with made-up texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from accrue.llm.shared import work_folder
from accrue.llm.token_records import LibraryEncoder, pack, read_records, token_record_report, unpack, write_records


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    start, out = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_frames():
    ids = np.array([1, 2, 70000], np.uint32)
    record = pack(-5, ids)
    doc_id, back, end = unpack(memoryview(record), 0)
    assert (doc_id, back.tolist(), end) == (-5, ids.tolist(), len(record))
    for at in (0, 9, 15, len(record) - 1):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            unpack(memoryview(bytes(broken)), 0)


def test_words_that_differ_in_case_and_closing_signs_are_encoded_once(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read())
    encoder.encode(["house, House. HOUSE house"])
    assert sorted(encoder.cache.table) == [",", ".", "house"]
    library = Tokenizer.from_file(vocabulary)
    library.no_truncation()
    odd = [
        "<|ENDOFTEXT|>, Hi <|endoftext|>. x", "(Foo), \"bar\". a, , b. . c_, 1, 2. d", "ΑΣ, ΟΔΟΣ. J\u030c, İ. x", "É, ß. ÷, µ. ª, \x85y, \x1cz. ",
        "\x01 a\x01b, \x01", "\u0300x, \u0338 a. B,\nC.\tD", "one, two. " * 40,
    ]
    for text, ids in zip(odd, encoder.encode(odd)):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_whole_table(spark, sf001, vocabulary):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    got = sorted(tuple(r) for r in token_record_report(spark, sf001).collect())
    assert got == expected(rows, vocabulary)


def test_odd_rows(spark, vocabulary):
    rows = [(5, "one two"), (-1, None), (None, "x"), (9, ""), (11, "<|endoftext|> END"), (5, "one two"), (70, "word " * 3000)]
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, id int")
    back = read_records(write_records(df, work_folder(spark, "test"), vocabulary, end_id=1), records_per_read=3).collect()
    got = [(r["doc_id"], r["start"], r["n_tokens"], zlib.crc32(r["ids"])) for r in back]
    assert sorted(got, key=lambda r: r[1]) == expected(rows, vocabulary)
    empty = write_records(df.where("false"), work_folder(spark, "test"), vocabulary, end_id=1)
    assert read_records(empty).count() == 0

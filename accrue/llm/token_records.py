"""Token sequences as length-delimited binary records with a separate offset index.

Each record of a ``.tokens`` file frames one document:

    length      8 bytes, little-endian
    checksum    4 bytes, masked CRC-32 of the length bytes
    data        ``length`` bytes: document id (8), bytes per token id (1), token ids
    checksum    4 bytes, masked CRC-32 of the data

A checksum is masked (rotated by 15 bits, plus a constant) so that checksums of data which
itself holds checksums stay sound. The ``.index`` file beside it has 16 bytes per record: where
it starts in the file, and how many token ids the file has before it. A reader that shuffles
seeks to any record by its number; one that reads on checks every frame.

Files follow ascending document id: file by file, and within each file. Every writing task
names its own files, and the manifest lists those of the tasks that ended well, so files that a
lost executor left behind are never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accrue.llm.shared import read_table, work_folder
from accrue.llm.store import open_input, open_output
from accrue.llm.word_bpe import space_split
from accrue.llm.word_cache import WordCache, column_slices

MASK = 0xA282EAD8
NO_ID = -(1 << 63)
MARK = "\x01"
# The sign comes first, since a search for a fixed start is fast.
COMMAS, STOPS = re.compile(r", (?<=[a-zß-öø-ÿ], )"), re.compile(r"\. (?<=[a-zß-öø-ÿ]\. )")
INDEX = np.dtype([("offset", "<u8"), ("tokens", "<u8")])


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + MASK) & 0xFFFFFFFF


def pack(doc_id: int, ids: np.ndarray) -> bytes:
    """One framed record; ids take two bytes each if all of them fit."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    data = doc_id.to_bytes(8, "little", signed=True) + bytes([width]) + ids.astype(f"<u{width}").tobytes()
    length = len(data).to_bytes(8, "little")
    return b"".join([length, masked_checksum(length).to_bytes(4, "little"), data, masked_checksum(data).to_bytes(4, "little")])


def unpack(buffer: memoryview, at: int) -> tuple[int, np.ndarray, int]:
    """Document id, token ids and end of the record at a position; broken frames raise ValueError."""
    length = bytes(buffer[at : at + 8])
    size = int.from_bytes(length, "little")
    data = buffer[at + 12 : at + 12 + size]
    sums = int.from_bytes(buffer[at + 8 : at + 12], "little"), int.from_bytes(buffer[at + 12 + size : at + 16 + size], "little")
    if sums != (masked_checksum(length), masked_checksum(data)):
        raise ValueError(f"broken record at byte {at}")
    return int.from_bytes(data[:8], "little", signed=True), np.frombuffer(data[9:], f"<u{data[8]}"), at + 16 + size


class LibraryEncoder:
    """Encodes with the tokenizers library, new words only.

    For vocabularies that drop white space and never join words across it, the ids of a
    text are those of its words, so a word that was seen before need not be encoded again.
    If the vocabulary also ignores case and parts letters from signs, "Word," is looked up
    as "word" and ",".
    """

    def __init__(self, tokenizer_json: str):
        self.spec = tokenizer_json
        self.cache: WordCache | None = None

    def __getstate__(self) -> dict:
        return {"spec": self.spec, "cache": None}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.cache is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
            from tokenizers import Tokenizer

            library = Tokenizer.from_str(self.spec)
            library.no_truncation()
            library.no_padding()

            def ids_of(texts: list[str]) -> list[list[int]]:
                return [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]

            added = [t.content.lower() for t in library.get_added_tokens_decoder().values()]
            plain, parted, mark = ids_of(["Ab, É. Cd", "ab , é . cd", MARK])

            def split(text: str) -> list[str]:
                return space_split(part_signs(text, added) if plain == parted else text)

            def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
                # The library takes several words at once faster than each alone; a mark closes each word.
                groups = [f" {MARK} ".join(words[i : i + 16]) + f" {MARK}" for i in range(0, len(words), 16)]
                ids = np.fromiter(chain.from_iterable(ids_of(groups)), np.uint32)
                ends = np.flatnonzero(np.isin(ids, mark))
                if len(mark) == 1 and len(ends) == len(words):
                    return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
                found = ids_of(words)  # some word has the mark itself
                return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

            self.cache = WordCache(split, encode_words, most_words=800_000)
        return self.cache.encode(texts)


def part_signs(text: str, added: list[str]) -> str:
    """A text in lower case, with a space before commas and full stops that end a word.

    Texts beyond Latin-1, where lower case depends on the letters around, and those with something
    like one of the ``added`` tokens stay as they are.
    """
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    lower = text.lower()
    if any(token in lower for token in added):
        return text
    return STOPS.sub(" . ", COMMAS.sub(" , ", lower))


def write_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every document, append ``end_id`` and write the records; returns the manifest.

    A null text is empty, a null id sorts first, and repeated rows are written as often as
    they occur. The manifest has one row per file: ``file_no`` in id order, ``path``,
    ``n_records`` and ``n_tokens``; it is kept in the folder as well.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = spark.sparkContext.broadcast(LibraryEncoder(file.read()))  # bounded by the vocabulary
    end = np.array([end_id], np.uint32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}"
        offset = tokens = records = 0
        with open_output(f"{path}.tokens") as data, open_output(f"{path}.index") as index:
            for batch in batches:
                for rows, part in column_slices(batch, "body"):
                    entries = np.empty(len(part), INDEX)
                    for i, (doc_id, ids) in enumerate(zip(rows.column("id").to_pylist(), encoder.value.encode(part))):
                        record = pack(doc_id, np.concatenate([ids, end]))
                        entries[i] = offset, tokens
                        offset, tokens = offset + len(record), tokens + len(ids) + 1
                        data.write(record)
                    records += len(part)
                    index.write(entries.tobytes())
        file_no = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.RecordBatch.from_pydict({"file_no": file_no, "path": [path], "n_records": [records], "n_tokens": [tokens]})

    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")
    )
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    manifest = ordered.mapInArrow(write, "file_no int, path string, n_records long, n_tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_records(manifest: DataFrame, records_per_read: int = 4096) -> DataFrame:
    """Read records back through the index: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the token ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit integers. Each task reads runs of ``records_per_read``
    records, so large files are shared out.
    """
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    starts = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    first = F.sequence(F.lit(0).cast("long"), F.col("n_records") - 1, F.lit(records_per_read).cast("long"))
    runs = starts.where("n_records > 0").select("path", "start", F.explode(first).alias("first"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, first in batch.itertuples(index=False):
                with open_input(f"{path}.index") as file:
                    file.seek(first * INDEX.itemsize)
                    index = np.frombuffer(file.read((records_per_read + 1) * INDEX.itemsize), INDEX)
                with open_input(f"{path}.tokens") as file:
                    ends = np.append(index["offset"][1:], file.size() if len(index) <= records_per_read else 0)
                    rows, size = [], 0
                    for entry, end in zip(index[:records_per_read], ends):
                        file.seek(int(entry["offset"]))
                        doc_id, ids, _ = unpack(memoryview(file.read(int(end) - int(entry["offset"]))), 0)
                        rows.append((None if doc_id == NO_ID else doc_id, start + int(entry["tokens"]), len(ids), ids.astype("<u4").tobytes()))
                        size += len(ids)
                        if size > 4_000_000:
                            yield _frame(rows)
                            rows, size = [], 0
                    yield _frame(rows)

    spread = runs.repartition(max(1, runs.count()))
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids"]).astype({"doc_id": "Int64"})


def token_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token records, each closed by id 1, and describe what is read back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, source_dir, "documents")
    manifest = write_records(documents, work_folder(spark, "token-records"), vocabulary, end_id=1)
    return read_records(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

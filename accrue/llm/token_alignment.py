"""How the tokens of two vocabularies line up, and how common each pairing is in the whole corpus.

Every text is encoded with both vocabularies. A token of one is linked to each token of the other
whose bytes it overlaps. The corpus is then turned round: each linked pair of ids has a compressed
bitmap of the documents that hold it, in blocks of ``BLOCK`` documents, and further bitmaps (planes)
with the binary digits of how often. Counting the bits of a pair's bitmaps gives its documents; going
through the bitmaps once more, block by block, brings the counts back to the documents.

No token crosses the space before a word in either vocabulary, so each different word is encoded and
aligned once, and texts are put together from their words.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accrue.llm.shared import read_table, work_folder
from accrue.llm.word_cache import WordTable, slices

PLACE_BITS = 14
BLOCK = 1 << PLACE_BITS  # documents
MOST_POSTINGS, MOST_WORDS = 4_000_000, 400_000
# Before a single space and after anything but a space: there, neither vocabulary joins what stands on both sides.
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else the next after U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    return values[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


class Aligner:
    """Aligned tokens of texts; each word is looked up in a bounded table before it is encoded."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.files, self.table = (byte_level, pieces), None

    def __getstate__(self) -> dict:
        return {"files": self.files, "table": None}

    def load(self) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(self.files[0]), SentencePieceProcessor(model_proto=self.files[1])
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True  # their strings in a text are ordinary text
        as_byte = byte_level_bytes()
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes = (
            [bytes(as_byte[c] for c in t) if all(c in as_byte for c in t) else t.encode() for t in tokens],
            [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
        )
        self.lengths = [np.array([*map(len, b)], np.int64) for b in self.bytes]
        self.names = [f"{i}{end}" for i in range(len(tokens)) for end in ",|"] + [f"{i}{end}" for i in range(len(pieces)) for end in ",;"]
        self.forget()

    def forget(self) -> None:
        self.table, self.groups = WordTable(), []
        self.counts, self.sound = np.empty((0, 4), np.int64), np.empty(0, bool)
        self.pairs, self.starts = np.empty(0, np.int64), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode and align new words, each with the space before it."""
        encoded = [e.ids for e in self.first.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)], self.second.encode(words, num_threads=1)
        sound = np.ones(len(words), bool)
        for ids, table in zip(encoded, self.bytes):
            sound &= [b"".join(map(table.__getitem__, own)) == f" {word}".encode() for own, word in zip(ids, words)]
        sizes, ends, tokens = [], [], []
        for ids, lengths in zip(encoded, self.lengths):
            own = [i if good else () for i, good in zip(ids, sound.tolist())]
            sizes.append(np.fromiter(map(len, own), np.int64, len(own)))
            tokens.append(np.fromiter((i for ids in own for i in ids), np.int64, sizes[-1].sum()))
            ends.append(np.cumsum(lengths[tokens[-1]]))
        common, either = np.intersect1d(*ends, assume_unique=True), np.union1d(*ends)
        of_word = np.repeat(np.arange(len(words)), sizes[0])
        link_a, link_b = (np.searchsorted(e, either) for e in ends)
        count = lambda places: np.bincount(of_word[places], minlength=len(words))
        counts = np.stack([*sizes, count(np.searchsorted(ends[0], common)), count(link_a)], axis=1)

        # Tokens in writing order: those of the first vocabulary in a group, then those of the second.
        upto_a, upto_b = (np.searchsorted(e, common, "right") for e in ends)
        group_a, group_b = (np.searchsorted(common, e) for e in ends)
        written = np.empty(len(tokens[0]) + len(tokens[1]), np.int64)
        written[np.arange(len(group_a)) + np.r_[0, upto_b][group_a]] = 2 * tokens[0] + np.isin(ends[0], common, assume_unique=True)
        written[np.arange(len(group_b)) + upto_a[group_b]] = 2 * (len(self.bytes[0]) + tokens[1]) + np.isin(ends[1], common, assume_unique=True)
        names, at = [*map(self.names.__getitem__, written.tolist())], 0
        for size in (sizes[0] + sizes[1]).tolist():
            self.groups.append("".join(names[at : at + size]))
            at += size
        self.starts = np.r_[self.starts, len(self.pairs) + np.cumsum(counts[:, 3]) - counts[:, 3]]
        self.pairs = np.r_[self.pairs, tokens[0][link_a] * len(self.bytes[1]) + tokens[1][link_b]]
        self.counts, self.sound = np.concatenate([self.counts, counts]), np.r_[self.sound, sound]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """``COUNTS`` and the hash of the token groups of each text; then all linked pairs, and the text of each."""
        if self.table is None:
            self.load()
        if len(self.table) > MOST_WORDS:
            self.forget()
        places = [np.array([*map(self.table.__getitem__, WORD_START.split(t))] if t else [], np.int64) for t in texts]
        if new := self.table.new:
            self.table.new = []
            self.learn(new)
        places = [p if self.sound[p].all() else p[:0] for p in places]
        counts = np.array([self.counts[p].sum(0) for p in places], np.int64).reshape(-1, 4)
        hashes = [hashlib.sha256("".join(map(self.groups.__getitem__, p.tolist()))[:-1].encode()).hexdigest() if len(p) else "" for p in places]
        flat = np.concatenate([*places, np.empty(0, np.int64)])
        return counts, hashes, gather(self.pairs, self.starts[flat], self.counts[flat, 3]), np.repeat(np.arange(len(texts)), counts[:, 3])


def pack(postings: np.ndarray, times: np.ndarray) -> dict[str, list]:
    """Bitmaps of one block from sorted postings (pair, then place) and how often each occurs.

    Plane 0 holds every document of a pair, plane ``i`` those whose number of further links has binary
    digit ``i - 1``. A bitmap with few bits is kept as a list of 16-bit places, whichever is shorter.
    """
    rows: dict[str, list] = {"pair": [], "plane": [], "docs": [], "bits": []}
    for plane in range(1 + int(times.max(initial=1) - 1).bit_length()):
        own = postings if plane == 0 else postings[(times - 1) >> (plane - 1) & 1 == 1]
        pairs, starts, sizes = np.unique(own >> PLACE_BITS, return_index=True, return_counts=True)
        places = (own & (BLOCK - 1)).astype(np.uint16)
        data = places.tobytes()
        for start, size in zip(starts.tolist(), sizes.tolist()):
            if size <= BLOCK // 16:
                rows["bits"].append(data[2 * start : 2 * (start + size)])
            else:
                rows["bits"].append(np.packbits(np.bincount(places[start : start + size], minlength=BLOCK).astype(bool)).tobytes())
        rows["pair"] += pairs.tolist()
        rows["plane"] += [plane] * len(pairs)
        rows["docs"] += sizes.tolist()
    return rows


def unpack(bits: list[bytes], docs: np.ndarray) -> np.ndarray:
    """The places of all bitmaps, one after another."""
    lists = [b if n <= BLOCK // 16 else np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))).astype(np.uint16).tobytes() for b, n in zip(bits, docs.tolist())]
    return np.frombuffer(b"".join(lists), np.uint16).astype(np.int64)


def inverted(docs: DataFrame, aligner: Aligner, folder: str, id_col: str, text_col: str) -> DataFrame:
    """Rows of documents and rows of pair bitmaps, written together so that both number the documents alike."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)  # bounded by the vocabularies
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([*StructType.fromDDL("block long, place long"), rows.schema["id"], *StructType.fromDDL(
        "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pair long, plane long, docs long, bits binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        number, waiting, held = 0, [], 0

        def made(block: int, columns: dict) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            columns |= {"block": [first + block] * size}
            types = batch.schema.field("id").type
            kinds = {"id": types, "groups_sha256": pa.string(), "bits": pa.binary()}
            return pa.RecordBatch.from_pydict({n: pa.array(columns[n], kinds.get(n, pa.int64())) if n in columns else pa.nulls(size, kinds.get(n, pa.int64())) for n in schema.names})

        def bitmaps(block: int) -> pa.RecordBatch:
            postings, times = (np.concatenate(x) for x in zip(*waiting))
            order = np.argsort(postings, kind="stable")
            waiting.clear()
            return made(block, pack(postings[order], times[order]))

        for batch in batches:
            ids = batch.column("id")
            for part in slices(batch.column("text").to_pylist()):
                while part:
                    block, place = divmod(number, BLOCK)
                    some, part = part[: BLOCK - place], part[BLOCK - place :]
                    counts, hashes, pairs, owner = shared.value.align(some)
                    own, ids = ids[: len(some)], ids[len(some) :]
                    yield made(block, {"place": np.arange(place, place + len(some)), "id": own, "groups_sha256": hashes} | dict(zip(COUNTS, counts.T)))
                    waiting.append(np.unique(pairs << PLACE_BITS | owner + place, return_counts=True))
                    held += len(waiting[-1][0])
                    number += len(some)
                    if held > MOST_POSTINGS or number % BLOCK == 0:
                        yield bitmaps(block)
                        held = 0
        if waiting:
            yield bitmaps(number // BLOCK)

    rows.mapInArrow(run, schema).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def returned(bitmaps: DataFrame) -> DataFrame:
    """Per document (``block``, ``place``) the sums over its links of ``count`` and ``best`` (0 or 1) of their pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}  # the blocks of one partition
        for batch in batches:
            block, plane, docs, count, best = (batch.column(n).to_numpy() for n in ["block", "plane", "docs", "count", "best"])
            places = unpack(batch.column("bits").to_pylist(), docs)
            times = np.where(plane > 0, 1 << np.maximum(plane - 1, 0), 1)
            names, own = np.unique(block, return_inverse=True)
            batch_sums = np.zeros((2, len(names) * BLOCK), np.int64)
            at = np.repeat(own, docs) * BLOCK + places
            np.add.at(batch_sums[0], at, np.repeat(times * count, docs))
            np.add.at(batch_sums[1], at, np.repeat(times * best, docs))
            for i, name in enumerate(names.tolist()):
                more = batch_sums[:, i * BLOCK : (i + 1) * BLOCK]
                sums[name] = sums[name] + more if name in sums else more.copy()
        for name, (count, best) in sums.items():
            place = np.flatnonzero(count)
            yield pa.RecordBatch.from_pydict({"block": np.full(len(place), name), "place": place, "count_sum": count[place], "n_best": best[place]})

    return bitmaps.repartition("block").mapInArrow(run, "block long, place long, count_sum long, n_best long")


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: tokens, groups and links of both vocabularies, and how common its links are.

    ``byte_level_file`` is a byte-level BPE vocabulary (JSON), ``piece_file`` a SentencePiece model. Both
    encode a space and the text. ``n_groups`` counts the parts into which common token ends cut it,
    ``n_links`` the overlapping pairs of tokens. The count of a pair of ids is the number of documents
    that hold it; ``count_sum`` adds it up over the links, and ``n_best`` counts links whose first id has
    no pair with a higher count.

    A text that is null, empty or not restored by the bytes of its tokens has zeros and an empty hash.
    Repeated rows count as documents of their own, rows without an id too. Other columns are left out.
    """
    with open(byte_level_file, encoding="utf-8") as file, open(piece_file, "rb") as model:
        aligner = Aligner(file.read(), model.read())
    spark = docs.sparkSession
    rows = inverted(docs, aligner, work_folder(spark, "alignment"), id_col, text_col)
    aligner.load()
    bitmaps = rows.where("pair is not null").select("block", "pair", "plane", "docs", "bits")
    counts = bitmaps.where("plane = 0").groupBy("pair").agg(F.sum("docs").alias("count"))
    first_id = F.expr(f"pair div {len(aligner.bytes[1])}")
    highest = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("highest"))
    scored = counts.join(F.broadcast(highest), first_id == F.col("first_id"))  # a row per id of the vocabulary
    scored = scored.select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))
    sums = returned(bitmaps.join(scored, "pair").select("block", "plane", "docs", "bits", "count", "best"))
    own = rows.where("pair is null").select("block", "place", F.col("id").alias(id_col), *COUNTS, "groups_sha256")
    return own.join(sums, ["block", "place"], "left").select(
        id_col, *COUNTS, F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )


def alignment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, aligned with the vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

"""Byte-pair encoding with word ends, in batched numpy merge rounds.

The vocabulary is a ``tokenizer.json`` file whose text rules are: NFC, lower case, white
space dropped, words split into letters, single digits and other signs, and the bytes of a
word merged pair by pair with an end mark on the last one. Encoding gives the same ids as
the ``tokenizers`` library does for that file, without its code. Only characters that
Unicode has not assigned yet, or that the two sides' character tables do not both know,
may be split in another way.

The symbols of all new words of a batch lie in one flat array. A round looks up every
neighbouring pair by binary search over the sorted pair keys, finds the lowest rank within
each word, and merges those pairs of all words at once. Words without a pair to merge leave
the array. Encoded words are remembered within a bounded table, since most words repeat.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.columns import map_column
from accrue.llm.shared import read_table, sha256_hex
from accrue.llm.word_cache import WordCache

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Unicode white space. Python's str.split() also splits at the four separators FS to US, which are signs here.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it can be printed, else the next one from 256 up."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def space_split(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return [w for w in SPACES.split(text) if w] if SEPARATORS.search(text) else text.split()


class WordBpe:
    """A vocabulary with its merge rules; ``encode`` and ``decode`` work on lists."""

    def __init__(self, spec: dict):
        model, self.end = spec["model"], spec["model"]["end_of_word_suffix"]
        vocab = model["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = np.full(max([*vocab.values(), *self.added.values()]) + 1, None, dtype=object)
        for token, i in [*vocab.items(), *self.added.items()]:
            self.strings[i] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.final = np.array([vocab[c + self.end] for c in letters], np.int64)
        self.width = len(self.strings)
        pairs = np.array([vocab[a] * self.width + vocab[b] for a, b in model["merges"]], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.made = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.words = WordCache(self._words, self._encode_words)

    @classmethod
    def from_file(cls, path: str) -> WordBpe:
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all non-empty words in one array, and how many each word has."""
        none = len(self.ranks)
        data, sizes = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
        symbols, owner = self.inner[data], np.repeat(np.arange(len(words)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.final[data[ends]]
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            pair = np.r_[symbols[:-1] * self.width + symbols[1:], -1]
            pair[starts[1:] - 1] = -1
            at = np.minimum(np.searchsorted(self.pairs, pair), none - 1)
            rank = np.where(self.pairs[at] == pair, self.ranks[at], none)
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(symbols)]))
            over = best == none
            finished.append((owner[over], symbols[over]))
            chosen = np.flatnonzero((rank == best) & ~over)
            # In a run of equal symbols, every second pair merges, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(chosen) != 1]) if len(chosen) else chosen
            place = np.arange(len(chosen)) - np.repeat(run, np.diff(np.r_[run, len(chosen)]))
            chosen = chosen[place % 2 == 0]
            symbols[chosen] = self.made[rank[chosen]]
            keep = ~over
            keep[chosen + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([o for o, _ in finished] or [np.empty(0, np.int64)])
        ids = np.concatenate([s for _, s in finished] or [np.empty(0, np.int64)])
        return ids[np.argsort(owner, kind="stable")].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def _words(self, text: str) -> list[str]:
        """The parts of a text between white space, normalised; added tokens get a leading space."""
        if self.split_added and self.split_added.search(text):
            parts = self.split_added.split(text)
            return [w for i, part in enumerate(parts) for w in ([f" {part}"] if i % 2 else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        text = text.replace("Σ", "σ").lower()  # lower() alone would make a final sigma of it
        return space_split(text)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [[] if w[0] == " " else PIECES.findall(w) for w in words]
        ids, sizes = self.merge([p.encode() for own in pieces for p in own])
        owner = np.repeat(np.arange(len(words)), [len(own) for own in pieces])
        total = np.bincount(owner, weights=sizes, minlength=len(words)).astype(np.int64)
        if special := [i for i, w in enumerate(words) if w[0] == " "]:
            ids = np.insert(ids, np.cumsum(total)[special], [self.added[words[i][1:]] for i in special])
            total[special] = 1
        return ids, total

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return self.words.encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens joined by spaces, as a file without a decoder asks for; unknown ids are left out."""
        return " ".join(t for t in self.strings[ids[ids < self.width]].tolist() if t is not None)


def _packed(found: list[np.ndarray]) -> list[bytes]:
    return [ids.astype("<u4").tobytes() for ids in found]


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``: token ids as little-endian unsigned 32-bit integers, none for a null text."""
    model = docs.sparkSession.sparkContext.broadcast(WordBpe.from_file(tokenizer_file))  # bounded by the vocabulary
    return map_column(docs, text_col, {"ids": "binary"}, lambda texts: [_packed(model.value.encode([t or "" for t in texts]))])


def decode_ids(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``: the text of token ids in the form ``encode_texts`` returns."""
    model = docs.sparkSession.sparkContext.broadcast(WordBpe.from_file(tokenizer_file))
    return map_column(docs, ids_col, {"decoded": "string"}, lambda all_ids: [[model.value.decode(np.frombuffer(x or b"", "<u4")) for x in all_ids]])


def round_trip(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the ``decoded`` text, in one pass; they replace columns of these names."""
    model = docs.sparkSession.sparkContext.broadcast(WordBpe.from_file(tokenizer_file))

    def both(texts: list[str | None]) -> list[list]:
        found = model.value.encode([t or "" for t in texts])
        return [_packed(found), [model.value.decode(ids) for ids in found]]

    return map_column(docs, text_col, {"ids": "binary", "decoded": "string"}, both)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text decoded from them."""
    return round_trip(docs.select("doc_id", "text"), tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        sha256_hex(F.col("decoded")).alias("decoded_sha256"),
    )


def bpe_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token digests of all documents, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

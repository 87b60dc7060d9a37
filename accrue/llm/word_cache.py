"""Token ids of repeated words, looked up in a bounded table instead of encoded again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MOST_WORDS, MOST_CHARS = 400_000, 2_000_000


class WordTable(dict):
    """Word to position; a word asked for the first time gets the next position and is noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place


class WordCache:
    """Encodes texts word by word, for vocabularies whose tokens never span two words.

    ``split`` turns a text into words; ``encode`` turns new words into their ids, in one
    array, and how many each word has. The table is emptied when it holds ``most_words``, by
    default ``MOST_WORDS``; a slow ``encode`` is worth a larger one.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        most_words: int | None = None,
    ):
        self.split, self.encode_words, self.most_words = split, encode, most_words
        self.forget()

    def forget(self) -> None:
        self.table = WordTable()
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.table) > (self.most_words or MOST_WORDS):
            self.forget()
        places = [np.fromiter(map(self.table.__getitem__, words := self.split(t)), np.int64, len(words)) for t in texts]
        if new := self.table.new:
            self.table.new = []
            ids, sizes = self.encode_words(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        found = []
        for place in places:
            sizes = self.sizes[place]
            shift = np.repeat(self.starts[place] - np.cumsum(sizes) + sizes, sizes)
            found.append(self.ids[shift + np.arange(len(shift))])
        return found


def spans(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of runs of items of about ``MOST_CHARS`` in total size, or one larger item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > MOST_CHARS:
            yield start, i
            start, total = i, 0
        total += size
    yield start, len(sizes)


def slices(texts: list) -> Iterator[list]:
    """Runs of texts of about ``MOST_CHARS`` letters, or one longer text, so that memory stays bounded."""
    for start, end in spans([len(text or "") for text in texts]):
        yield texts[start:end]


def column_slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Runs of rows as in ``slices``, by bytes, with their values of one column; only one run is turned into Python values at a time."""
    for start, end in spans(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        rows = batch.slice(start, end - start)
        yield rows, rows.column(column).to_pylist()

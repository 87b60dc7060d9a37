"""64-bit hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [*b"\t\n\x0b\x0c\r "])
LOWER = bytes(b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256))
_powers = np.ones((2, 1), np.uint64)


def _power_table(size: int) -> np.ndarray:
    """Powers of ``BASE`` and of its inverse modulo 2^64, at least ``size`` of each."""
    global _powers
    if _powers.shape[1] < size:
        steps = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
        steps[:, 0] = 1
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str | bytes | None], lower: bool = False, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of all texts, and where each text's words end in that array.

    Words are runs of anything but ASCII white space; ``lower`` folds A-Z, and
    ``table`` replaces bytes before the split. A null text has none.
    """
    encoded = [(t if isinstance(t, bytes) else (t or "").encode()) + b"\n" for t in texts]
    raw = b"\n" + b"".join(encoded)
    table = table or (LOWER if lower else None)
    data = np.frombuffer(raw.translate(table) if table else raw, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    powers = _power_table(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[0, : len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * powers[1, starts])
    return hashes, np.searchsorted(starts, np.cumsum([len(e) for e in encoded]) + 1)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the whole sequence if it is shorter."""
    if not len(words):
        return words
    if len(words) < size:
        words = np.concatenate([words, np.full(size - len(words), 1, np.uint64)])
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words[i : i + count]
    return mix(total)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for the run of ``size`` words at each position that has one, by running sums."""
    if len(words) < size:
        return words[:0]
    powers = _power_table(len(words))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[0, : len(words)])])
    return mix((sums[size:] - sums[:-size]) * powers[1, : len(words) - size + 1])

"""Removal of passages that an earlier document already has, by super-k-mers.

A window is ``WINDOW`` consecutive words. Its minimiser is the smallest hash among its runs of
``GRAM`` words, so equal windows have equal minimisers, and neighbouring windows mostly share
theirs. Neighbours with the same minimiser form a super-k-mer, which travels to the bucket of that
minimiser as one packed string instead of window by window. Sorting the windows of a bucket shows
which of them start in a document with a smaller id.

Minimisers that only one document has need no bucket, so their text never travels. A minimiser with
more than ``HOT`` documents would make one bucket too large. Its windows are dealt out by their own
hashes instead, many to a row, and each task first reduces them to the smallest and largest document
of every different window, so that a passage which a third of all documents share travels once per
task. The shared windows are then sorted ahead of the texts' own, once for each part. Windows compare by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.shared import read_table, work_folder
from accrue.llm.word_cache import slices
from accrue.llm.word_hashes import mix, run_hashes, shingles, word_hashes

WINDOW, GRAM, HOT = 50, 8, 2000
BUCKET_BYTES = 4 << 20
NO_ID = (1 << 63) - 1
KEY = ["id", "mark"]


def minimisers(words: np.ndarray) -> np.ndarray:
    """The minimiser of each window of a text's word hashes; none for a text below one window."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    least, span, width = shingles(words, GRAM), 1, WINDOW - GRAM + 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    rest = width - span
    return np.minimum(least[: len(least) - rest], least[rest:]).view(np.int64)


def window_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes for the window at each position that has one."""
    return run_hashes(words, WINDOW).view(np.int64), run_hashes(mix(words + np.uint64(1)), WINDOW).view(np.int64)


def _word_arrays(texts: list) -> list[np.ndarray]:
    hashes, ends = word_hashes(texts)
    return np.split(hashes, ends[:-1])


def _some_rows(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The rows of a batch in slices of bounded text size."""
    first = 0
    for part in slices(batch["body"].tolist()):
        yield batch.iloc[first : first + len(part)]
        first += len(part)


def _list_minimisers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        first = 0
        for part in slices(batch["body"].tolist()):
            rows = batch[KEY].iloc[first : first + len(part)]
            yield rows.assign(minimisers=[np.unique(minimisers(w)) for w in _word_arrays(part)])
            first += len(part)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut texts into super-k-mers and keep those whose minimiser is listed in ``shared``."""
    for batch in batches:
        for rows in _some_rows(batch):
            out = []
            for doc_id, mark, text, shared, hashes in zip(*(rows[c] for c in (*KEY, "body", "shared")), _word_arrays(rows["body"].tolist())):
                of_window = minimisers(hashes)
                starts = np.flatnonzero(np.r_[len(of_window) > 0, of_window[1:] != of_window[:-1]])
                ends = np.r_[starts[1:], len(of_window)]
                wanted = np.isin(of_window[starts], shared)
                words = text.encode().split()
                for start, end in zip(starts[wanted].tolist(), ends[wanted].tolist()):
                    out.append((of_window[start], doc_id, mark, start, b" ".join(words[start : end + WINDOW - 1])))
            yield pd.DataFrame(out, columns=["minimiser", *KEY, "start", "packed"])


def _repeats(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, packed: list[bytes]) -> pd.DataFrame:
    """Runs of windows that also start in a document with a smaller id, among whole buckets."""
    hashes, ends = word_hashes(packed)
    first_key, second_key = window_keys(hashes)
    counts = np.diff(np.r_[0, ends]) - WINDOW + 1
    row = np.repeat(np.arange(len(packed)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.r_[0, ends[:-1]][row] + offset
    first_key, second_key, owner = first_key[at], second_key[at], ids[row]
    order = np.lexsort((owner, second_key, first_key))
    new = np.r_[True, (np.diff(first_key[order]) != 0) | (np.diff(second_key[order]) != 0)]
    smallest = owner[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.zeros(len(row), bool)
    repeated[order] = owner[order] > smallest
    found = np.flatnonzero(repeated)
    begins = np.flatnonzero(np.r_[len(found) > 0, (np.diff(found) != 1) | (np.diff(row[found]) != 0)])
    lengths = np.diff(np.r_[begins, len(found)])
    head = found[begins]
    return pd.DataFrame({"id": ids[row[head]], "mark": marks[row[head]], "first": starts[row[head]] + offset[head], "n": lengths})


def _search_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search sorted super-k-mers, some whole buckets at a time."""
    held, size = [], 0

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return _repeats(rows["id"].to_numpy(), rows["mark"].to_numpy(), rows["start"].to_numpy(), rows["packed"].tolist())

    for batch in batches:
        for rows in np.array_split(batch, max(1, len(batch) // 2000)):
            held.append(rows)
            size += int(rows["packed"].str.len().sum())
            if size > BUCKET_BYTES:
                all_rows = pd.concat(held, ignore_index=True)
                border = int(np.searchsorted(all_rows["minimiser"], all_rows["minimiser"].iloc[-1]))
                if border:
                    yield search(all_rows.iloc[:border])
                held, size = [all_rows.iloc[border:]], int(all_rows["packed"].iloc[border:].str.len().sum())
    if held and sum(map(len, held)):
        yield search(pd.concat(held, ignore_index=True))


def _packed_rows(key: str, keys: np.ndarray, table: np.ndarray) -> pd.DataFrame:
    """The columns of an integer table, gathered into one binary row for each of ``keys``."""
    order = np.argsort(keys, kind="stable")
    keys, table = keys[order], table[:, order]
    borders = np.flatnonzero(np.diff(keys)) + 1
    parts = np.split(table, borders, axis=1) if len(keys) else []
    return pd.DataFrame({key: keys[np.r_[0, borders]] if len(keys) else keys, "data": [np.ascontiguousarray(x).tobytes() for x in parts]})


def _unpack(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(rows, -1)


def _hot_windows(batches: Iterator[pd.DataFrame], parts: int, reduced: bool) -> Iterator[pd.DataFrame]:
    """Windows whose minimiser is listed in ``hot``: two hashes, document, mark and position.

    ``reduced`` gives only the smallest and largest document of each different window.
    """
    for batch in batches:
        for rows in _some_rows(batch):
            tables = [np.empty((5, 0), np.int64)]
            for doc_id, mark, hot, hashes in zip(*(rows[c] for c in (*KEY, "hot")), _word_arrays(rows["body"].tolist())):
                at = np.flatnonzero(np.isin(minimisers(hashes), hot))
                if len(at):
                    first_key, second_key = window_keys(hashes)
                    tables.append(np.stack([first_key[at], second_key[at], np.full(len(at), doc_id), np.full(len(at), mark), at]))
            table = np.concatenate(tables, axis=1)
            table = _extremes(table[[0, 1, 2, 2]]) if reduced else table
            yield _packed_rows("part", table[0] % parts, table)


def _extremes(table: np.ndarray) -> np.ndarray:
    """The smallest and largest document of each different window; rows are two hashes and the two documents."""
    table = table[:, np.lexsort((table[1], table[0]))]
    starts = np.flatnonzero(np.r_[table.shape[1] > 0, (np.diff(table[0]) != 0) | (np.diff(table[1]) != 0)])
    if not len(starts):
        return table
    return np.stack([table[0][starts], table[1][starts], np.minimum.reduceat(table[2], starts), np.maximum.reduceat(table[3], starts)])


def _merge_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows that several documents share, per part."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, rows in batch.groupby("part"):
            tables = [_unpack(x, 4) for x in rows["data"]]
            merged[part] = _extremes(np.concatenate([*tables, merged.get(part, tables[0][:, :0])], axis=1))
    for part, table in merged.items():
        yield pd.DataFrame({"part": [part], "data": [np.ascontiguousarray(table[:3, table[2] < table[3]]).tobytes()]})


def _first_documents(windows: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """The smallest document of each window; ``NO_ID`` for a window that is not in the sorted table ``shared``."""
    known = np.concatenate([shared, np.full((3, 1), NO_ID)], axis=1)
    at = np.searchsorted(shared[0], windows[0])
    while (later := (at < shared.shape[1]) & (known[0][at] == windows[0]) & (known[1][at] != windows[1])).any():
        at += later
    return np.where((known[0][at] == windows[0]) & (known[1][at] == windows[1]), known[2][at], NO_ID)


def _repeated_windows(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Of the hot windows, those that also start in a document with a smaller id, dealt out by document.

    The rows come sorted, with the shared windows of a part ahead of all others of that part.
    """
    shared = np.empty((3, 0), np.int64)
    for batch in batches:
        tables = [np.empty((3, 0), np.int64)]
        for is_text, data in zip(batch["is_text"], batch["data"]):
            if is_text:
                windows = _unpack(data, 5)
                tables.append(windows[2:, windows[2] > _first_documents(windows, shared)])
            else:
                shared = _unpack(data, 3)
        found = np.concatenate(tables, axis=1)
        yield _packed_rows("part", found[0] % parts, found)


def _join_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of neighbouring windows of each document."""
    tables = [_unpack(x, 3) for batch in batches for x in batch["data"]]
    if tables:
        ids, marks, at = (table := np.concatenate(tables, axis=1))[:, np.lexsort(table[::-1])]
        starts = np.flatnonzero(np.r_[len(at) > 0, (np.diff(ids) != 0) | (np.diff(marks) != 0) | (np.diff(at) > 1)])
        ends = np.r_[starts[1:], len(at)] - 1 if len(starts) else starts
        yield pd.DataFrame({"id": ids[starts], "mark": marks[starts], "first": at[starts], "n": at[ends] - at[starts] + 1})


def _drop_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        first = 0
        for part in slices(batch["body"].tolist()):
            out = []
            for text, spans in zip(part, batch["spans"].iloc[first : first + len(part)]):
                words = text.encode().split()
                covered = np.zeros(len(words) + 1, np.int64)
                for span in spans if spans is not None else ():
                    covered[span["first"]] += 1
                    covered[span["first"] + span["n"] + WINDOW - 1] -= 1
                kept = words if spans is None else [w for w, c in zip(words, np.cumsum(covered).tolist()) if not c]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            rows = batch[["id"]].iloc[first : first + len(part)].reset_index(drop=True)
            yield pd.concat([rows, pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])], axis=1)
            first += len(part)


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Returns a row per row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the other
    words joined by spaces. Words are runs of anything but ASCII white space. A null text has none. A
    document without an id counts as later than all others; documents of one id never empty each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    rows = rows.select("id", F.xxhash64("body").alias("mark"), "body")
    folder = work_folder(spark, "minimisers")
    rows.mapInPandas(_list_minimisers, "id long, mark long, minimisers array<long>").write.parquet(folder)
    listed = spark.read.parquet(folder).select(*KEY, F.explode("minimisers").alias("minimiser"))
    shared = (
        listed.groupBy("minimiser")
        .agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"))
        .where("low < high")
        .select("minimiser", (F.col("n") > HOT).alias("is_hot"))
    )
    wanted = (
        listed.join(shared, "minimiser")
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.when(~F.col("is_hot"), F.col("minimiser"))).alias("shared"),
            F.collect_set(F.when(F.col("is_hot"), F.col("minimiser"))).alias("hot"),
        )
    )
    touched = rows.join(wanted, KEY)
    packed = touched.where(F.size("shared") > 0).select(*KEY, "body", "shared").mapInPandas(
        _pack, "minimiser long, id long, mark long, start long, packed binary"
    )
    span = "id long, mark long, first long, n long"
    in_buckets = packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInPandas(_search_buckets, span)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_of = "part long, data binary"
    hot = touched.where(F.size("hot") > 0).select(*KEY, "body", "hot")
    reduced = hot.mapInPandas(lambda b: _hot_windows(b, parts, True), rows_of)
    common = reduced.repartition("part").mapInPandas(_merge_windows, rows_of).withColumn("is_text", F.lit(False))
    windows = hot.mapInPandas(lambda b: _hot_windows(b, parts, False), rows_of).withColumn("is_text", F.lit(True))
    sorted_parts = common.union(windows).repartition("part").sortWithinPartitions("part", "is_text")
    repeated = sorted_parts.mapInPandas(lambda b: _repeated_windows(b, parts), rows_of)
    one_by_one = repeated.repartition("part").select("data").mapInPandas(_join_windows, span)
    spans = in_buckets.union(one_by_one).groupBy(*KEY).agg(F.collect_set(F.struct("first", "n")).alias("spans"))
    cleaned = rows.join(spans, KEY, "left").select("id", "body", "spans").mapInPandas(
        _drop_words, "id long, n_words long, n_removed long, kept string"
    )
    return cleaned.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "n_words", "n_removed", "kept")


def passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier document, and a digest of the words that stay."""
    cleaned = drop_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))

"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over consecutive words; it hashes only the words under its ones. Equal
seeds of a benchmark item and a document are a hit even if the words under the zeros were replaced.
The masks together hit every stretch of a leak, wherever its replaced words are: at least ``SHARE`` of the
words agree, and 13 of them or that share of a shorter item. Items below ``LEAST_WORDS`` words are one seed as
a whole, so they have to be there word for word. Around each hit the words of document and item are compared
one to one, and the stretch in which at least ``SHARE`` of the words agree is a leak if it is long enough.

Only documents that may have a hit travel: each task tests its seeds against a Bloom filter of the
benchmark's, which has a fixed size for benchmarks of any length. Words compare without case and
ASCII punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.shared import read_table, work_folder
from accrue.llm.word_cache import column_slices
from accrue.llm.word_hashes import BASE, LOWER, mix, word_hashes

MASKS = ("1111011", "11001111", "111111", "110101011", "110110011")
LEAST_WORDS = 8
FILTER_BITS = 1 << 26
AGREEING = 4  # words that have to agree for each replaced one
SHARE = AGREEING / (AGREEING + 1)
PLAIN = bytes(32 if chr(b) in string.punctuation else LOWER[b] for b in range(256))


def seeds(words: np.ndarray, masks: Sequence[str] = MASKS) -> tuple[np.ndarray, np.ndarray]:
    """Hash and position of every seed of a text's word hashes, for all masks."""
    found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for mask in masks:
        count = len(words) - len(mask) + 1
        if count > 0:
            total = np.full(count, int(mask, 2), np.uint64)
            for at, used in enumerate(mask):
                if used == "1":
                    total = total * np.uint64(BASE) + words[at : at + count]
            found.append(mix(total))
            places.append(np.arange(count))
    return np.concatenate(found), np.concatenate(places)


def _filter_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(FILTER_BITS - 1), hashes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)


def _plain_words(texts: list) -> list[np.ndarray]:
    hashes, ends = word_hashes(texts, table=PLAIN)
    return np.split(hashes, ends[:-1])


def _item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for item, words in zip(batch["item"], _plain_words(batch["body"].tolist())):
            if not len(words):
                continue
            hashes, places = seeds(words, MASKS if len(words) >= LEAST_WORDS else ["1" * len(words)])
            yield pd.DataFrame({"seed": hashes.view(np.int64), "item": item, "item_at": places, "item_words": [words.view(np.int64)] * len(places)})


def _seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds as packed bits: eight megabytes, whatever the benchmark's size."""
    unsigned = F.array(F.col("seed").bitwiseAND(F.lit(FILTER_BITS - 1)), F.shiftrightunsigned("seed", 64 - FILTER_BITS.bit_length() + 1))
    words = (
        item_seeds.select(F.explode(unsigned).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits"))
    )
    table = np.zeros(FILTER_BITS >> 6, np.int64)
    for row in words.toLocalIterator():
        table[row["word"]] = row["bits"]
    return table.view(np.uint64)


def _best_stretch(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and number of agreeing words of the stretch with most of them in which ``SHARE`` of the words agree."""
    gains = np.cumsum(np.r_[0, np.where(equal, 1, -AGREEING)])
    agreeing = np.cumsum(np.r_[0, equal])
    # The earliest start for each end: the first place whose sum is no higher than that at the end.
    starts = np.searchsorted(-np.minimum.accumulate(gains), -gains)
    end = int(np.argmax(agreeing - agreeing[starts]))
    start = int(starts[end])
    start += int(np.argmax(equal[start:end])) if end > start else 0
    return start, end, int(agreeing[end] - agreeing[start])


def _verify(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    columns = ["id", "item", "start", "n_words", "n_equal", "item_length"]
    for batch in batches:
        out = []
        for doc_id, item, shift, beside, item_words in zip(*(batch[c] for c in ("id", "item", "shift", "beside", "item_words"))):
            first = max(0, shift)
            start, end, n_equal = _best_stretch(beside == item_words[first - shift : first - shift + len(beside)])
            if n_equal >= min(min_words, SHARE * len(item_words)):
                out.append((doc_id, item, first + start, end - start, n_equal, len(item_words)))
        yield pd.DataFrame(out, columns=columns)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Stretches of ``docs`` that repeat a ``benchmark`` item, replaced words tolerated.

    A leak has at least ``min_words`` agreeing words, or 80 % of a shorter item. Returns ``id_col``,
    ``item_col``, ``start`` (the word of the document where the stretch begins), ``n_words`` long,
    ``n_equal`` words of it that agree, and ``item_length``; a row per document, item and alignment.
    Items below eight words leak only as a whole. Null and empty texts have no leaks.
    Repeated rows and items give each leak once. Documents without an id are looked through as one id, null;
    items without an id are found too, with a null ``item_col``.
    """
    spark = docs.sparkSession
    # Ids as text, since pandas would round long ids in a column with nulls.
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.coalesce(item_text_col, F.lit("")).alias("body"))
    folder = work_folder(spark, "leaks")
    items.mapInPandas(_item_seeds, "seed long, item string, item_at long, item_words array<long>").write.parquet(f"{folder}/seeds")
    item_seeds = spark.read.parquet(f"{folder}/seeds").withColumn("item_key", F.xxhash64("item_words"))
    known = spark.sparkContext.broadcast(_seed_filter(item_seeds))
    short = item_seeds.select(F.size("item_words").alias("n")).where(F.col("n") < LEAST_WORDS).distinct().collect()
    masks = sorted({*MASKS, *("1" * r["n"] for r in short)})

    longs = pa.list_(pa.int64())
    schema = pa.schema({"id": pa.string(), "doc_words": longs, "seeds": longs, "places": longs})

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = known.value

        def has(places: np.ndarray) -> np.ndarray:
            return (bits[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1

        for batch in batches:
            for rows, part in column_slices(batch, "body"):
                found = []
                for doc_id, words in zip(rows.column("id").to_pylist(), _plain_words(part)):
                    hashes, places = seeds(words, masks)
                    low, high = _filter_places(hashes)
                    hit = has(low)
                    hit[hit] = has(high[hit])
                    if hit.any():
                        found.append((doc_id, words.view(np.int64), hashes[hit].view(np.int64), places[hit]))
                yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate(schema.types)], schema=schema)

    id_type, item_type = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    bodies = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    bodies.mapInArrow(suspects, "id string, doc_words array<long>, seeds array<long>, places array<long>").write.parquet(f"{folder}/suspects")
    suspected = spark.read.parquet(f"{folder}/suspects").withColumn("text_key", F.xxhash64("doc_words"))
    hits = suspected.select("id", "text_key", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select(
        "id", "text_key", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at")
    )
    aligned = (
        hits.join(item_seeds.select("seed", "item_key", "item_at").distinct(), "seed")
        .select("id", "text_key", "item_key", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
    )
    item_words = item_seeds.where("item_at = 0").select("item_key", "item", "item_words").distinct()
    texts = suspected.select(F.col("id").alias("own"), "text_key", "doc_words").distinct()
    pairs = aligned.join(item_words, "item_key").join(texts, ["text_key"]).where(F.col("id").eqNullSafe(F.col("own")))
    # Only the words beside the item travel with a pair, however long the document is.
    first = F.greatest("shift", F.lit(0)).cast("int")
    last = F.least(F.size("doc_words"), F.col("shift") + F.size("item_words")).cast("int")
    beside = F.slice("doc_words", first + 1, last - first).alias("beside")
    found = pairs.select("id", "item", "shift", beside, "item_words").mapInPandas(
        lambda batches: _verify(batches, min_words),
        "id string, item string, start long, n_words long, n_equal long, item_length long",
    )
    return found.distinct().select(
        F.col("id").cast(id_type).alias(id_col), F.col("item").cast(item_type).alias(item_col), "start", "n_words", "n_equal", "item_length"
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item leaks, whatever their ids are."""
    keyed = docs.withColumn("__key", F.xxhash64(F.lit("text"), text_col))
    leaking = find_leaks(keyed, benchmark, min_words, id_col="__key", text_col=text_col).select("__key").distinct()
    return keyed.join(leaking, "__key", "left_anti").select(docs.columns)


def leak_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that leaks into a document, and where."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))

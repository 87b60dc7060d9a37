"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Its sketch has ``REGISTERS`` registers; each keeps
the minimum of the set under one hash function, as an exponential value rounded to a power of
``SPACING`` and cut off at 16 bits. Sketches of two sets merge into that of their union by the
larger register, and equal registers are as likely as the sets are alike. So documents that
agree in a band of registers become candidates. The similarity of two candidates is estimated by
maximum likelihood from how many registers are larger, smaller and equal, given both set sizes;
pairs that the estimate cannot rule out are confirmed on the full sets.

Documents with equal sets count as one until the end. Candidates are gathered into groups and
every group is searched for links in blocks of bounded size, block against block, so that no
task gets a whole large group and no pair is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.components import components
from accrue.llm.shared import checkpointed, read_table, work_folder
from accrue.llm.word_cache import column_slices
from accrue.llm.word_hashes import mix, shingles, word_hashes

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
SPACING, RATE = 1.001, 20.0
BLOCK_DOCS, BLOCK_BYTES = 1500, 16 << 20
SLACK = 5.0
NO_ID = (1 << 63) - 1
SKETCHED = pa.schema({"id": pa.int64(), "text_key": pa.int64(), "n_shingles": pa.int64(), "set_key": pa.binary(), "bands": pa.list_(pa.int64())})


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text."""
    hashes, ends = word_hashes(texts, lower=True)
    return [np.unique(shingles(own, words)) for own in np.split(hashes, ends[:-1])]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of registers per set; an empty set has zeros."""
    registers = np.zeros((len(sets), REGISTERS), np.uint16)
    filled = [i for i, s in enumerate(sets) if len(s)]
    factors = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    for part in _runs(filled, [len(sets[i]) for i in filled], 1 << 16):
        values = np.concatenate([sets[i] for i in part])
        starts = np.cumsum([0, *[len(sets[i]) for i in part[:-1]]])
        least = np.stack([np.minimum.reduceat(values * f, starts) for f in factors], axis=1)
        exponential = -np.log1p(-np.clip(least / 2.0**64, 1e-19, 1 - 1e-16))
        registers[part] = np.clip(1 - np.log(exponential / RATE) / np.log(SPACING), 0, 65535)
    return registers


def _runs(items: list[int], sizes: list[int], most: int) -> Iterator[list[int]]:
    """Runs of items of about ``most`` in total size."""
    place = np.cumsum(sizes) // most
    for part in np.split(np.array(items, np.int64), np.flatnonzero(np.diff(place)) + 1):
        if len(part):
            yield part


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(a, b)


def joint_estimate(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets of sizes ``n_a`` and ``n_b``.

    ``larger`` and ``smaller`` count the registers in which the first sketch is above or below the other.
    """
    share_a = n_a / (n_a + n_b)
    share_b = 1 - share_a
    base = (SPACING - 1) / SPACING

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * base) / np.log(SPACING)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = chance(share_a - share_b * j), chance(share_b - share_a * j)
        equal = np.clip(1 - above - below, 1e-12, 1)
        return larger * np.log(above) + smaller * np.log(below) + (REGISTERS - larger - smaller) * np.log(equal)

    low, high = np.zeros(len(larger)), np.minimum(share_a / share_b, share_b / share_a)
    for _ in range(20):  # the likelihood has one peak
        third = (high - low) / 3
        up = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(up, low + third, low), np.where(up, high, high - third)
    return (low + high) / 2


def find_links(ids: np.ndarray, sets: list[np.ndarray], similarity: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that join all documents which similar pairs connect, confirmed on the full sets."""
    above, below = similarity
    least = above / below
    least -= SLACK * np.sqrt(least * (1 - least) / REGISTERS)
    registers, sizes = sketch(sets), np.array([len(s) for s in sets])
    found = []
    for i in range(len(ids) - 1):
        rest = i + 1 + np.flatnonzero(np.minimum(sizes[i + 1 :], sizes[i]) * below >= np.maximum(sizes[i + 1 :], sizes[i]) * above)
        equal = (registers[rest] == registers[i]).sum(1)
        rest = rest[equal >= REGISTERS * (least - 0.05)]
        larger, smaller = (registers[i] > registers[rest]).sum(1), (registers[i] < registers[rest]).sum(1)
        estimate = joint_estimate(larger, smaller, np.full(len(rest), sizes[i]), sizes[rest])
        found.append(np.stack([np.full(len(rest), i), rest, estimate], axis=1)[estimate >= least])
    pairs = np.concatenate(found) if found else np.empty((0, 3))
    parent = list(range(len(ids)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    for a, b in pairs[np.argsort(-pairs[:, 2], kind="stable"), :2].astype(int).tolist():
        if (top := root(a)) != (other := root(b)):
            shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if below * shared >= above * (len(sets[a]) + len(sets[b]) - shared):
                parent[top] = other
                links.append((int(ids[a]), int(ids[b])))
    return links


def _sketched(docs: DataFrame, words: int) -> DataFrame:
    """Per document: a row number, size and digest of its shingle set, and a hash for each band of registers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(BANDS, dtype=np.uint64))
        factor = mix(np.arange(100, 100 + ROWS, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for rows, part in column_slices(batch, "body"):
                sets = shingle_sets(part, words)
                grid = sketch(sets).reshape(len(part), BANDS, ROWS).astype(np.uint64)
                bands = mix((mix(grid + np.uint64(1)) * factor).sum(axis=2, dtype=np.uint64) + salt).view(np.int64)
                made = {
                    "id": rows.column("id"),
                    "text_key": rows.column("text_key"),
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": list(bands),
                }
                yield pa.RecordBatch.from_pydict(made, SKETCHED)

    sketched = docs.withColumn("text_key", F.xxhash64("body")).mapInArrow(
        run, "id long, text_key long, n_shingles long, set_key binary, bands array<long>"
    )
    return sketched.withColumn("row", F.monotonically_increasing_id())


def _links_in_blocks(groups: DataFrame, words: int, similarity: tuple[int, int]) -> DataFrame:
    """Links within each group of ``group``, ``id``, ``body``, searched block against block."""
    sizes = groups.groupBy("group").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCS, F.sum(F.octet_length("body")) / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (F.col("blocks") == 1) | (b != F.col("own")))
    tiles = (
        groups.join(sizes, "group").withColumn("own", own)
        .select("group", "id", "body", "own", F.explode(others).alias("other"))
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "body")
    )
    key = ["group", "low", "high"]

    def search(ids: list[int], texts: list[str]) -> pd.DataFrame:
        filled = [(i, s) for i, s in zip(ids, shingle_sets(texts, words)) if len(s)]
        links = find_links(np.array([i for i, _ in filled]), [s for _, s in filled], similarity)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tile, ids, texts = None, [], []
        for batch in batches:
            for *at, doc_id, text in batch.itertuples(index=False):
                if at != tile:
                    if len(ids) > 1:
                        yield search(ids, texts)
                    tile, ids, texts = at, [], []
                ids.append(doc_id)
                texts.append(text)
        if len(ids) > 1:
            yield search(ids, texts)

    return tiles.repartition(*key).sortWithinPartitions(*key).mapInPandas(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 5, similarity: tuple[int, int] = (80, 100), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents that a chain of similar pairs connects.

    Two documents are similar if the Jaccard similarity of their sets of ``words``-word
    shingles, A-Z in lower case, is at least the fraction ``similarity``. Returns a row per row of
    ``docs`` with ``id_col``, ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept``, true for the document of that id. Texts without words are linked with nothing and
    kept. In a group without any id, ``component_id`` is null and one row is kept.
    """
    spark = docs.sparkSession
    columns = [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text_col, F.lit("")).alias("body")]
    folder = work_folder(spark, "sketches")
    _sketched(docs.select(columns), words).write.parquet(folder)
    sketched = spark.read.parquet(folder)
    filled = sketched.where("n_shingles > 0")
    # A node of the graph is a shingle set, by the number of the first row that has it.
    firsts = filled.groupBy("set_key").agg(F.min("row").alias("node"), F.min("id").alias("least_id"))
    nodes = filled.withColumnRenamed("row", "node").join(firsts, "node", "left_semi")
    members = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = members.groupBy("band", "value").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = members.join(buckets, ["band", "value"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    grouped = components(candidates).select("node", F.col("component").alias("group"))
    wanted = nodes.join(grouped, "node").select("id", "text_key", "node", "group")
    texts = docs.where(F.col(id_col).isNotNull()).select(columns).union(docs.where(F.col(id_col).isNull()).select(columns).distinct())
    groups = texts.withColumn("text_key", F.xxhash64("body")).join(wanted, ["id", "text_key"]).select("group", F.col("node").alias("id"), "body")
    linked = components(checkpointed(_links_in_blocks(groups, words, similarity)))
    least = firsts.join(linked, "node").groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = (
        firsts.join(linked.join(least, "component"), "node", "left")
        .select("set_key", F.coalesce("component_id", "least_id").alias("component"), F.coalesce("component", "node").alias("first_row"))
    )
    component = F.coalesce("component", "id")
    return (
        sketched.join(classes, (sketched["set_key"] == classes["set_key"]) & (sketched["n_shingles"] > 0), "left")
        .select(
            F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col),
            "n_shingles",
            F.when(component != NO_ID, component).alias("component_id"),
            F.when(component != NO_ID, F.col("id") == component).otherwise(F.col("row") == F.coalesce("first_row", "row")).alias("kept"),
        )
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-copies among all documents: 3-word shingles, 85 in 100 shared."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=3, similarity=(85, 100))

"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

The counts of lines live in runs: tables of ``(h1, h2, n_docs)``, bucketed and
sorted by the 128-bit line hash so that a merge join reads them without another
shuffle. A new batch of documents first drops the lines that some run has already
settled as frequent (a merge anti-join) and then adds its own counts as one more
run. When a level holds ``fanout`` runs they are merged into one run of the next
level, so the number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.shared import ASCII_SPACE, ascii_lower, read_table, sha256_hex, work_folder

HASH = ["h1", "h2"]


def line_keys(text: Column) -> Column:
    """The comparison key of each line: ASCII white space stripped, A-Z in lower case."""
    lines = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(ASCII_SPACE)))


class LineRuns:
    """Document counts per line, kept as levelled runs in a shared folder.

    ``min_docs`` is the number of documents from which a line counts as frequent.
    ``buckets`` should follow the size of the corpus, as shuffle partitions do.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 4, buckets: int | None = None):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []

    def _write(self, counts: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (
            counts.repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH)
            .sortBy(*HASH)
            .option("path", f"{self.folder}/{name}")
            .saveAsTable(name)
        )
        return self.spark.table(name)

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, docs: DataFrame, text_col: str = "text") -> None:
        """Count the lines of a batch of documents; a line counts once per row of ``docs``."""
        keys = F.array_distinct(F.filter(line_keys(F.col(text_col)), lambda k: k != ""))
        batch = (
            docs.select(F.explode(keys).alias("key"))
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
            .groupBy(*HASH)
            .agg(F.count(F.lit(1)).alias("n_docs"))
        )
        for run in self.runs:
            settled = run.where(F.col("n_docs") >= self.min_docs)
            batch = batch.join(settled, HASH, "left_anti")
        self._push(0, self._write(batch))

    def _push(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(self._merge(self.levels[level]))
            self.levels[level] = []
            self._push(level + 1, merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` of the documents added so far."""
        return self._merge(self.runs).where(F.col("n_docs") >= self.min_docs).select(*HASH)


def drop_frequent_lines(
    docs: DataFrame,
    runs: LineRuns,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` without the lines that ``runs`` holds as frequent.

    Returns the columns of ``docs`` with the kept lines in ``text_col``, joined by
    newlines, plus ``n_lines`` (before) and ``n_dropped``, which replace columns of
    these names. A null text is one empty line and becomes an empty text. Blank
    lines always stay. Repeated rows and rows without an id are cleaned like others.
    """
    hashes = F.transform(line_keys(F.col(text_col)), lambda k: F.struct(F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2")))
    found = (
        docs.select(F.col(id_col).alias("__id"), F.explode(F.array_distinct(hashes)).alias("h"))
        .select("__id", "h.h1", "h.h2")
        .join(runs.frequent(), HASH, "left_semi")
        .groupBy("__id")
        .agg(F.collect_set("h1").alias("__drop"))
    )
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("__id")), "left")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    kept = F.filter(
        F.arrays_zip(lines.alias("line"), line_keys(F.col(text_col)).alias("key")),
        lambda x: (x["key"] == "") | ~F.array_contains(F.col("__drop"), F.xxhash64(x["key"])),
    )
    result = joined.withColumn("__kept", F.when(F.col("__drop").isNotNull(), kept["line"]).otherwise(lines))
    return result.select(
        *[c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")],
        F.array_join("__kept", "\n").alias(text_col),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size("__kept")).cast("long").alias("n_dropped"),
    )


def dedup_lines(
    docs: DataFrame,
    min_docs: int = 10,
    batches: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line found in at least ``min_docs`` documents of a whole corpus.

    The corpus is counted in ``batches`` parts, as it would be when parts arrive one
    by one, and then cleaned; see ``drop_frequent_lines`` for the result.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark, work_folder(spark, "line-runs"), min_docs)
    part = F.pmod(F.xxhash64(id_col), F.lit(batches))
    for i in range(batches):
        runs.add(docs.where(part == i), text_col)
    return drop_frequent_lines(docs, runs, id_col, text_col)


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the text that stays."""
    cleaned = dedup_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256"))

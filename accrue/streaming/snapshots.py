"""Dated snapshots of the landed sources, refreshed incrementally.

Each source is read with the Structured Streaming file source and written to
``<snapshot_root>/<table>/snapshot_date=<date>`` by an ``availableNow``
query. The query's checkpoint records which source files it has stored, so a
refresh that stops part-way resumes where it stopped, and running it again for
the same date reads nothing from the sources: jobs read the stored copy. A new
snapshot date starts a new checkpoint and stores a new copy.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrue.sources.landed import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _schema(table: str) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{c}` {t}" for c, t in SCHEMAS[table]))


def source_stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A streaming read of one landed source (a file or a folder of files)."""
    root = source_dir.rstrip("/")
    path = f"{root}/{table}.parquet"
    reader = spark.readStream.schema(_schema(table))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)


def refresh_snapshots(
    spark: SparkSession,
    source_dir: str,
    snapshot_root: str,
    snapshot_date: str,
    tables: Iterable[str] = tuple(SCHEMAS),
) -> DataFrame:
    """Store a dated snapshot of every source and return row counts of the stored copies.

    Columns: table, snapshot_date, n_rows.
    """
    root = snapshot_root.rstrip("/")
    summaries = None
    for table in tables:
        # each date is its own sink folder, so each has its own file-sink log:
        # a shared log would treat a new date's first batches as already written
        query = (
            source_stream(spark, source_dir, table)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/_checkpoints/{table}/snapshot_date={snapshot_date}")
            .option("path", snapshot_path(root, table, snapshot_date))
            .trigger(availableNow=True)
            .queryName(f"snapshot_{table}")
            .start()
        )
        query.awaitTermination()
        stored = read_snapshot(spark, root, table, snapshot_date)
        summary = stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table"), F.lit(snapshot_date).cast("date").alias("snapshot_date"), "n_rows"
        )
        summaries = summary if summaries is None else summaries.unionByName(summary)
    return summaries


def snapshot_path(snapshot_root: str, table: str, snapshot_date: str) -> str:
    """Folder of the stored copy of one source for one date."""
    return f"{snapshot_root.rstrip('/')}/{table}/snapshot_date={snapshot_date}"


def read_snapshot(spark: SparkSession, snapshot_root: str, table: str, snapshot_date: str) -> DataFrame:
    """The stored copy of one source for one date.

    Reading the date's folder goes through its file-sink log, so files of a
    batch that failed part-way are never read.
    """
    return spark.read.schema(_schema(table)).parquet(snapshot_path(snapshot_root, table, snapshot_date))

"""SparkSession settings the jobs are tuned for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins and coalesces partitions at run time, and
# splits skewed join partitions (one customer holds a large share of rows).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "accrue",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir() or None


def stage(df: DataFrame) -> DataFrame:
    """Keep a result that several later steps read.

    With a shared checkpoint folder it is computed once, now, and written there as Parquet: the loss of
    an executor does not repeat the steps before it, the plans built on top of it stay small, and each of
    them reads only its own columns. Without one it is persisted when first computed (memory, spilling to disk).
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df.persist()
    path = f"{folder.rstrip('/')}/accrue/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Helpers the text operators share: shared folders, tables and word rules."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.session import checkpoint_dir

# The ASCII white space that separates words and is stripped from lines.
ASCII_SPACE = "\t\n\x0b\x0c\r "
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def work_folder(spark: SparkSession, name: str) -> str:
    """A new path for the files of one run, in the folder all executors share.

    That folder is ``spark.checkpoint.dir``. A local session without one gets a
    temporary folder; a cluster without one is an error, because executors would
    write where the others cannot read. The files stay until the caller removes
    them, since lazily read results may still need them.
    """
    base = checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = "file://" + tempfile.mkdtemp(prefix="accrue-llm-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, read back from the shared folder, so that every later use sees one result."""
    work_folder(df.sparkSession, "checkpoint")  # makes sure that the session has a folder
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other letter stays."""
    return F.translate(text, UPPER, UPPER.lower())


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)

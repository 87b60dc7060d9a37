"""Intake of the carriers' transaction feeds: each transaction once, unknown codes set aside.

Feeds are read as streams. Every arrival is stored exactly once, in a folder for known codes or in the
quarantine; the streams' checkpoints record what has been taken in, so that the next call carries on
after the last complete batch. Copies are merged over all that has arrived, so neither the order of
arrival nor the size of batches matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.sources.landed import SCHEMAS
from accrue.streaming.snapshots import source_stream

# Each feed with its table and the column that names the policy.
FEEDS = {"primary": ("primary_txns", "contract_id"), "other": ("other_txns", "policy_id")}
OWN_NUMBERS = ["record_id", "src_seq"]  # differ between copies of a transaction


def known_code(settings: Settings = DEFAULT) -> F.Column:
    """Whether a raw type has a canonical one; an empty type counts as known."""
    return F.coalesce(F.col("txn_type").isin(*settings.transaction_codes, "REWRITE", ""), F.lit(True))


def take_in(spark: SparkSession, source_dir: str, folder: str, settings: Settings = DEFAULT) -> None:
    """Store what has arrived since the last call, under ``<folder>/accepted`` and ``<folder>/quarantine``."""
    for feed, (table, _) in FEEDS.items():
        for kind, wanted in {"accepted": known_code(settings), "quarantine": ~known_code(settings)}.items():
            query = (
                source_stream(spark, source_dir, table)
                .where(wanted)
                .writeStream.format("parquet")
                .option("checkpointLocation", f"{folder}/_checkpoints/{kind}/{feed}")
                .option("path", f"{folder}/{kind}/{feed}")
                .trigger(availableNow=True)
                .start()
            )
            query.awaitTermination()


def stored(spark: SparkSession, folder: str, kind: str, feed: str) -> DataFrame:
    """The arrivals of one feed that were stored as ``accepted`` or ``quarantine``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[FEEDS[feed][0]])
    return spark.read.schema(schema).parquet(f"{folder}/{kind}/{feed}")


def accepted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted transaction once, with its first landing number and how many copies arrived.

    Rows are copies if all but their own numbers agree. Columns: feed, src_seq, policy_key, txn_type,
    premium, effective_date, process_date, copies.
    """
    out = None
    for feed, (_, key) in FEEDS.items():
        rows = stored(spark, folder, "accepted", feed)
        once = rows.groupBy(*[c for c in rows.columns if c not in OWN_NUMBERS]).agg(F.min("src_seq").alias("src_seq"), F.count(F.lit(1)).alias("copies"))
        part = once.select(F.lit(feed).alias("feed"), "src_seq", F.col(key).alias("policy_key"), "txn_type", "premium", "effective_date", "process_date", "copies")
        out = part if out is None else out.unionByName(part)
    return out

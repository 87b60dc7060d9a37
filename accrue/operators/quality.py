"""Data-quality checks. Each returns the offending rows; jobs decide whether to stop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.operators.policies import REWRITE, contains, not_status


def duplicate_keys(df: DataFrame, keys: Sequence[str], source: str) -> DataFrame:
    """Keys that must be unique but repeat. Columns: source, key_columns, key_value, n."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.lit(source).alias("source"),
            F.lit(",".join(keys)).alias("key_columns"),
            key_text.alias("key_value"),
            "n",
        )
    )


def contract_headers(primary: DataFrame) -> DataFrame:
    """The header (register row) of each primary contract."""
    return primary.where(contains(F.col("txn_type"), "REGISTER") & F.col("contract_id").isNotNull()).select(
        "contract_id", "effective_date"
    )


def _value_counts(df: DataFrame, source: str, bad: dict[str, F.Column]) -> DataFrame:
    """Values that fail the check of their column, all columns counted in one pass over the table."""
    found = [F.when(check, F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))) for c, check in bad.items()]
    return (
        df.select(F.explode(F.array_compact(F.array(*found))).alias("found"))
        .groupBy("found.column", "found.value")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(source).alias("source"), "column", "value", "n")
    )


def unmapped_values(
    primary: DataFrame,
    other: DataFrame,
    policies: DataFrame,
    leads: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Values outside the closed code lists, and NULL premiums.

    Columns: source, column, value, n.
    """
    known_types = list(settings.transaction_codes) + ["REWRITE", ""]
    bad_type = F.col("txn_type").isNotNull() & ~F.col("txn_type").isin(*known_types)
    known_stages = list(settings.dropped_lead_stages) + [
        s for stages in settings.lead_steps.values() for s in stages
    ]
    feed_checks = {"txn_type": bad_type, "premium": F.col("premium").isNull()}
    bad_plan = F.col("payment_plan").isNull() | ~F.col("payment_plan").isin(*settings.plan_multipliers)
    parts = [
        _value_counts(primary, "primary_txns", feed_checks),
        _value_counts(other, "other_txns", feed_checks),
        _value_counts(policies, "policies", {"payment_plan": bad_plan}),
        _value_counts(leads, "leads", {"stage": ~F.col("stage").isin(*known_stages)}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_related(
    policies: DataFrame,
    terms: DataFrame,
    dimension: DataFrame,
    targets: DataFrame,
    contracts_without_start: DataFrame,
) -> DataFrame:
    """Non-fatal gaps. Columns: issue, key_value."""
    cancelled = policies.where(contains(F.col("status"), "Cancelled") & not_status(REWRITE)).select("policy_id")
    no_cancel = cancelled.join(terms.where(~F.col("cancel_found")).select("policy_id"), "policy_id", "left_semi")
    no_txns = dimension.select("policy_id").join(targets.select("policy_id"), "policy_id", "left_anti")
    parts = [
        no_cancel.select(F.lit("no_cancel_row").alias("issue"), F.col("policy_id").alias("key_value")),
        no_txns.select(F.lit("no_transactions").alias("issue"), F.col("policy_id").alias("key_value")),
        contracts_without_start.select(
            F.lit("no_start_date").alias("issue"), F.col("contract_id").alias("key_value")
        ),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()

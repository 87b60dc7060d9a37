"""Premium audits: who is verified, how audits moved premium, and projections.

A finished term's premium is corrected by an audit. Policies whose audit is
verified show how much audits usually change premium; finished primary
contracts that are still unverified and have no booked audit get a projected
one, so the ledger does not understate premium.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import add_years
from accrue.functions.money import RATE_AMOUNT, dec, r2, zero_if_null
from accrue.operators.policies import MIDTERM, REWRITE, contains, join_on_customer, not_status

PROJECTED_COLUMNS = [
    "contract_id", "policy_id", "customer_id", "txn_type", "amount", "revenue", "effective_date",
    "process_date", "accounting_date", "movement", "product_bucket", "cohort_month",
]


def audit_populations(policies: DataFrame, audits: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Finished policies split into verified and unverified.

    Columns: policy_id, contract_id, population.
    """
    finished = policies.where(~contains(F.col("status"), "Active") & not_status(REWRITE))
    verified_labels = (
        audits.where(F.col("audit_status") == settings.verified_status)
        .select("label")
        .distinct()
        .withColumn("__verified", F.lit(True))
    )
    joined = finished.join(verified_labels, "label", "left")
    population = F.when(F.col("__verified"), F.lit("verified")).when(
        F.col("contract_id").isNotNull() & not_status(MIDTERM), F.lit("unverified")
    )
    return joined.select("policy_id", "contract_id", population.alias("population")).where(
        F.col("population").isNotNull()
    )


def contract_audit_sums(primary: DataFrame) -> DataFrame:
    """Per contract: audit premium, other premium, row count and first row by src_seq."""
    is_audit = contains(F.col("txn_type"), "AUDIT")
    premium = zero_if_null(F.col("premium"))
    return (
        primary.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(
            F.sum(F.when(is_audit, premium).otherwise(0)).alias("audit"),
            F.sum(F.when(is_audit, 0).otherwise(premium)).alias("base"),
            F.min(
                F.struct("src_seq", "policy_id", "customer_id", "policy_effective_date")
            ).alias("first"),
        )
    )


def audit_change_rates(populations: DataFrame, primary: DataFrame) -> DataFrame:
    """Unweighted mean audit change rate, for increases and for decreases.

    Columns: direction, n_policies, mean_rate.
    """
    verified = populations.where(F.col("population") == "verified").select("policy_id", "contract_id")
    sums = contract_audit_sums(primary).select("contract_id", "audit", "base")
    rows = verified.join(sums, "contract_id", "inner").where(F.col("base") != 0)
    rows = rows.select(
        F.when(F.col("audit") > 0, F.lit("increase")).otherwise(F.lit("decrease")).alias("direction"),
        (F.col("audit").cast("double") / F.col("base").cast("double")).alias("rate"),
    )
    stats = rows.groupBy("direction").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rate").alias("mean_rate")
    )
    directions = rows.sparkSession.createDataFrame([("increase",), ("decrease",)], "direction string")
    out = directions.join(stats, "direction", "left")
    return out.select(
        "direction",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_policies"),
        F.col("mean_rate").cast("double").alias("mean_rate"),
    )


def projection_candidates(populations: DataFrame, primary: DataFrame) -> DataFrame:
    """Unverified contracts with feed rows whose audit premium sums to exactly zero."""
    unverified = (
        populations.where(F.col("population") == "unverified").select("contract_id").distinct()
    )
    sums = contract_audit_sums(primary)
    return unverified.join(sums, "contract_id", "inner").where(F.col("audit") == 0)


def projected_audits(
    populations: DataFrame, primary: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """An estimated audit for each unverified contract with no booked audit.

    Columns: ``PROJECTED_COLUMNS``.
    """
    rows = projection_candidates(populations, primary).where(
        F.col("first.policy_effective_date").isNotNull()
    )
    amount = (F.col("base") * dec(settings.audit_uplift)).cast(RATE_AMOUNT)
    start = F.col("first.policy_effective_date")
    rows = rows.select(
        "contract_id",
        F.col("first.policy_id").alias("policy_id"),
        F.col("first.customer_id").alias("customer_id"),
        F.lit("AUDIT - MISSING").alias("txn_type"),
        amount.alias("amount"),
        r2(amount * dec(settings.restated_commission_rate)).alias("revenue"),
        start.alias("effective_date"),
        add_years(start).alias("process_date"),
        add_years(start).alias("accounting_date"),
        F.lit("Audit Projection").alias("movement"),
        F.lit("WC").alias("product_bucket"),
    )
    rows = join_on_customer(rows, cohorts.select("customer_id", "cohort_month"))
    return rows.select(*PROJECTED_COLUMNS)


def contracts_without_start(populations: DataFrame, primary: DataFrame) -> DataFrame:
    """Projection candidates whose first feed row has no policy start date."""
    return projection_candidates(populations, primary).where(
        F.col("first.policy_effective_date").isNull()
    ).select("contract_id")

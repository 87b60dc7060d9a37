"""Customer lifecycle: first bind, last cancel and non-renewal events.

Per-customer picks are aggregates (``min``/``max`` of an ordered struct), so a
customer with a large share of all rows is reduced by partial aggregation
rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import add_years, age_in_months
from accrue.operators.ledger import latest_by
from accrue.operators.policies import join_on_customer

EVENT_COLUMNS = ["customer_id", "event", "sub_type", "event_date", "src_seq"]


def rows_with_policy(normalized: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Feed rows of policies kept by the dimension, with the policy's id, customer and product.

    Primary rows find their policy by contract id, other rows by policy id;
    rider rows of the dimension are not matched. Columns: policy_id,
    customer_id, product, feed, src_seq, txn_type, premium, effective_date,
    process_date.
    """
    wc = dimension.where(~F.col("is_rider"))
    is_primary = F.col("carrier") == settings.primary_carrier
    by_contract = latest_by(
        wc.where(is_primary).select("contract_id", "policy_id", "customer_id", "product", "src_seq"),
        "contract_id",
    ).select(
        F.col("contract_id").alias("__ck"),
        F.col("policy_id").alias("__cp"),
        F.col("customer_id").alias("__cc"),
        F.col("product").alias("__cprod"),
    )
    by_policy = wc.where(~is_primary).select(
        F.col("policy_id").alias("__pk"),
        F.col("customer_id").alias("__pc"),
        F.col("product").alias("__pprod"),
    )
    prim = normalized.where(F.col("feed") == "primary").join(
        by_contract, F.col("policy_key") == F.col("__ck"), "inner"
    ).select(
        F.col("__cp").alias("policy_id"), F.col("__cc").alias("customer_id"),
        F.col("__cprod").alias("product"), "feed", "src_seq", "txn_type", "premium",
        "effective_date", "process_date",
    )
    oth = normalized.where(F.col("feed") == "other").join(
        by_policy, F.col("policy_key") == F.col("__pk"), "inner"
    ).select(
        F.col("__pk").alias("policy_id"), F.col("__pc").alias("customer_id"),
        F.col("__pprod").alias("product"), "feed", "src_seq", "txn_type", "premium",
        "effective_date", "process_date",
    )
    return prim.unionByName(oth)


def bind_cancel_events(rows: DataFrame) -> DataFrame:
    """Per customer: the first opening row (BIND) and the last cancel (CANCEL).

    Ordered by effective date, then src_seq. Columns: ``EVENT_COLUMNS``.
    """
    key = F.struct("effective_date", "src_seq", "txn_type")
    opening = rows.where(F.col("txn_type").isin("REGISTER", "REINSTATE"))
    cancels = rows.where(F.col("txn_type").isin("MIDTERM CANCEL", "FLAT CANCEL"))
    binds = opening.groupBy("customer_id").agg(F.min(key).alias("__e")).withColumn("event", F.lit("BIND"))
    ends = cancels.groupBy("customer_id").agg(F.max(key).alias("__e")).withColumn("event", F.lit("CANCEL"))
    both = binds.unionByName(ends)
    return both.select(
        "customer_id",
        "event",
        F.col("__e.txn_type").alias("sub_type"),
        F.col("__e.effective_date").alias("event_date"),
        F.col("__e.src_seq").alias("src_seq"),
    )


def non_renewals(rows: DataFrame, status: DataFrame, events: DataFrame) -> DataFrame:
    """Inactive customers with no cancel event: a non-renewal a year after the last register.

    Columns: ``EVENT_COLUMNS``.
    """
    inactive = status.where(F.col("status") == "Cancelled").select("customer_id")
    cancelled = events.where(F.col("event") == "CANCEL").select("customer_id")
    last_register = (
        rows.where(F.col("txn_type") == "REGISTER")
        .groupBy("customer_id")
        .agg(F.max("effective_date").alias("__last"))
        .where(F.col("__last").isNotNull())
    )
    cand = join_on_customer(inactive, last_register.withColumnRenamed("customer_id", "customer_id"), "inner")
    cand = cand.join(
        cancelled.withColumnRenamed("customer_id", "__c"),
        cand["customer_id"].eqNullSafe(F.col("__c")),
        "left_anti",
    )
    return cand.select(
        "customer_id",
        F.lit("NON RENEW").alias("event"),
        F.lit("NON RENEW").alias("sub_type"),
        add_years(F.col("__last")).alias("event_date"),
        F.lit(None).cast("bigint").alias("src_seq"),
    )


def customer_events(
    events: DataFrame, status: DataFrame, renewals: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Binds, surviving cancels and non-renewals, with age in months since the cohort.

    Cancels of customers who are still active are dropped. Columns:
    customer_id, event, sub_type, event_date, src_seq, cohort_month, age_months.
    """
    active = status.where(F.col("status") == "Active").select(F.col("customer_id").alias("__a"))
    cancels = events.where(F.col("event") == "CANCEL").join(
        active, F.col("customer_id").eqNullSafe(F.col("__a")), "left_anti"
    )
    kept = events.where(F.col("event") == "BIND").unionByName(cancels).unionByName(renewals)
    kept = join_on_customer(kept, cohorts.select("customer_id", "cohort_month"))
    age = age_in_months(F.col("cohort_month"), F.col("event_date"))
    return kept.select(*EVENT_COLUMNS, "cohort_month", age.cast("int").alias("age_months"))

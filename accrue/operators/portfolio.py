"""The agency's book of business: size, retention of customers and growth of written premium."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.functions.dates import calendar_months, month_start
from accrue.functions.money import MONEY, zero_if_null


def _customers() -> F.Column:
    """Distinct customers; all rows without an id are one customer."""
    return F.count_distinct(F.struct("customer_id"))


def book_of_business(dimension: DataFrame, policies: DataFrame, targets: DataFrame) -> DataFrame:
    """Policies, customers, premium and revenue by start month, producer, state and product.

    ``dimension`` is ``policy_dimension_wide``; riders take the producer and state of their
    parent. Columns: start_month, producer, state, product, n_policies, n_customers, premium, revenue.
    """
    places = policies.select(F.col("policy_id").alias("parent_policy_id"), "producer", "state")
    rows = dimension.join(places, "parent_policy_id", "left").join(
        targets.select("policy_id", "total_premium", "revenue_target"), "policy_id", "left"
    )
    return rows.groupBy(month_start(F.col("effective_date")).alias("start_month"), "producer", "state", "product").agg(
        F.count(F.lit(1)).alias("n_policies"),
        _customers().alias("n_customers"),
        F.sum(zero_if_null(F.col("total_premium"))).cast(MONEY).alias("premium"),
        F.sum(zero_if_null(F.col("revenue_target"))).cast(MONEY).alias("revenue"),
    )


def cohort_retention(dimension: DataFrame) -> DataFrame:
    """How many customers of each cohort month still have cover at each age in months.

    A policy covers ``term_months`` calendar months from the month it starts in. Columns:
    cohort_month, age, cohort_customers, active_customers, retention.
    """
    rows = dimension.where(F.col("effective_date").isNotNull() & F.col("term_months").isNotNull())
    sizes = rows.groupBy("cohort_month").agg(_customers().alias("cohort_customers"))
    first_age = calendar_months(F.col("cohort_month"), F.col("effective_date"))
    # Policies that start alike cover the same months, so they are merged before they are spread out.
    spans = rows.select("cohort_month", "customer_id", first_age.cast("int").alias("first"), "term_months").distinct()
    covered = spans.select(
        "cohort_month", "customer_id", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("term_months") - 1)).alias("age")
    )
    active = covered.groupBy("cohort_month", "age").agg(_customers().alias("active_customers"))
    return active.join(sizes, active["cohort_month"].eqNullSafe(sizes["cohort_month"])).select(
        active["cohort_month"],
        "age",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).cast("double").alias("retention"),
    )


def premium_development(dimension: DataFrame, txns: DataFrame) -> DataFrame:
    """How the written premium of each start month grew with the months until it was processed.

    ``txns`` is ``policy_transactions``. Columns: start_month, product, age, change, cumulative.
    """
    starts = dimension.where(F.col("effective_date").isNotNull()).select(
        "policy_id", "product", F.col("effective_date").alias("__start")
    )
    rows = txns.where(zero_if_null(F.col("premium")) != 0).join(starts, "policy_id")
    months = calendar_months(F.col("__start"), F.coalesce("process_date", "effective_date"))
    changes = rows.groupBy(
        month_start(F.col("__start")).alias("start_month"), "product", F.greatest(F.lit(0), months).cast("int").alias("age")
    ).agg(F.sum("premium").cast(MONEY).alias("change"))
    so_far = Window.partitionBy("start_month", "product").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return changes.withColumn("cumulative", F.sum("change").over(so_far).cast(MONEY))

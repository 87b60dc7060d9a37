"""Customers' cover over time: the book in force at each month end, and gaps between policies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.functions.dates import month_start
from accrue.functions.money import MONEY, zero_if_null
from accrue.operators.policies import FLAT, not_status


def loss_of_cover(policies_with_terms: DataFrame) -> DataFrame:
    """Times in which a customer had no cover between two policies.

    Overlapping and adjoining policies are merged into unbroken cover, whatever their product; flat cancels
    never covered anyone. ``policies_with_terms`` is ``policies.with_terms``. Policies that start on the
    same day are merged first, so a customer has one row per day at most, however many policies it holds.
    Columns: customer_id, cover_end (first day without cover), next_start, gap_days.
    """
    covered = policies_with_terms.where(not_status(FLAT) & F.col("customer_id").isNotNull() & (F.col("effective_date") < F.col("expiry")))
    starts = covered.groupBy("customer_id", "effective_date").agg(F.max("expiry").alias("expiry"))
    before = Window.partitionBy("customer_id").orderBy("effective_date").rowsBetween(Window.unboundedPreceding, -1)
    reached = starts.withColumn("cover_end", F.max("expiry").over(before))
    return reached.where(F.col("effective_date") > F.col("cover_end")).select(
        "customer_id", "cover_end", F.col("effective_date").alias("next_start"), F.datediff("effective_date", "cover_end").alias("gap_days")
    )


def _month_ends(first: F.Column, expiry: F.Column) -> F.Column:
    """The last days of all months from that of ``first`` that lie before ``expiry``; empty if there are none."""
    start, end = month_start(first), F.add_months(month_start(expiry), -1)
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    return F.transform(months, lambda month: F.last_day(month))


def in_force_book(dimension: DataFrame, txns: DataFrame) -> DataFrame:
    """Policies, customers and premium in force at each month end, by carrier and product.

    The premium is what had been written for those policies by then: transactions count from the month end
    on or after their processing. They are summed per policy and month before they are spread over the
    month ends that follow. ``dimension`` is ``policy_dimension_wide``, ``txns`` ``policy_transactions``.
    Columns: month_end, carrier, product, n_policies, n_customers, premium.
    """
    own = dimension.where(F.col("effective_date").isNotNull() & F.col("expiry").isNotNull()).select(
        "policy_id", "customer_id", "carrier", "product", F.col("effective_date").alias("start"), "expiry"
    )
    group = ["month_end", "carrier", "product"]
    book = (
        own.select("customer_id", "carrier", "product", F.explode(_month_ends(F.col("start"), F.col("expiry"))).alias("month_end"))
        .groupBy(*group, "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))  # no group has to hold its customers
        .groupBy(*group)
        .agg(F.sum("n").alias("n_policies"), F.count(F.lit(1)).alias("n_customers"))
    )
    processed = F.last_day(F.coalesce("process_date", "effective_date"))
    written = txns.groupBy("policy_id", processed.alias("processed")).agg(F.sum(zero_if_null(F.col("premium"))).alias("premium"))
    premium = (
        written.where(F.col("processed").isNotNull())
        .join(own, "policy_id")
        .select("carrier", "product", "premium", F.explode(_month_ends(F.greatest("start", "processed"), F.col("expiry"))).alias("month_end"))
        .groupBy(*[F.col(c).alias(f"_{c}") for c in group])
        .agg(F.sum("premium").alias("premium"))
    )
    same = [book[c].eqNullSafe(premium[f"_{c}"]) for c in group]
    return book.join(premium, same, "left").select(*group, "n_policies", "n_customers", zero_if_null(F.col("premium")).cast(MONEY).alias("premium"))

"""What the agency's ledgers owe to others: journal lines, receivables and commission statements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.functions.dates import add_years, month_start
from accrue.functions.money import MONEY, zero_if_null
from accrue.operators.policies import REWRITE, not_status
from accrue.operators.riders import first_label


def dated_allocation(allocation: DataFrame, normalized: DataFrame) -> DataFrame:
    """Written revenue with accounting dates. Columns: policy_id, accounting_date, revenue.

    A row takes the date of its transaction in ``normalized``, which unknown codes and riders lack: then it
    is when the row was processed, or when it took effect.
    """
    dates = normalized.groupBy("feed", "src_seq").agg(F.max("accounting_date").alias("accounting_date"))
    return allocation.join(dates, ["feed", "src_seq"], "left").select(
        "policy_id", F.coalesce("accounting_date", "process_date", "effective_date").alias("accounting_date"), "revenue"
    )


def revenue_journal(written: DataFrame, earned: DataFrame) -> DataFrame:
    """Written and earned revenue as double-entry lines per policy and month; lines of 0 are left out.

    Writing revenue makes it receivable, earning moves it from the deferred account to earned revenue. Both
    inputs have policy_id, accounting_date and revenue; undated rows form a period of their own. Columns:
    policy_id, period, account, debit, credit.
    """
    nothing = F.lit(0).cast(MONEY)
    both = written.select("policy_id", "accounting_date", F.col("revenue").alias("w"), nothing.alias("e")).unionByName(
        earned.select("policy_id", "accounting_date", nothing.alias("w"), F.col("revenue").alias("e"))
    )
    months = both.groupBy("policy_id", month_start(F.col("accounting_date")).alias("period")).agg(F.sum("w").alias("w"), F.sum("e").alias("e"))
    amounts = {"Commission receivable": F.col("w"), "Deferred revenue": F.col("e") - F.col("w"), "Earned revenue": -F.col("e")}
    lines = F.array(*[F.struct(F.lit(account).alias("account"), amount.cast(MONEY).alias("amount")) for account, amount in amounts.items()])
    amount = F.col("line.amount")
    return months.select("policy_id", "period", F.explode(lines).alias("line")).where(amount != 0).select(
        "policy_id", "period", "line.account", F.greatest(amount, nothing).alias("debit"), F.greatest(-amount, nothing).cast(MONEY).alias("credit")
    )


def unbalanced(journal: DataFrame) -> DataFrame:
    """Policies and periods whose debits and credits differ."""
    sums = journal.groupBy("policy_id", "period").agg(F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    return sums.where(F.col("debit") != F.col("credit"))


def _paid_by_label(payments: DataFrame) -> DataFrame:
    """Net payments by the first label that they name; payments without a coverage start are not due yet."""
    net = zero_if_null(F.col("wc_paid")) - zero_if_null(F.col("paid_to_lender")) + zero_if_null(F.col("rider_paid"))
    rows = payments.where(F.col("coverage_start").isNotNull())
    return rows.groupBy(first_label(F.col("labels")).alias("label")).agg(F.sum(net).cast(MONEY).alias("paid"))


def policy_receivables(policies_with_billing: DataFrame, dimension: DataFrame, targets: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is still owed on each policy label after all payments, and payments that belong to none.

    Policies that carriers bill themselves and rewritten ones are left out. ``policies_with_billing`` is
    ``policies.with_billing_type``, ``dimension`` ``policy_dimension_wide`` and ``targets`` ``revenue_targets``.
    Columns: label, premium, paid, balance; and label, paid.
    """
    billed = policies_with_billing.where((F.col("billing_type") != "Direct") & not_status(REWRITE)).select("policy_id", "label")
    written = (
        dimension.select("policy_id", F.col("parent_policy_id").alias("parent"))
        .join(targets.select("policy_id", "total_premium"), "policy_id")
        .groupBy(F.col("parent").alias("policy_id"))
        .agg(F.sum("total_premium").alias("premium"))
    )
    due = billed.join(written, "policy_id", "left").groupBy("label").agg(F.sum(zero_if_null(F.col("premium"))).cast(MONEY).alias("premium"))
    paid = _paid_by_label(payments)
    balances = due.join(paid, "label", "left").withColumn("paid", zero_if_null(F.col("paid")).cast(MONEY))
    return balances.select("label", "premium", "paid", (F.col("premium") - F.col("paid")).cast(MONEY).alias("balance")), paid.join(due, "label", "left_anti")


def producer_commission(earned: DataFrame, dimension: DataFrame, populations: DataFrame, policies: DataFrame) -> DataFrame:
    """Earned revenue and open audits of each producer by month.

    Riders belong to the producer of their parent policy. An audit of an unverified policy is expected a
    year after its start. Columns: producer, period, revenue, open_audits.
    """
    sold = policies.select(F.col("policy_id").alias("parent_policy_id"), "producer", "effective_date")
    parents = dimension.select("policy_id", "parent_policy_id")
    revenue = earned.groupBy("policy_id", month_start(F.col("accounting_date")).alias("period")).agg(F.sum("revenue").alias("revenue"))
    revenue = revenue.join(parents, "policy_id", "left").join(sold, "parent_policy_id", "left").select("producer", "period", "revenue", F.lit(0).alias("open"))
    audits = (
        populations.where("population = 'unverified'")
        .join(sold, F.col("policy_id") == F.col("parent_policy_id"))
        .select("producer", month_start(add_years(F.col("effective_date"))).alias("period"), F.lit(0).cast(MONEY).alias("revenue"), F.lit(1).alias("open"))
    )
    return revenue.unionByName(audits).groupBy("producer", "period").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("open").cast("bigint").alias("open_audits")
    )

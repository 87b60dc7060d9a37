"""Lender, processor and statement fees and the running balances owed to each party."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import month_start
from accrue.functions.money import MONEY, cents, from_cents, rdiv, zero_if_null
from accrue.operators import series as S

PARTIES = ("customer", "lender", "carrier", "agency")


def lender_policy_fees(reconciliation: DataFrame) -> DataFrame:
    """Finance fees written and other fees paid by policy start month.

    Columns: period, finance_fees, fees_paid.
    """
    return (
        reconciliation.where(F.col("policy_effective_date").isNotNull())
        .groupBy(month_start(F.col("policy_effective_date")).alias("period"))
        .agg(
            F.sum(zero_if_null(F.col("finance_fees"))).cast(MONEY).alias("finance_fees"),
            F.sum(zero_if_null(F.col("fees_paid"))).cast(MONEY).alias("fees_paid"),
        )
    )


def prepaid_finance_fees(reconciliation: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Finance fees amortised straight-line from the policy start month.

    Each fee spreads over ``n`` months: ``r2(fee / n)`` a month and the rest in
    the last. Columns: period, amortized.
    """
    n = settings.finance_fee_months
    rows = reconciliation.where(
        F.col("policy_effective_date").isNotNull() & F.col("finance_fees").isNotNull()
    ).select(
        month_start(F.col("policy_effective_date")).alias("__start"),
        cents(F.col("finance_fees")).alias("__fee"),
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"),
    )
    monthly = rdiv(F.col("__fee"), F.lit(n))
    amount = F.when(F.col("k") < n - 1, monthly).otherwise(F.col("__fee") - monthly * (n - 1))
    return rows.groupBy(F.add_months(F.col("__start"), F.col("k")).alias("period")).agg(
        F.sum(from_cents(amount)).cast(MONEY).alias("amortized")
    )


def counterparty_balances(
    reconciliation: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Negated running amounts owed to each party, by policy start month.

    Columns: period, party, amount, balance.
    """
    rows = reconciliation.where(F.col("policy_effective_date").isNotNull())
    per_month = rows.groupBy(month_start(F.col("policy_effective_date")).alias("period")).agg(
        *[F.sum(zero_if_null(F.col(f"owed_{p}"))).cast(MONEY).alias(p) for p in PARTIES]
    )
    months = S.calendar([per_month], start, end)
    dense = S.densify(per_month, months, list(PARTIES))
    stacked = dense.select(
        "period",
        F.explode(
            F.array(*[F.struct(F.lit(p).alias("party"), F.col(p).alias("amount")) for p in PARTIES])
        ).alias("__p"),
    ).select("period", "__p.party", "__p.amount")
    return stacked.select(
        "period",
        "party",
        "amount",
        (-S.running_sum("amount", ["party"])).cast(MONEY).alias("balance"),
    )


def statement_balance(statement: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Negated running open amount on the carrier statement, by policy start month.

    ``statement`` has policy_effective_date and open_amount. Columns: period,
    open_amount, balance.
    """
    per_month = (
        statement.where(F.col("policy_effective_date").isNotNull())
        .groupBy(month_start(F.col("policy_effective_date")).alias("period"))
        .agg(F.sum(zero_if_null(F.col("open_amount"))).cast(MONEY).alias("open_amount"))
    )
    months = S.calendar([per_month], start, end)
    dense = S.densify(per_month, months, ["open_amount"])
    return dense.select(
        "period", "open_amount", (-S.running_sum("open_amount")).cast(MONEY).alias("balance")
    )


def parse_amount_text(col) -> F.Column:
    """Text such as ``1,234.50`` as money; blanks and junk become NULL."""
    return F.regexp_replace(F.trim(col), ",", "").try_cast(MONEY)


def unpaid_installments(
    schedule: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Negated running amount of lender installments with no paid date, by due month.

    ``schedule`` has due_date, paid_date and amount (text with thousands
    separators). Columns: period, unpaid, balance.
    """
    per_month = (
        schedule.where(F.col("paid_date").isNull() & F.col("due_date").isNotNull())
        .groupBy(month_start(F.col("due_date")).alias("period"))
        .agg(F.sum(zero_if_null(parse_amount_text(F.col("amount")))).cast(MONEY).alias("unpaid"))
    )
    months = S.calendar([per_month], start, end)
    dense = S.densify(per_month, months, ["unpaid"])
    return dense.select("period", "unpaid", (-S.running_sum("unpaid")).cast(MONEY).alias("balance"))


def lender_calendar_fees(lender_txns: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Lender fees by transaction month, one column per fee type.

    ``lender_txns`` has txn_date, txn_type and amount. Columns: period, one
    per fee type (spaces become underscores, lower case), total.
    """
    types = list(settings.lender_fee_types)
    names = {t: t.lower().replace(" ", "_") for t in types}
    rows = lender_txns.where(F.col("txn_date").isNotNull() & F.col("txn_type").isin(*types))
    out = rows.groupBy(month_start(F.col("txn_date")).alias("period")).agg(
        *[
            F.sum(F.when(F.col("txn_type") == t, zero_if_null(F.col("amount"))).otherwise(0))
            .cast(MONEY)
            .alias(names[t])
            for t in types
        ],
        F.sum(zero_if_null(F.col("amount"))).cast(MONEY).alias("total"),
    )
    return out


def processor_fees(processor_txns: DataFrame) -> DataFrame:
    """Card processor fees by availability month, less fee credits.

    A fee credit is a row of type ``adjustment``, category ``fee`` and no
    source; its amount reduces the month's fees. Columns: period, fees,
    credits, net_fees.
    """
    credit = (
        (F.col("type") == "adjustment") & (F.col("reporting_category") == "fee") & F.col("source").isNull()
    )
    rows = processor_txns.where(F.col("available_on").isNotNull())
    out = rows.groupBy(month_start(F.to_date(F.col("available_on"))).alias("period")).agg(
        F.sum(zero_if_null(F.col("fee"))).cast(MONEY).alias("fees"),
        F.sum(F.when(credit, zero_if_null(F.col("amount"))).otherwise(0)).cast(MONEY).alias("credits"),
    )
    return out.withColumn("net_fees", (F.col("fees") - F.col("credits")).cast(MONEY))

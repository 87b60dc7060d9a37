"""Monthly report series: written and earned revenue, totals, deferred revenue, liabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import month_start
from accrue.functions.money import MONEY, RATE_AMOUNT, dec, r2, zero_if_null
from accrue.operators import series as S


def wc_written_revenue(rating: DataFrame) -> DataFrame:
    """WC commission by rating month, unrounded. Columns: period, wc_revenue."""
    rows = rating.where(
        F.col("premium").isNotNull()
        & F.col("commission_pct").isNotNull()
        & F.col("effective_date").isNotNull()
    )
    return rows.groupBy(month_start(F.col("effective_date")).alias("period")).agg(
        F.sum(F.col("premium") * F.col("commission_pct") / 100).cast(RATE_AMOUNT).alias("wc_revenue")
    )


def written_revenue_monthly(
    rating: DataFrame, rider_written: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """WC commission, rider revenue (a share of final rider premium) and their total.

    Columns: period, wc_revenue, rider_revenue, total_revenue.
    """
    rider = rider_written.select(
        "period", (F.col("final") * dec(settings.rider_commission_rate)).alias("rider_revenue")
    )
    both = S.combine(
        {"wc_revenue": (wc_written_revenue(rating), "wc_revenue"), "rider_revenue": (rider, "rider_revenue")},
        {"wc_revenue": RATE_AMOUNT, "rider_revenue": RATE_AMOUNT},
    )
    return both.withColumn(
        "total_revenue", (F.col("wc_revenue") + F.col("rider_revenue")).cast(RATE_AMOUNT)
    )


def earned_totals(
    wc_premium: DataFrame, rider_premium: DataFrame, wc_revenue: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Earned premium and revenue for WC and rider, with totals.

    Columns: period, wc_premium, rider_premium, total_premium, wc_revenue,
    rider_revenue, total_revenue.
    """
    both = S.combine(
        {
            "wc_premium": (wc_premium, "earned_premium"),
            "rider_premium": (rider_premium, "earned_premium"),
            "wc_revenue": (wc_revenue, "earned_revenue"),
        }
    )
    rider_rev = (F.col("rider_premium") * dec(settings.rider_commission_rate)).cast(RATE_AMOUNT)
    return both.select(
        "period",
        "wc_premium",
        "rider_premium",
        (F.col("wc_premium") + F.col("rider_premium")).cast(MONEY).alias("total_premium"),
        "wc_revenue",
        rider_rev.alias("rider_revenue"),
        (F.col("wc_revenue") + rider_rev).cast(RATE_AMOUNT).alias("total_revenue"),
    )


def average_premium(wc_written: DataFrame, rider_written: DataFrame, primary: DataFrame) -> DataFrame:
    """Total final premium, new registrations and average premium per registration.

    Columns: period, total_final, register_count, average_premium.
    """
    registers = (
        primary.where((F.col("txn_type") == "REGISTER") & F.col("effective_date").isNotNull())
        .groupBy(month_start(F.col("effective_date")).alias("period"))
        .agg(F.count(F.lit(1)).alias("register_count"))
    )
    both = S.combine(
        {
            "wc_final": (wc_written, "final"),
            "rider_final": (rider_written, "final"),
            "register_count": (registers, "register_count"),
        },
        {"register_count": "bigint"},
    )
    total = (F.col("wc_final") + F.col("rider_final")).cast(MONEY)
    avg = F.when(F.col("register_count") == 0, F.lit(0.0)).otherwise(
        total.cast("double") / F.col("register_count").cast("double")
    )
    return both.select(
        "period", total.alias("total_final"), "register_count", avg.alias("average_premium")
    )


def deferred_revenue(
    written: DataFrame, earned: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Written minus earned revenue per month, and the running balance of the gap.

    ``written`` is ``written_revenue_monthly`` and ``earned`` ``earned_totals``.
    Columns: period, movement, balance.
    """
    months = S.calendar([written, earned], start, end)
    both = S.combine(
        {"w": (written, "total_revenue"), "e": (earned, "total_revenue")},
        {"w": RATE_AMOUNT, "e": RATE_AMOUNT},
    )
    dense = S.densify(both, months, ["w", "e"])
    step = r2(F.col("w")) - r2(F.col("e"))
    return dense.select(
        "period",
        (F.col("w") - F.col("e")).cast(RATE_AMOUNT).alias("movement"),
        (-S.running_sum(step)).cast(MONEY).alias("balance"),
    )


def customer_payments(payments: DataFrame) -> DataFrame:
    """Net customer payments by coverage-start month. Columns: period, paid."""
    net = (
        zero_if_null(F.col("wc_paid")) - zero_if_null(F.col("paid_to_lender"))
    ) + zero_if_null(F.col("rider_paid"))
    return (
        payments.where(F.col("coverage_start").isNotNull())
        .groupBy(month_start(F.col("coverage_start")).alias("period"))
        .agg(F.sum(net).cast(MONEY).alias("paid"))
    )


def customer_liability(
    earned: DataFrame, payments: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Running earned premium less customer payments (not negated).

    Columns: period, earned, paid, liability.
    """
    paid = customer_payments(payments)
    months = S.calendar([earned, paid], start, end)
    both = S.combine({"earned": (earned, "total_premium"), "paid": (paid, "paid")})
    dense = S.densify(both, months, ["earned", "paid"])
    return dense.select(
        "period",
        "earned",
        "paid",
        S.running_sum(r2(F.col("earned")) - r2(F.col("paid"))).cast(MONEY).alias("liability"),
    )


def carrier_remittance(
    due: DataFrame, remitted: DataFrame | None, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Rider carrier position: due, remitted, remaining and negated running remaining.

    ``due`` has (period, due); ``remitted`` has (period, remitted) or is None
    when nothing has been remitted yet. Columns: period, due, remitted,
    remaining, cumulative_remaining.
    """
    inputs = {"due": (due, "due")}
    if remitted is not None:
        inputs["remitted"] = (remitted, "remitted")
    both = S.combine(inputs, {"due": RATE_AMOUNT, "remitted": MONEY})
    if remitted is None:
        both = both.withColumn("remitted", F.lit(0).cast(MONEY))
    months = S.calendar([both], start, end)
    dense = S.densify(both, months, ["due", "remitted"])
    remaining = (F.col("due") - F.col("remitted")).cast(RATE_AMOUNT)
    return dense.select(
        "period",
        "due",
        "remitted",
        remaining.alias("remaining"),
        (-S.running_sum(r2(F.col("due") - F.col("remitted")))).cast(MONEY).alias("cumulative_remaining"),
    )


def operating_result(earned: DataFrame, expenses: DataFrame) -> DataFrame:
    """Earned revenue less ledger expenses per month, and the running result of the year.

    ``earned`` is ``earned_totals`` and ``expenses`` ``ledger_expenses``. Columns: period,
    revenue, expenses, result, year_to_date.
    """
    both = S.combine(
        {"revenue": (earned, "total_revenue"), "expenses": (expenses, "amount")}, {"revenue": RATE_AMOUNT, "expenses": MONEY}
    ).withColumn("result", (F.col("revenue") - F.col("expenses")).cast(RATE_AMOUNT))
    in_year = Window.partitionBy(F.year("period")).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("year_to_date", F.sum("result").over(in_year).cast(RATE_AMOUNT))


def rider_carrier_series(due: DataFrame, remitted: DataFrame) -> DataFrame:
    """The rider carrier's position for every month of the years in which anything was due or remitted.

    Columns: period, due, remitted, remaining, cumulative_remaining, as ``carrier_remittance`` has them.
    """
    both = S.combine({"due": (due, "due"), "remitted": (remitted, "remitted")}, {"due": RATE_AMOUNT, "remitted": MONEY})
    years = both.agg(F.trunc(F.min("period"), "year").alias("lo"), F.add_months(F.trunc(F.max("period"), "year"), 11).alias("hi"))
    ends = years.select(F.explode(F.array("lo", "hi")).alias("period")).where(F.col("period").isNotNull())
    nothing = ends.select("period", F.lit(0).cast(RATE_AMOUNT).alias("due"))
    return carrier_remittance(due.unionByName(nothing), remitted)


def rider_carrier_grid(position: DataFrame) -> DataFrame:
    """Four month-by-year grids in one block of 16 rows each: remitted, due, cumulative and remaining.

    ``position`` is ``rider_carrier_series``. Columns: grid, year, month, row_no, amount.
    """
    grids = {"remitted": "remitted", "due": "due", "cumulative": "cumulative_remaining", "remaining": "remaining"}
    cells = F.array(*[
        F.struct(F.lit(name).alias("grid"), F.lit(16 * k + 2).alias("top"), F.col(column).cast(RATE_AMOUNT).alias("amount"))
        for k, (name, column) in enumerate(grids.items())
    ])
    month = F.month("period")
    return position.select("period", F.explode(cells).alias("c")).select(
        "c.grid", F.year("period").alias("year"), month.alias("month"), (F.col("c.top") + month).alias("row_no"), "c.amount"
    )


def remittances_by_month(remittances: DataFrame) -> DataFrame:
    """Amounts remitted to the rider carrier by month. Columns: period, remitted."""
    return (
        remittances.where(F.col("effective_date").isNotNull())
        .groupBy(month_start(F.col("effective_date")).alias("period"))
        .agg(F.sum(zero_if_null(F.col("net_remit"))).cast(MONEY).alias("remitted"))
    )

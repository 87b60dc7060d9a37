"""Books: general-ledger summaries, cash, closing balances, expenses and payroll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import month_start
from accrue.functions.money import MONEY, zero_if_null


def _net(debit="debit", credit="credit"):
    return zero_if_null(F.col(debit)) - zero_if_null(F.col(credit))


def ledger_expenses(gl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly expenses by department and model line. Columns: period, department, model_line, amount."""
    rows = gl.where((F.col("account_type") == settings.expense_account_type) & F.col("posted_date").isNotNull())
    return rows.groupBy(month_start(F.col("posted_date")).alias("period"), "department", "model_line").agg(
        F.sum(_net()).cast(MONEY).alias("amount")
    )


def balance_sheet_movements(gl: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly balance-sheet movement by account type. Columns: period, account_type, movement."""
    rows = gl.where(F.col("account_type").isin(*settings.balance_sheet_types) & F.col("posted_date").isNotNull())
    return rows.groupBy(month_start(F.col("posted_date")).alias("period"), "account_type").agg(
        F.sum(_net()).cast(MONEY).alias("movement")
    )


def trust_movements(cash: DataFrame, negate_accounts: Sequence[str]) -> DataFrame:
    """Monthly cash movement per account; trust accounts' signs are flipped.

    ``cash`` has txn_date, account and amount. Only the amount is negated.
    Columns: period, account, amount.
    """
    amount = zero_if_null(F.col("amount"))
    signed = F.when(F.col("account").isin(*negate_accounts), -amount).otherwise(amount)
    return (
        cash.where(F.col("txn_date").isNotNull())
        .groupBy(month_start(F.col("txn_date")).alias("period"), "account")
        .agg(F.sum(signed).cast(MONEY).alias("amount"))
    )


def duplicate_balances(balances: DataFrame) -> DataFrame:
    """Daily balances that repeat for the same account and date."""
    return (
        balances.groupBy("account", "balance_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def single_balances(balances: DataFrame) -> DataFrame:
    """The account days with exactly one balance that is not null."""
    days = balances.groupBy("account", "balance_date").agg(
        F.count(F.lit(1)).alias("n"), F.max("closing_balance").alias("closing_balance")
    )
    return days.where((F.col("n") == 1) & F.col("closing_balance").isNotNull()).drop("n")


def bank_reconciliation(cash: DataFrame, balances: DataFrame) -> DataFrame:
    """What the cash lines between two balances of an account leave unexplained.

    Account days with repeated balances are left out (see ``duplicate_balances``). Cash
    lines are summed per account and day first, so the windows see days, not lines. Columns:
    account, balance_date, opening_balance, movement, closing_balance, gap.
    """
    lines = cash.where(F.col("txn_date").isNotNull()).groupBy("account", F.col("txn_date").alias("balance_date")).agg(
        F.sum(zero_if_null(F.col("amount"))).alias("cash")
    )
    days = single_balances(balances).join(lines, ["account", "balance_date"], "full")
    order = Window.partitionBy("account").orderBy("balance_date")
    summed = days.withColumn("__sum", F.sum(F.coalesce("cash", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = summed.where(F.col("closing_balance").isNotNull())
    opening, movement = F.lag("closing_balance").over(order), F.col("__sum") - F.lag("__sum").over(order)
    return rows.select(
        "account",
        "balance_date",
        opening.alias("opening_balance"),
        movement.cast(MONEY).alias("movement"),
        "closing_balance",
        (F.col("closing_balance") - opening - movement).cast(MONEY).alias("gap"),
    )


def uncovered_cash(cash: DataFrame, balances: DataFrame) -> DataFrame:
    """Cash lines that no movement between two balances of their account counts."""
    spans = single_balances(balances).groupBy("account").agg(
        F.min("balance_date").alias("__first"), F.max("balance_date").alias("__last")
    )
    covered = (F.col("txn_date") > F.col("__first")) & (F.col("txn_date") <= F.col("__last"))
    return cash.join(spans, "account", "left").where(~F.coalesce(covered, F.lit(False))).select(cash.columns)


def closing_balances(balances: DataFrame, accounts: Sequence[str] = ()) -> DataFrame:
    """Month-end balance per tracked account (all without a choice) carried forward, and their sum.

    The months are those in which any account has a balance. Each account
    gives its latest balance in or before the month; before its first row it
    gives its first-ever balance. Columns: period, account, closing_balance,
    and a row per period with account NULL holding the sum.
    """
    rows = balances.where(F.col("account").isNotNull() & F.col("balance_date").isNotNull())
    if accounts:
        rows = rows.where(F.col("account").isin(*accounts))
    rows = rows.withColumn("period", month_start(F.col("balance_date")))
    month_end = rows.groupBy("account", "period").agg(
        F.max(F.struct("balance_date", "closing_balance")).alias("__b")
    ).select("account", "period", F.col("__b.closing_balance").alias("__bal"))
    first = rows.groupBy("account").agg(
        F.min(F.struct("balance_date", "closing_balance")).alias("__f")
    ).select(F.col("account").alias("__fa"), F.col("__f.closing_balance").alias("__first"))
    months = balances.where(F.col("balance_date").isNotNull()).select(
        month_start(F.col("balance_date")).alias("period")
    ).distinct()
    # The calendar as one array, so each account is spread over its months without a cross join.
    calendar = months.agg(F.collect_set("period").alias("__months")).withColumn("__all", F.lit(True))
    tracked = rows.select("account", F.lit(True).alias("__all")).distinct()
    spine = tracked.join(calendar, "__all").select("account", F.explode("__months").alias("period"))
    joined = spine.join(month_end, ["account", "period"], "left").join(
        first, F.col("account") == F.col("__fa"), "left"
    )
    w = Window.partitionBy("account").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    carried = joined.withColumn(
        "closing_balance",
        F.coalesce(F.last("__bal", ignorenulls=True).over(w), F.col("__first")).cast(MONEY),
    ).where(F.col("closing_balance").isNotNull() | F.col("__first").isNotNull())
    per_account = carried.select("period", "account", "closing_balance")
    total = per_account.groupBy("period").agg(F.sum("closing_balance").cast(MONEY).alias("closing_balance"))
    return per_account.unionByName(total.select("period", F.lit(None).cast("string").alias("account"), "closing_balance"))


def unified_expenses(
    contractor: DataFrame,
    card: DataFrame,
    bills: DataFrame,
    fees: DataFrame,
    bank: DataFrame,
    chart: DataFrame,
    fee_department: str = "REV",
) -> DataFrame:
    """Recent expenses of five feeds, stacked by feed, month, model line and department.

    Contractor and card spend are negated, bills and fees kept, and bank lines
    (debit − credit) mapped to model lines through the chart of accounts
    (unmapped accounts are reported by ``unmapped_accounts``). Each feed is
    summed on its own; the stack is not summed again. Columns: feed, period,
    model_line, department, amount.
    """
    def summed(df, feed, amount, department=None):
        dept = F.col("department") if department is None else F.lit(department)
        return (
            df.where(F.col("txn_date").isNotNull())
            .groupBy(month_start(F.col("txn_date")).alias("period"), "model_line", dept.alias("department"))
            .agg(F.sum(amount).cast(MONEY).alias("amount"))
            .withColumn("feed", F.lit(feed))
        )

    parts = [
        summed(contractor, "contractor", -zero_if_null(F.col("amount"))),
        summed(card, "card", -zero_if_null(F.col("amount"))),
        summed(bills, "bills", zero_if_null(F.col("amount"))),
        summed(fees.withColumn("model_line", F.col("account")), "fees", zero_if_null(F.col("fee")), fee_department),
        summed(
            bank.join(chart.select(F.col("account").alias("__acct"), "model_line"), F.col("account") == F.col("__acct"), "inner"),
            "bank",
            _net(),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "period", "model_line", "department", "amount")


def unmapped_accounts(bank: DataFrame, chart: DataFrame) -> DataFrame:
    """Bank accounts missing from the chart of accounts, with row counts."""
    return (
        bank.join(chart.select("account"), "account", "left_anti")
        .groupBy("account")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def capitalize_first(col) -> F.Column:
    """Upper-case the first letter and lower-case the rest (not per word)."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 20)))


def split_payroll(payroll: DataFrame) -> DataFrame:
    """A Payroll row net of commission and, when non-zero, a Commission row without memo.

    Commission is regular plus supplemental. The period starts at the pay date
    when missing. Columns: period_start, department, type, name, memo, cost.
    """
    commission = zero_if_null(F.col("commission")) + zero_if_null(F.col("commission_sup"))
    name = capitalize_first(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    base = payroll.select(
        F.coalesce(F.col("period_start"), F.col("pay_date")).alias("period_start"),
        "department",
        name.alias("name"),
        "memo",
        (zero_if_null(F.col("employer_cost")) - commission).alias("__payroll"),
        commission.alias("__commission"),
    )
    rows = base.select(
        "period_start",
        "department",
        "name",
        F.explode(
            F.array(
                F.struct(F.lit("Payroll").alias("type"), F.col("memo").alias("memo"), F.col("__payroll").alias("cost")),
                F.struct(F.lit("Commission").alias("type"), F.lit(None).cast("string").alias("memo"), F.col("__commission").alias("cost")),
            )
        ).alias("__r"),
    ).select("period_start", "department", F.col("__r.type").alias("type"), "name", "__r.memo", "__r.cost")
    return rows.where((F.col("type") == "Payroll") | (F.col("cost") != 0))


def payroll_summary(payroll: DataFrame) -> DataFrame:
    """Monthly payroll cost by department, type, name and memo.

    Columns: period, department, type, name, memo, cost.
    """
    rows = split_payroll(payroll).where(F.col("period_start").isNotNull())
    return rows.groupBy(
        month_start(F.col("period_start")).alias("period"), "department", "type", "name", "memo"
    ).agg(F.sum("cost").cast(MONEY).alias("cost"))

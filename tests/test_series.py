"""Monthly series: alignment on period, dense calendars and running balances."""

import datetime as dt
from decimal import Decimal

from accrue.operators import monthly


def d(text):
    return dt.date.fromisoformat(text)


def series(spark, rows, value, typ="decimal(24,6)"):
    return spark.createDataFrame([(d(p), None if v is None else Decimal(v)) for p, v in rows], f"period date, {value} {typ}")


def test_deferred_revenue_balance_runs_across_months(spark):
    written = series(spark, [("2020-01-01", "120")], "total_revenue")
    earned = series(spark, [("2020-01-01", "10"), ("2020-02-01", "10"), ("2020-03-01", "10")], "total_revenue")
    out = monthly.deferred_revenue(written, earned).orderBy("period").collect()
    assert [r["period"] for r in out] == [d("2020-01-01"), d("2020-02-01"), d("2020-03-01")]
    assert [r["movement"] for r in out] == [Decimal("110"), Decimal("-10"), Decimal("-10")]
    assert [r["balance"] for r in out] == [Decimal("-110.00"), Decimal("-100.00"), Decimal("-90.00")]


def test_carrier_remittance_with_remitted_rows_and_gaps(spark):
    # made-up remittance rows: one without a date, one with a null amount
    remittances = spark.createDataFrame(
        [(d("2020-01-20"), Decimal("50.00")), (d("2020-01-25"), None), (None, Decimal("999.00")),
         (d("2020-04-02"), Decimal("30.00"))],
        "effective_date date, net_remit decimal(18,2)",
    )
    remitted = monthly.remittances_by_month(remittances)
    due = series(spark, [("2020-01-01", "82.005"), ("2020-02-01", "41")], "due")
    out = monthly.carrier_remittance(due, remitted).orderBy("period").collect()
    assert [r["period"] for r in out] == [d("2020-01-01"), d("2020-02-01"), d("2020-03-01"), d("2020-04-01")]
    assert [r["remitted"] for r in out] == [Decimal("50.00"), Decimal("0.00"), Decimal("0.00"), Decimal("30.00")]
    assert [r["remaining"] for r in out] == [Decimal("32.005"), Decimal("41"), Decimal("0"), Decimal("-30")]
    # running sum of the cent-rounded gaps (32.005 rounds half to even to 32.00), negated
    assert [r["cumulative_remaining"] for r in out] == [
        Decimal("-32.00"), Decimal("-73.00"), Decimal("-73.00"), Decimal("-43.00")
    ]


def test_carrier_remittance_without_remittances(spark):
    due = series(spark, [("2020-01-01", "10.5")], "due")
    out = monthly.carrier_remittance(due, None).collect()
    assert [(r["remitted"], r["cumulative_remaining"]) for r in out] == [(Decimal("0.00"), Decimal("-10.50"))]

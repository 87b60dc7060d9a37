"""Lender and card-processor fees by month."""

import datetime as dt
from decimal import Decimal

from accrue.operators import fees


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def test_processor_fees_less_fee_credits(spark):
    # made-up processor balance rows
    rows = spark.createDataFrame(
        [(dt.datetime(2020, 1, 3, 23, 59), "charge", "charge", "py_1", Decimal("100.00"), Decimal("3.20")),
         (dt.datetime(2020, 1, 9), "adjustment", "fee", None, Decimal("1.10"), Decimal("0.00")),
         # an adjustment with a source is not a fee credit
         (dt.datetime(2020, 1, 9), "adjustment", "fee", "py_2", Decimal("9.99"), None),
         (dt.datetime(2020, 2, 1), "charge", "charge", "py_3", Decimal("10.00"), Decimal("0.59")),
         (None, "charge", "charge", "py_4", Decimal("10.00"), Decimal("5.00"))],
        "available_on timestamp, type string, reporting_category string, source string, amount decimal(18,2), fee decimal(18,2)",
    )
    out = {r["period"]: (r["fees"], r["credits"], r["net_fees"]) for r in fees.processor_fees(rows).collect()}
    assert out == {
        d("2020-01-01"): (Decimal("3.20"), Decimal("1.10"), Decimal("2.10")),
        d("2020-02-01"): (Decimal("0.59"), Decimal("0.00"), Decimal("0.59")),
    }


def test_lender_calendar_fees_keep_only_fee_types(spark):
    rows = spark.createDataFrame(
        [(d("2020-01-05"), "Late Fee", Decimal("15.00")), (d("2020-01-06"), "Waive", Decimal("-15.00")),
         (d("2020-01-07"), "Check Charge", Decimal("25.00")), (d("2020-01-08"), "Payment", Decimal("500.00")),
         (d("2020-01-09"), "late fee", Decimal("1.00")), (d("2020-03-01"), "Default Fee", None)],
        "txn_date date, txn_type string, amount decimal(18,2)",
    )
    out = {r["period"]: r.asDict() for r in fees.lender_calendar_fees(rows).collect()}
    jan = out[d("2020-01-01")]
    assert (jan["late_fee"], jan["waive"], jan["check_charge"], jan["total"]) == (
        Decimal("15.00"), Decimal("-15.00"), Decimal("25.00"), Decimal("25.00")
    )
    assert out[d("2020-03-01")]["total"] == Decimal("0.00")
    assert set(out) == {d("2020-01-01"), d("2020-03-01")}


def test_unpaid_installments_parse_text_and_run_negated(spark):
    schedule = spark.createDataFrame(
        [(d("2020-01-15"), None, "1,234.50"), (d("2020-01-20"), d("2020-01-21"), "99.00"),
         (d("2020-03-01"), None, " 10.00 "), (d("2020-03-02"), None, "n/a"), (None, None, "5.00")],
        "due_date date, paid_date date, amount string",
    )
    out = [(r["period"], r["unpaid"], r["balance"]) for r in fees.unpaid_installments(schedule).orderBy("period").collect()]
    assert out == [
        (d("2020-01-01"), Decimal("1234.50"), Decimal("-1234.50")),
        (d("2020-02-01"), Decimal("0.00"), Decimal("-1234.50")),
        (d("2020-03-01"), Decimal("10.00"), Decimal("-1244.50")),
    ]

"""Cash books: trust sign flips and month-end balances carried forward."""

import datetime as dt
from decimal import Decimal

from accrue.operators import books


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def test_trust_movements_flip_only_the_amount_of_trust_accounts(spark):
    # made-up cash lines, one without a date and one without an amount
    cash = spark.createDataFrame(
        [(d("2020-01-03"), "Premium Trust", Decimal("10.00")), (d("2020-01-09"), "Premium Trust", Decimal("-4.00")),
         (d("2020-01-09"), "Operating", Decimal("7.00")), (None, "Operating", Decimal("99.00")),
         (d("2020-02-01"), "Operating", None)],
        "txn_date date, account string, amount decimal(18,2)",
    )
    out = {(r["period"], r["account"]): r["amount"] for r in books.trust_movements(cash, ["Premium Trust"]).collect()}
    assert out == {
        (d("2020-01-01"), "Premium Trust"): Decimal("-6.00"),
        (d("2020-01-01"), "Operating"): Decimal("7.00"),
        (d("2020-02-01"), "Operating"): Decimal("0.00"),
    }


def test_closing_balances_carry_forward_and_start_from_the_first_balance(spark):
    # made-up daily balances; account C is not tracked but its month still counts
    balances = spark.createDataFrame(
        [("A", d("2020-01-05"), Decimal("100.00")), ("A", d("2020-01-20"), Decimal("150.00")),
         ("A", d("2020-03-10"), Decimal("90.00")), ("B", d("2020-02-15"), Decimal("-20.00")),
         ("C", d("2020-04-01"), Decimal("5.00")), ("B", None, Decimal("1000.00"))],
        "account string, balance_date date, closing_balance decimal(18,2)",
    )
    out = {(r["period"], r["account"]): r["closing_balance"]
           for r in books.closing_balances(balances, ["A", "B"]).collect()}
    months = [d("2020-01-01"), d("2020-02-01"), d("2020-03-01"), d("2020-04-01")]
    assert [out[(m, "A")] for m in months] == [Decimal(v) for v in ("150.00", "150.00", "90.00", "90.00")]
    assert [out[(m, "B")] for m in months] == [Decimal("-20.00")] * 4
    assert [out[(m, None)] for m in months] == [Decimal(v) for v in ("130.00", "130.00", "70.00", "70.00")]
    assert len(out) == 12


def test_unified_expenses_sum_each_feed_then_stack(spark):
    money = "decimal(18,2)"
    # made-up expense feeds; contractor and card rows share keys but stay separate feeds
    contractor = spark.createDataFrame(
        [(d("2020-01-05"), "Software", "Eng", Decimal("100.00")), (d("2020-01-20"), "Software", "Eng", Decimal("25.00")),
         (None, "Software", "Eng", Decimal("1.00"))],
        f"txn_date date, model_line string, department string, amount {money}",
    )
    card = spark.createDataFrame(
        [(d("2020-01-07"), "Software", "Eng", Decimal("20.00"))],
        f"txn_date date, model_line string, department string, amount {money}",
    )
    bills = spark.createDataFrame(
        [(d("2020-02-01"), "Rent", None, Decimal("50.00"))],
        f"txn_date date, model_line string, department string, amount {money}",
    )
    fees = spark.createDataFrame(
        [(d("2020-01-31"), "Bank Charges", Decimal("3.00"))], f"txn_date date, account string, fee {money}"
    )
    bank = spark.createDataFrame(
        [(d("2020-01-10"), "1000", "Ops", Decimal("10.00"), Decimal("4.00")),
         (d("2020-01-11"), "9999", "Ops", Decimal("7.00"), None)],
        f"txn_date date, account string, department string, debit {money}, credit {money}",
    )
    chart = spark.createDataFrame([("1000", "Interest")], "account string, model_line string")
    out = {(r["feed"], r["period"], r["model_line"], r["department"]): r["amount"]
           for r in books.unified_expenses(contractor, card, bills, fees, bank, chart).collect()}
    jan, feb = d("2020-01-01"), d("2020-02-01")
    assert out == {
        ("contractor", jan, "Software", "Eng"): Decimal("-125.00"),
        ("card", jan, "Software", "Eng"): Decimal("-20.00"),
        ("bills", feb, "Rent", None): Decimal("50.00"),
        ("fees", jan, "Bank Charges", "REV"): Decimal("3.00"),
        ("bank", jan, "Interest", "Ops"): Decimal("6.00"),
    }
    assert [(r["account"], r["n"]) for r in books.unmapped_accounts(bank, chart).collect()] == [("9999", 1)]

"""Worked examples of the book, retention, development, rider, bank and funnel jobs. All rows are made up."""

from decimal import Decimal

import pytest
from tests.frames import d, frame

from accrue.operators import books, ledger, monthly, portfolio, riders, sales
from accrue.plans import model


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture()
def dimension(spark):
    """Customer a returns after a gap; customer b holds a rider and its parent."""
    data = [
        ("1", "1", "a", "Workers' Comp", "2020-01-20", 12, "2020-01-01"),
        ("2", "2", "a", "Workers' Comp", "2021-03-05", 12, "2020-01-01"),
        ("3", "3", "b", "Workers' Comp", "2020-01-15", 3, "2020-01-01"),
        ("3ah", "3", "b", "A&H", "2020-01-15", 3, "2020-01-01"),
        ("4", "4", None, "Liability", None, None, None),
    ]
    return spark.createDataFrame(
        [(p, q, c, k, d(s) if s else None, t, d(m) if m else None) for p, q, c, k, s, t, m in data],
        "policy_id string, parent_policy_id string, customer_id string, product string, effective_date date, term_months int, cohort_month date",
    )


def test_retention_counts_customers_once_and_sees_them_return(dimension):
    got = {r["age"]: (r["cohort_customers"], r["active_customers"], r["retention"]) for r in portfolio.cohort_retention(dimension).collect()}
    assert got == {**{a: (2, 2, 1.0) for a in range(3)}, **{a: (2, 1, 0.5) for a in [*range(3, 12), *range(14, 26)]}}


def test_book_and_development(spark, dimension):
    policies = frame(spark, "policies", [{"policy_id": "1", "producer": "P", "state": "CA"}, {"policy_id": "3", "state": "NV"}])
    targets = spark.createDataFrame([("1", Decimal("10.00"), Decimal("1.00")), ("3ah", Decimal("5.00"), Decimal("2.00"))],
                                    "policy_id string, total_premium decimal(18,2), revenue_target decimal(18,2)")
    got = rows(portfolio.book_of_business(dimension, policies, targets), "producer", "state", "product", "n_policies", "n_customers", "premium")
    assert got == sorted([
        ("P", "CA", "Workers' Comp", 1, 1, Decimal("10.00")), (None, "NV", "Workers' Comp", 1, 1, Decimal("0.00")),
        (None, "NV", "A&H", 1, 1, Decimal("5.00")), (None, None, "Workers' Comp", 1, 1, Decimal("0.00")),
        (None, None, "Liability", 1, 1, Decimal("0.00"))], key=str)
    txns = spark.createDataFrame(
        [("1", Decimal(1000), d("2020-01-20"), d("2019-12-28")), ("1", Decimal(-300), d("2020-02-01"), d("2020-04-02")), ("1", None, d("2020-02-01"), None)],
        "policy_id string, premium decimal(18,2), effective_date date, process_date date")
    assert rows(portfolio.premium_development(dimension, txns), "age", "change", "cumulative") == [
        (0, Decimal("1000.00"), Decimal("1000.00")), (3, Decimal("-300.00"), Decimal("700.00"))]


def test_rider_registers_and_cancels(spark):
    policies = frame(spark, "policies", [
        {"policy_id": str(i), "product_line": line, "status": status, "rider_billable": "612.00", "effective_date": "2020-01-15"}
        for i, (line, status) in enumerate([("Workers' Comp,A&H", "Cancelled (Midterm)"), ("Liability,A&H", "Cancelled (Flat)"),
                                            ("Liability,A&H", "Cancelled (Rewrite)"), ("Liability", "Expired"), ("Liability,A&H", "Expired")])])
    terms = spark.createDataFrame([(str(i), d("2020-04-20")) for i in range(5)], "policy_id string, expiry date")
    start, end = d("2020-01-15"), d("2020-04-20")
    assert rows(riders.rider_transactions(policies, terms), "policy_id", "txn_type", "premium", "effective_date", "process_date") == [
        ("0ah", "CANCEL - MIDTERM", Decimal("0.00"), end, end), ("0ah", "REGISTER", Decimal("612.00"), start, start),
        ("1ah", "CANCEL - FLAT", Decimal("0.00"), start, end), ("1ah", "REGISTER", Decimal("612.00"), start, start),
        ("4ah", "REGISTER", Decimal("612.00"), start, start)]


def test_rejected_rider_payments(spark):
    paid = [("x", "10.20"), ("x", "10.30"), ("y", "5.10"), ("z", "5.10"), ("x", "1.00")]
    payments = frame(spark, "payments", [{"payment_id": str(i), "labels": k, "coverage_start": "2020-01-01", "rider_paid": v} for i, (k, v) in enumerate(paid)])
    policies = frame(spark, "policies", [
        {"policy_id": "1", "label": "y", "status": "Expired", "payment_plan": "Monthly"},
        {"policy_id": "2", "label": "z", "status": "Expired", "payment_plan": "Semi-Annual"},
        {"policy_id": "3", "label": "z", "status": "Cancelled (Flat)", "payment_plan": None}])
    assert rows(riders.rejected_rider_payments(payments, policies), "label", "policy_id", "reason", "installment", "n_payments", "paid") == [
        ("x", None, "no policy", Decimal("10.20"), 2, Decimal("20.50")), ("z", "2", "unknown plan", Decimal("5.10"), 1, Decimal("5.10"))]


def test_bank_reconciliation(spark):
    balances = frame(spark, "balances", [
        {"account": "a", "balance_date": "2020-01-03", "closing_balance": 100}, {"account": "a", "balance_date": "2020-01-06", "closing_balance": 130},
        {"account": "a", "balance_date": "2020-01-07", "closing_balance": 1}, {"account": "a", "balance_date": "2020-01-07", "closing_balance": 1},
        {"account": "a", "balance_date": "2020-01-08", "closing_balance": None}, {"account": "a", "balance_date": "2020-01-09", "closing_balance": 130}])
    lines = [("a", "2020-01-02", 7), ("a", "2020-01-05", 25), ("a", "2020-01-10", 9), ("b", "2020-01-05", 1), ("a", None, 2), ("a", "2020-01-06", None)]
    cash = frame(spark, "cash", [{"account": a, "txn_date": t, "amount": v} for a, t, v in lines])
    got = books.bank_reconciliation(cash, balances)
    assert rows(got, "balance_date", "opening_balance", "movement", "gap") == [
        (d("2020-01-03"), None, None, None), (d("2020-01-06"), Decimal("100.00"), Decimal("25.00"), Decimal("5.00")),
        (d("2020-01-09"), Decimal("130.00"), Decimal("0.00"), Decimal("0.00"))]
    assert rows(books.uncovered_cash(cash, balances), "amount") == [(Decimal(v).quantize(Decimal("0.01")),) for v in (1, 2, 7, 9)]
    assert rows(books.duplicate_balances(balances), "balance_date", "n") == [(d("2020-01-07"), 2)]


def test_operating_result_and_carrier_grid(spark):
    earned = spark.createDataFrame([(d("2020-11-01"), Decimal(100)), (d("2020-12-01"), Decimal(120)), (d("2021-01-01"), Decimal(90))], "period date, total_revenue decimal(24,6)")
    spent = spark.createDataFrame([(d("2020-12-01"), None, Decimal(150))], "period date, department string, amount decimal(18,2)")
    assert [(int(a), int(b)) for _, a, b in rows(monthly.operating_result(earned, spent), "period", "result", "year_to_date")] == [(100, 100), (-30, 70), (90, 90)]
    due = spark.createDataFrame([(d("2020-01-01"), Decimal(82))], "period date, due decimal(24,6)")
    remitted = spark.createDataFrame([(d("2020-02-01"), Decimal(50))], "period date, remitted decimal(18,2)")
    cells = monthly.rider_carrier_grid(monthly.rider_carrier_series(due, remitted)).collect()
    assert len(cells) == 48
    by_row = {r["row_no"]: (r["grid"], r["month"], int(r["amount"])) for r in cells}
    assert by_row[3] == ("remitted", 1, 0) and by_row[19] == ("due", 1, 82)
    assert by_row[35] == ("cumulative", 1, -82) and by_row[36] == ("cumulative", 2, -32) and by_row[52] == ("remaining", 2, -50)


def test_cumulative_funnel(spark):
    funnel = spark.createDataFrame([(2020, 1, 2020, 1, "Leads", 3), (2020, 1, 2020, 1, "App Started", 2)],
                                   "effective_year int, effective_month int, created_year int, created_month int, step string, total long")
    assert rows(sales.lead_funnel_cumulative(funnel), "step", "total") == [("App Started", 2), ("Connected", 2), ("DM Reached", 2), ("Leads", 5)]


@pytest.mark.parametrize("partitions", ["8", "16"])
def test_every_written_row_gets_a_share_over_many_partitions(spark, sf01, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        parts = model.ModelParts(spark, sf01)
        spread = parts.allocation.groupBy("policy_id").agg({"revenue": "sum", "row_no": "count"}).toDF("policy_id", "revenue", "n")
        both = parts.targets.join(spread, "policy_id", "left")
        assert both.count() > 10000
        assert both.where("n_rows <> coalesce(n, 0) or revenue_target <> coalesce(revenue, -1)").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ledger_leaves_out_flat_cancels_and_ends_cancelled_riders(spark, sf001):
    parts = model.ModelParts(spark, sf001)
    written = parts.premium_ledger
    assert written.join(parts.dimension_wide, "policy_id", "left_anti").count() == 0
    midterm = parts.dimension_wide.where("is_rider and status = 'Cancelled (Midterm)'").select("policy_id")
    ends = written.where("txn_type = 'MIDTERM CANCEL'").join(midterm, "policy_id", "left_semi")
    assert ends.select("policy_id").distinct().count() == midterm.count() > 0
    assert set(ledger.PREMIUM_LEDGER_COLUMNS) == set(written.columns)

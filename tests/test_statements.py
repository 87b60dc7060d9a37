"""Cover, commission, journal, receivables and intake on small made-up rows."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accrue.operators import cover, fees, statements
from accrue.plans import model
from accrue.streaming import intake
from tests.frames import d, frame


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_overlapping_policies_leave_no_gap(spark):
    spans = [("a", "2019-01-10", "2020-01-10"), ("a", "2019-03-01", "2019-06-01"), ("a", "2020-02-01", "2021-02-01"), ("a", "2021-02-01", "2021-05-01"),
             ("b", "2019-01-01", None), ("b", "2020-01-01", "2020-02-01"), (None, "2019-01-01", "2019-02-01"), (None, "2020-01-01", "2020-02-01")]
    df = spark.createDataFrame([(*s, "Expired") for s in spans], "customer_id string, effective_date string, expiry string, status string")
    df = df.withColumns({c: F.to_date(c) for c in ("effective_date", "expiry")})
    assert rows(cover.loss_of_cover(df), "cover_end") == [("a", d("2020-01-10"), d("2020-02-01"), 22)]


def test_in_force_book_holds_what_was_written_by_then(spark):
    dimension = spark.createDataFrame(
        [("p", "c", "A", "WC", d("2020-01-31"), d("2020-03-31")), ("q", None, "A", "WC", d("2020-02-01"), d("2020-02-20"))],
        "policy_id string, customer_id string, carrier string, product string, effective_date date, expiry date")
    txns = spark.createDataFrame(
        [("p", Decimal(100), d("2020-01-31"), None), ("p", Decimal(-30), d("2020-01-31"), d("2020-02-29")), ("p", Decimal(7), d("2020-01-31"), d("2020-06-01"))],
        "policy_id string, premium decimal(18,2), effective_date date, process_date date")
    assert rows(cover.in_force_book(dimension, txns), "month_end") == [
        (d("2020-01-31"), "A", "WC", 1, 1, Decimal("100.00")), (d("2020-02-29"), "A", "WC", 1, 1, Decimal("70.00"))]


def test_commission_statements_add_up(spark, sf0001):
    got = model.producer_commission(spark, sf0001)
    total = got.agg(F.sum("revenue"), F.sum("open_audits")).first()
    assert total[0] == model.earned_transactions(spark, sf0001).agg(F.sum("revenue")).first()[0]
    assert total[1] == model.audit_populations(spark, sf0001).where("population = 'unverified'").count()
    assert got.groupBy("producer", "period").count().where("count > 1").isEmpty()


def test_riders_and_open_audits_go_to_the_producer(spark):
    policies = frame(spark, "policies", [{"policy_id": "p", "producer": "Ann", "effective_date": "2020-03-10"}])
    dimension = spark.createDataFrame([("p", "p"), ("pah", "p")], "policy_id string, parent_policy_id string")
    earned = spark.createDataFrame([("p", d("2020-03-10"), Decimal(5)), ("pah", d("2020-03-20"), Decimal(2)), ("p", None, Decimal(1))],
                                   "policy_id string, accounting_date date, revenue decimal(18,2)")
    populations = spark.createDataFrame([("p", "c", "unverified")], "policy_id string, contract_id string, population string")
    got = statements.producer_commission(earned, dimension, populations, policies)
    assert rows(got, "period") == [("Ann", None, Decimal("1.00"), 0), ("Ann", d("2020-03-01"), Decimal("7.00"), 0), ("Ann", d("2021-03-01"), Decimal("0.00"), 1)]


def test_payments_without_a_policy_are_set_aside(spark):
    billed = spark.createDataFrame([("p", "L1", "Agency", "Expired"), ("q", "L2", "Direct", "Expired")], "policy_id string, label string, billing_type string, status string")
    dimension = spark.createDataFrame([("p", "p"), ("pah", "p")], "policy_id string, parent_policy_id string")
    targets = spark.createDataFrame([("p", Decimal(100)), ("pah", Decimal(20))], "policy_id string, total_premium decimal(18,2)")
    payments = frame(spark, "payments", [
        {"payment_id": "1", "labels": "L1||L9", "coverage_start": "2020-01-01", "wc_paid": 130, "paid_to_lender": 5}, {"payment_id": "2", "labels": "L1", "wc_paid": 9},
        {"payment_id": "3", "labels": "ERROR - L1", "coverage_start": "2020-01-01", "rider_paid": 4}])
    balances, unmatched = statements.policy_receivables(billed, dimension, targets, payments)
    assert rows(balances, "label") == [("L1", Decimal("120.00"), Decimal("125.00"), Decimal("-5.00"))]
    assert rows(unmatched, "label") == [("ERROR - L1", Decimal("4.00"))]


def test_statement_balance_runs_negated(spark):
    statement = spark.createDataFrame([(d("2020-01-05"), Decimal(10)), (d("2020-01-20"), None), (d("2020-03-01"), Decimal("-4")), (None, Decimal(99))],
                                      "policy_effective_date date, open_amount decimal(18,2)")
    assert [(str(p), str(a), str(b)) for p, a, b in rows(fees.statement_balance(statement), "period")] == [
        ("2020-01-01", "10.00", "-10.00"), ("2020-02-01", "0.00", "-10.00"), ("2020-03-01", "-4.00", "-6.00")]


@pytest.mark.parametrize("name", ["normalized_transactions", "dq_unmapped_values"])
def test_each_feed_is_read_once(spark, sf0001, name):
    plan = getattr(model, name)(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert [plan.count(f"{table}.parquet") for table in ("primary_txns", "other_txns")] == [1, 1]

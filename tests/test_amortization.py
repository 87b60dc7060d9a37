"""Stub amortisation of primary transactions, rating commission and riders."""

from decimal import Decimal

from accrue.operators import amortization as am
from accrue.operators import riders
from tests.frames import d, frame, money


def primary_rows(spark, extra=()):
    rows = [
        {"contract_id": "C1", "txn_type": "REGISTER", "premium": "1200.00", "effective_date": "2020-01-15",
         "process_date": "2020-01-15", "src_seq": 1},
    ]
    return frame(spark, "primary_txns", rows + list(extra))


def by_period(df, value):
    return [(r["period"], r[value]) for r in df.orderBy("period").collect()]


def test_full_year_register_earns_stub_then_twelfths(spark):
    out = by_period(am.wc_earned_premium(primary_rows(spark)), "earned_premium")
    assert [v for _, v in out] == money([52] + [100] * 11 + [48])
    assert out[0][0] == d("2020-01-01") and out[-1][0] == d("2021-01-01")


def test_midyear_change_starts_at_its_own_offset(spark):
    extra = [{"contract_id": "C1", "txn_type": "ENDORSEMENT", "premium": "600.00",
              "effective_date": "2020-07-15", "src_seq": 2}]
    rows = am.wc_amortized_rows(primary_rows(spark, extra), am.contract_anchors(primary_rows(spark, extra)))
    change = rows.where("src_seq = 2").orderBy("offset").collect()
    assert [r["offset"] for r in change] == list(range(6, 13))
    assert [r["amount"] for r in change] == money([50] * 6 + [300])


def test_change_after_the_year_earns_nothing(spark):
    extra = [{"contract_id": "C1", "txn_type": "ENDORSEMENT", "premium": "600.00",
              "effective_date": "2021-03-15", "src_seq": 2}]
    txns = primary_rows(spark, extra)
    rows = am.wc_amortized_rows(txns, am.contract_anchors(txns))
    assert rows.where("src_seq = 2").count() == 0
    gaps = am.wc_amortization_gaps(txns).collect()
    assert [(g["key_value"], g["actual"]) for g in gaps] == [("2", Decimal("0.00"))]


def test_cancel_in_first_month_leaves_only_the_stub(spark):
    extra = [{"contract_id": "C1", "txn_type": "CANCEL PRO RATA", "premium": "0.00",
              "effective_date": "2020-01-20", "src_seq": 3}]
    txns = primary_rows(spark, extra)
    rows = am.wc_amortized_rows(txns, am.contract_anchors(txns)).where("src_seq = 1").collect()
    assert [r["amount"] for r in rows] == money([52])


def test_contracts_with_two_registers_are_not_anchored(spark):
    extra = [
        {"contract_id": "C2", "txn_type": "REGISTER", "premium": "10.00", "effective_date": "2020-01-01", "src_seq": 4},
        {"contract_id": "C2", "txn_type": "REWRITE - REGISTER", "premium": "10.00", "effective_date": "2020-02-01", "src_seq": 5},
        {"contract_id": None, "txn_type": "REGISTER", "premium": "10.00", "effective_date": "2020-02-01", "src_seq": 6},
    ]
    txns = primary_rows(spark, extra)
    anchors = {r["contract_id"] for r in am.contract_anchors(txns).collect()}
    assert anchors == {"C1"}
    bad = am.register_cardinality_violations(txns).collect()
    assert [(r["contract_id"], r["n_registers"], r["n_cancels"]) for r in bad] == [("C2", 2, 0)]


def test_written_premium_splits_registers_from_adjustments(spark):
    extra = [
        {"contract_id": "C1", "txn_type": None, "premium": None, "effective_date": "2020-01-20", "src_seq": 7},
        {"contract_id": "C1", "txn_type": "AUDIT - REVISE", "premium": "-5.00", "effective_date": "2020-01-21", "src_seq": 8},
    ]
    row = am.wc_written_premium(primary_rows(spark, extra)).collect()[0]
    assert (row["registered"], row["adjustment"], row["final"]) == tuple(money([1200, -5, 1195]))


def test_commission_is_amortised_unrounded(spark):
    rating = frame(spark, "rating", [
        {"contract_id": "C1", "effective_date": "2020-01-15", "premium": "1000.00", "commission_pct": "12.34", "src_seq": 1},
    ])
    out = by_period(am.commission_earned(rating, primary_rows(spark)), "earned_revenue")
    values = [v for _, v in out]
    # 1000 * 12.34% = 123.40; m = r2(123.40 / 12) = 10.28; stub = r2(10.28 * 0.52) = 5.35
    assert values[0] == Decimal("5.35")
    assert values[1:12] == money([10.28] * 11)
    assert sum(values) == Decimal("123.40")


def test_rider_proration_and_earning(spark):
    annual = spark.createDataFrame(
        [("L1", "P1", "C9", "Cancelled (Midterm)", "Monthly", d("2020-01-15"), Decimal("51.00"), Decimal("612.00"))],
        "label string, policy_id string, contract_id string, status string, payment_plan string, "
        "start_date date, installment decimal(18,2), annual_premium decimal(18,2)",
    )
    primary = frame(spark, "primary_txns", [
        {"contract_id": "C9", "txn_type": "REGISTER", "premium": "1.00", "effective_date": "2020-01-15", "src_seq": 1},
        {"contract_id": "C9", "txn_type": "CANCEL PRO RATA", "premium": "-1.00", "effective_date": "2020-04-20", "src_seq": 2},
    ])
    written = riders.rider_written_premium(annual, primary).collect()[0]
    assert (written["registered"], written["final"], written["adjustment"]) == tuple(money([612, 160.96, -451.04]))
    earned = by_period(riders.rider_earned_premium(annual, primary), "earned_premium")
    assert [v for _, v in earned] == money([26.52, 51, 51, 32.44])

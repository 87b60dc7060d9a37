"""Written revenue allocation, restated commission and catch-up earning."""

import tracemalloc
from decimal import Decimal

import numpy as np
import pandas as pd

from accrue.operators import earning, ledger, policies
from tests.frames import d, frame, money

PRIMARY = "Northgate Mutual"


def model(spark, pol_rows, prim_rows=(), other_rows=(), rating_rows=()):
    pols = frame(spark, "policies", pol_rows)
    prim = frame(spark, "primary_txns", list(prim_rows))
    oth = frame(spark, "other_txns", list(other_rows))
    rating = frame(spark, "rating", list(rating_rows))
    loans = frame(spark, "loans", [])
    dim = policies.policy_dimension_wide(pols, loans, prim, oth)
    txns = ledger.policy_transactions(dim, prim, oth)
    targets = ledger.revenue_targets(dim, txns, rating)
    return dim, txns, targets


def other_policy(status="Expired", expiration="2021-01-01", commission="165.00"):
    return {"policy_id": "P1", "label": "X1 - 01/01/20", "customer_id": "B1", "carrier": "Other Co",
            "product_line": "Workers' Comp", "effective_date": "2020-01-01", "expiration_date": expiration,
            "status": status, "contract_type": "NEW", "other_commission": commission, "src_seq": 1}


def test_catch_up_earning_reaches_premium_known_by_period_end(spark):
    rows = [
        {"record_id": "r1", "policy_id": "P1", "txn_type": "REGISTER", "premium": "1200.00",
         "effective_date": "2020-01-01", "process_date": "2020-01-01", "src_seq": 10},
        # processed exactly on the third period's end, so it counts from the fourth
        {"record_id": "r2", "policy_id": "P1", "txn_type": "ENDORSEMENT", "premium": "450.00",
         "effective_date": "2020-02-01", "process_date": "2020-03-31", "src_seq": 11},
    ]
    dim, txns, targets = model(spark, [other_policy()], other_rows=rows)
    earned = earning.earned_transactions(dim, txns, targets).orderBy("row_no").collect()
    assert [r["premium"] for r in earned] == money([100] * 3 + [150] * 9)
    assert [r["revenue"] for r in earned] == money([10] * 3 + [15] * 9)
    assert earned[3]["accounting_date"] == d("2020-04-01")


def test_audits_are_earned_at_once_and_true_up(spark):
    rows = [
        {"record_id": "r1", "policy_id": "P1", "txn_type": "REGISTER", "premium": "1200.00",
         "effective_date": "2020-01-01", "process_date": "2020-01-01", "src_seq": 10},
        {"record_id": "r2", "policy_id": "P1", "txn_type": "CANCEL PRO RATA", "premium": "-900.00",
         "effective_date": "2020-04-01", "process_date": "2020-04-01", "src_seq": 11},
        {"record_id": "r3", "policy_id": "P1", "txn_type": "AUDIT - CANCELLATION", "premium": "60.00",
         "effective_date": "2020-04-01", "process_date": "2020-06-01", "src_seq": 12},
    ]
    dim, txns, targets = model(
        spark, [other_policy(status="Cancelled (Midterm)", commission="36.00")], other_rows=rows
    )
    term = dim.select("term_months").collect()[0][0]
    assert term == 3
    earned = earning.earned_transactions(dim, txns, targets).orderBy("row_no").collect()
    assert [(r["kind"], r["premium"], r["revenue"]) for r in earned] == [
        ("period", Decimal("100.00"), Decimal("10.00")),
        ("period", Decimal("100.00"), Decimal("10.00")),
        ("period", Decimal("100.00"), Decimal("10.00")),
        ("special", Decimal("60.00"), Decimal("6.00")),
    ]
    assert earned[3]["accounting_date"] == d("2020-06-01")
    assert earning.schedule_gaps(earning.earned_transactions(dim, txns, targets), targets).count() == 0


def test_allocation_gives_the_remainder_to_the_last_row(spark):
    rows = [
        {"record_id": f"r{i}", "policy_id": "P1", "txn_type": "ENDORSEMENT", "premium": "100.00",
         "effective_date": "2020-01-01", "process_date": pd, "src_seq": i}
        for i, pd in [(3, None), (1, "2020-02-01"), (2, "2020-02-01")]
    ]
    dim, txns, targets = model(spark, [other_policy(commission="100.00")], other_rows=rows)
    alloc = ledger.written_revenue_allocation(txns, targets).orderBy("row_no").collect()
    assert [r["src_seq"] for r in alloc] == [1, 2, 3]
    assert [r["revenue"] for r in alloc] == money([33.33, 33.33, 33.34])


def test_allocation_reads_the_written_rows_once(spark, capsys):
    txns = spark.createDataFrame([("P1", 1, "100.00", None)], "policy_id string, src_seq bigint, premium string, process_date date").selectExpr(
        "policy_id", "'other' AS feed", "src_seq", "'REGISTER' AS txn_type", "cast(premium AS decimal(18,2)) AS premium", "process_date",
        "process_date AS effective_date",
    )
    targets = spark.range(1).selectExpr("'P1' AS policy_id", "100.00BD AS total_premium", "7.00BD AS revenue_target", "1L AS n_rows")
    out = ledger.written_revenue_allocation(txns, targets)
    out.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    assert [r["revenue"] for r in out.collect()] == money([7])


def test_restated_commission_books_the_gap_on_the_latest_audit(spark):
    pol = {"policy_id": "P1", "label": "N1 - 01/01/20", "contract_id": "C1", "customer_id": "B1",
           "carrier": PRIMARY, "product_line": "Workers' Comp", "effective_date": "2020-01-01",
           "expiration_date": "2020-12-31", "status": "Cancelled (Midterm)", "contract_type": "NEW", "src_seq": 1}
    prim = [
        {"contract_id": "C1", "txn_type": "REGISTER", "premium": "1200.00", "effective_date": "2020-01-01",
         "process_date": "2020-01-01", "src_seq": 10},
        {"contract_id": "C1", "txn_type": "CANCEL PRO RATA", "premium": "-900.00", "effective_date": "2020-04-01",
         "process_date": "2020-04-01", "src_seq": 11},
        {"contract_id": "C1", "txn_type": "AUDIT - CANCELLATION", "premium": "60.00", "effective_date": "2020-04-01",
         "process_date": "2020-06-01", "src_seq": 12},
        # a zero row is not part of the policy's written rows
        {"contract_id": "C1", "txn_type": "ENDORSEMENT", "premium": "0.00", "effective_date": "2020-04-01",
         "process_date": "2020-06-01", "src_seq": 13},
    ]
    rating = [{"contract_id": "C1", "premium": "1.00", "commission_pct": "1.00", "commission": "36.00", "src_seq": 1},
              {"contract_id": "C1", "premium": "1.00", "commission_pct": "1.00", "commission": None, "src_seq": 2}]
    dim, txns, targets = model(spark, [pol], prim_rows=prim, rating_rows=rating)
    t = targets.collect()[0]
    assert (t["total_premium"], t["revenue_target"], t["n_rows"]) == (Decimal("360.00"), Decimal("36.00"), 3)
    alloc = ledger.written_revenue_allocation(txns, targets)
    out = ledger.restate_commission(alloc, targets, dim).orderBy("row_no").collect()
    assert [r["revenue"] for r in out] == [Decimal("216"), Decimal("-162"), Decimal("10.8")]
    assert [r["commission_expense"] for r in out] == [None, None, Decimal("-28.8")]


def test_rider_split_and_rider_targets(spark):
    pol = {"policy_id": "P7", "label": "N7 - 03/01/20", "contract_id": "C7", "customer_id": None,
           "carrier": PRIMARY, "product_line": "Workers' Comp,A&H", "effective_date": "2020-03-01",
           "expiration_date": "2021-03-01", "status": "Active (New)", "rider_billable": "612.00", "src_seq": 1}
    dim, txns, targets = model(spark, [pol])
    rows = {r["policy_id"]: r for r in dim.collect()}
    assert set(rows) == {"P7", "P7ah"}
    assert rows["P7ah"]["carrier"] == "Rider Carrier" and rows["P7ah"]["product"] == "A&H"
    assert rows["P7ah"]["parent_policy_id"] == "P7" and rows["P7"]["product"] == "Workers' Comp"
    assert rows["P7"]["cohort_month"] == d("2020-03-01")
    t = {r["policy_id"]: r for r in targets.collect()}
    assert set(t) == {"P7ah"}
    assert (t["P7ah"]["total_premium"], t["P7ah"]["revenue_target"]) == (Decimal("612.00"), Decimal("110.16"))


def test_memory_follows_the_months_returned():
    """One policy among thousands expires in 2999."""
    n = 5000
    batch = pd.DataFrame({
        "policy_id": [f"p{i}" for i in range(n)], "start": [d("2020-01-01")] * n, "n_periods": [12] * (n - 1) + [11_760], "n_special": [0] * n,
        "t_c": [120_000] * n, "r_c": [12_000] * n, "inc_i": [np.array([0])] * n, "inc_amt": [np.array([120_000])] * n,
    })
    kernel = earning._catch_up_kernels()
    tracemalloc.start()
    out = pd.concat(kernel([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    months = out[out["i"] >= 0]
    assert len(months) == 12 * (n - 1) + 11_760
    assert (months.groupby("policy_id")["prem"].sum() == 120_000).all() and (months.groupby("policy_id")["rev"].sum() == 12_000).all()
    assert peak < 60 << 20  # a table of all policies by the longest term would take 470 MB

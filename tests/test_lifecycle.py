"""Audit projections, customer events and the cohort ledger."""

from decimal import Decimal

import pytest

from accrue.operators import audits, cohorts, customers, ledger, policies
from accrue.plans import model
from tests.frames import d, frame

PRIMARY = "Northgate Mutual"


def test_projected_audit_for_unverified_contract_without_audits(spark):
    pols = frame(spark, "policies", [
        {"policy_id": "P1", "label": "N1 - 03/01/19", "contract_id": "C1", "customer_id": "B1", "carrier": PRIMARY,
         "product_line": "Workers' Comp", "effective_date": "2019-03-01", "status": "Expired", "src_seq": 1},
        # a verified policy and an active one never get a projection
        {"policy_id": "P2", "label": "N2 - 03/01/19", "contract_id": "C2", "customer_id": "B1", "carrier": PRIMARY,
         "product_line": "Workers' Comp", "effective_date": "2019-03-01", "status": "Expired", "src_seq": 2},
        {"policy_id": "P3", "label": "N3 - 03/01/20", "contract_id": "C3", "customer_id": "B2", "carrier": PRIMARY,
         "product_line": "Workers' Comp", "effective_date": "2020-03-01", "status": "Active (New)", "src_seq": 3},
    ])
    aud = frame(spark, "audits", [
        {"label": "N2 - 03/01/19", "audit_status": "Verified", "src_seq": 1},
        {"label": "N2 - 03/01/19", "audit_status": "Verified", "src_seq": 1},
        {"label": "N1 - 03/01/19", "audit_status": "Pending", "src_seq": 2},
    ])
    prim = frame(spark, "primary_txns", [
        {"contract_id": "C1", "txn_type": "REGISTER", "premium": "1000.00", "effective_date": "2019-03-01",
         "policy_effective_date": "2019-03-01", "policy_id": "P1", "customer_id": "B1", "src_seq": 5},
        {"contract_id": "C2", "txn_type": "REGISTER", "premium": "1000.00", "effective_date": "2019-03-01",
         "policy_effective_date": "2019-03-01", "policy_id": "P2", "customer_id": "B1", "src_seq": 6},
        {"contract_id": "C2", "txn_type": "AUDIT - EXPIRATION", "premium": "-100.00", "effective_date": "2020-03-01",
         "src_seq": 7},
    ])
    pops = {r["policy_id"]: r["population"] for r in audits.audit_populations(pols, aud).collect()}
    assert pops == {"P1": "unverified", "P2": "verified"}
    rates = {r["direction"]: (r["n_policies"], r["mean_rate"]) for r in
             audits.audit_change_rates(audits.audit_populations(pols, aud), prim).collect()}
    assert rates == {"increase": (0, None), "decrease": (1, -0.1)}
    proj = audits.projected_audits(
        audits.audit_populations(pols, aud), prim, policies.customer_cohorts(pols)
    ).collect()
    assert len(proj) == 1
    p = proj[0]
    assert (p["contract_id"], p["amount"], p["revenue"]) == ("C1", Decimal("350.000000"), Decimal("63.00"))
    assert (p["effective_date"], p["process_date"], p["cohort_month"]) == (
        d("2019-03-01"), d("2020-03-01"), d("2019-03-01"))


def ledger_rows(spark, rows):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], d(r[4]), d(r[5]), Decimal(r[6]), d(r[7]), d(r[8]), r[9]) for r in rows],
        "policy_id string, customer_id string, product string, txn_type string, effective_date date, "
        "process_date date, premium decimal(18,2), cohort_month date, policy_effective_date date, src_seq bigint",
    )


def test_audit_rolls_to_successor_and_policies_end_where_the_next_starts(spark):
    rows = ledger_rows(spark, [
        ("P1", "B1", "WC", "REGISTER", "2019-01-01", "2019-01-01", "1000", "2019-01-01", "2019-01-01", 1),
        ("P1", "B1", "WC", "AUDIT", "2019-01-01", "2019-06-01", "100", "2019-01-01", "2019-01-01", 2),
        ("P2", "B1", "WC", "REGISTER", "2020-01-01", "2020-01-01", "1200", "2019-01-01", "2020-01-01", 3),
    ])
    dim = spark.createDataFrame(
        [("P1", "B1", "WC", d("2019-01-01"), d("2019-01-01")), ("P2", "B1", "WC", d("2019-01-01"), d("2020-01-01"))],
        "policy_id string, customer_id string, product string, cohort_month date, effective_date date",
    )
    chain = cohorts.renewal_chain(rows)
    links = {r["policy_id"]: (r["chain_order"], r["successor_policy_id"], r["is_last"]) for r in chain.collect()}
    assert links == {"P1": (1, "P2", False), "P2": (2, None, True)}
    rolled, moved = cohorts.roll_audits_forward(rows, chain)
    assert [(r["from_policy_id"], r["to_policy_id"], r["new_date"]) for r in moved.collect()] == [
        ("P1", "P2", d("2020-01-01"))]
    ends = {r["policy_id"]: (r["amount"], r["event_date"], r["end_reason"])
            for r in cohorts.end_policy_entries(rolled, chain, dim).collect()}
    assert ends == {
        "P1": (Decimal("-1000.00"), d("2020-01-01"), "successor"),
        "P2": (Decimal("-1300.00"), d("2021-01-01"), "one year"),
    }
    cohort = cohorts.cohort_premium(rolled, cohorts.end_policy_entries(rolled, chain, dim))
    moved_audit = cohort.where("txn_type = 'AUDIT'").collect()[0]
    assert (moved_audit["policy_id"], moved_audit["age_months"], moved_audit["amount"]) == ("P2", 12, Decimal("100.00"))
    events = cohorts.cohort_policy_events(cohort).where("policy_id = 'P2'").orderBy("event").collect()
    assert [(e["event"], e["age_months"]) for e in events] == [("End Policy", 24), ("REGISTER", 12)]


def test_last_policy_cancel_decides_its_end_and_moves_to_start(spark):
    rows = ledger_rows(spark, [
        ("P1", "B1", "WC", "REGISTER", "2020-01-01", "2020-01-01", "1000", "2020-01-01", "2020-01-01", 1),
        ("P1", "B1", "WC", "MIDTERM CANCEL", "2020-05-01", "2020-05-10", "-600", "2020-01-01", "2020-01-01", 2),
        ("P1", "B1", "WC", "AUDIT", "2020-01-01", "2020-01-15", "30", "2020-01-01", "2020-01-01", 3),
    ])
    dim = spark.createDataFrame([("P1", "B1", "WC", d("2020-01-01"), d("2020-01-01"))],
                                "policy_id string, customer_id string, product string, cohort_month date, effective_date date")
    chain = cohorts.renewal_chain(rows)
    rolled, _ = cohorts.roll_audits_forward(rows, chain)
    ends = cohorts.end_policy_entries(rolled, chain, dim).collect()
    assert [(e["amount"], e["event_date"], e["end_reason"]) for e in ends] == [
        (Decimal("-430.00"), d("2020-05-10"), "midterm cancel")]
    cohort = {r["txn_type"]: r for r in cohorts.cohort_premium(rolled, cohorts.end_policy_entries(rolled, chain, dim)).collect()}
    assert cohort["MIDTERM CANCEL"]["event_date"] == d("2020-01-01")
    # an audit at age 0 is zeroed after the End Policy amount is fixed
    assert cohort["AUDIT"]["amount"] == Decimal("0.00")
    assert cohort["End Policy"]["amount"] == Decimal("-430.00")


def test_customer_events_keep_first_bind_and_surviving_last_cancel(spark):
    rows = spark.createDataFrame(
        [
            ("P1", "B1", "REGISTER", d("2020-01-01"), 5),
            ("P1", "B1", "REINSTATE", d("2019-12-01"), 6),
            ("P1", "B1", "MIDTERM CANCEL", d("2020-03-01"), 7),
            ("P1", "B1", "FLAT CANCEL", d("2020-03-01"), 8),
            ("P2", None, "REGISTER", d("2020-02-01"), 9),
            ("P3", "B3", "REGISTER", d("2020-02-01"), 10),
            ("P3", "B3", "REGISTER", d("2021-02-01"), 11),
        ],
        "policy_id string, customer_id string, txn_type string, effective_date date, src_seq bigint",
    )
    events = {(r["customer_id"], r["event"]): (r["sub_type"], r["event_date"], r["src_seq"])
              for r in customers.bind_cancel_events(rows).collect()}
    assert events == {
        ("B1", "BIND"): ("REINSTATE", d("2019-12-01"), 6),
        ("B1", "CANCEL"): ("FLAT CANCEL", d("2020-03-01"), 8),
        (None, "BIND"): ("REGISTER", d("2020-02-01"), 9),
        ("B3", "BIND"): ("REGISTER", d("2020-02-01"), 10),
    }
    status = spark.createDataFrame([("B1", "Active"), (None, "Cancelled"), ("B3", "Cancelled")],
                                   "customer_id string, status string")
    renewals = customers.non_renewals(rows, status, customers.bind_cancel_events(rows))
    assert {(r["customer_id"], r["event_date"]) for r in renewals.collect()} == {
        (None, d("2021-02-01")), ("B3", d("2022-02-01"))}
    cohorts_df = spark.createDataFrame([("B1", d("2019-12-01")), (None, d("2020-02-01")), ("B3", d("2020-02-01"))],
                                       "customer_id string, cohort_month date")
    out = customers.customer_events(customers.bind_cancel_events(rows), status, renewals, cohorts_df)
    got = {(r["customer_id"], r["event"], r["age_months"]) for r in out.collect()}
    assert got == {("B1", "BIND", 0), (None, "BIND", 0), ("B3", "BIND", 0),
                   (None, "NON RENEW", 12), ("B3", "NON RENEW", 24)}


def test_normalized_types_demote_extra_registers_and_quarantine_unknown(spark):
    prim = frame(spark, "primary_txns", [
        {"contract_id": "C1", "txn_type": "REWRITE", "premium": "1.00", "effective_date": "2020-01-01", "src_seq": 1},
        {"contract_id": "C1", "txn_type": "REGISTER", "premium": "1.00", "effective_date": "2020-02-01", "src_seq": 2},
        {"contract_id": "C1", "txn_type": "", "premium": "1.00", "effective_date": "2020-02-01",
         "process_date": "2020-03-01", "src_seq": 3},
        {"contract_id": "C1", "txn_type": "PREMIUM ADJUSTMENT", "premium": "1.00", "effective_date": "2020-02-01", "src_seq": 4},
        {"contract_id": "C1", "txn_type": "audit - revise", "premium": "1.00", "effective_date": "2020-02-01", "src_seq": 5},
    ])
    oth = frame(spark, "other_txns", [
        {"record_id": "r1", "policy_id": "P9", "txn_type": "REPLACE BINDER", "premium": "1.00",
         "effective_date": "2020-02-01", "src_seq": 6},
    ])
    out = {r["src_seq"]: (r["txn_type"], r["process_date"], r["accounting_date"])
           for r in ledger.normalized_transactions(prim, oth).collect()}
    assert out == {
        1: ("REGISTER", d("2020-01-01"), d("2020-01-01")),
        2: ("ENDORSEMENT", d("2020-02-01"), d("2020-02-01")),
        3: ("EMPTY", d("2020-03-01"), d("2020-03-01")),
        6: ("REINSTATE", d("2020-02-01"), d("2020-02-01")),
    }
    bad = {r["src_seq"]: r["raw_type"] for r in ledger.quarantined_transactions(prim, oth).collect()}
    assert bad == {4: "PREMIUM ADJUSTMENT", 5: "audit - revise"}


def kept_columns(monkeypatch) -> list[set[str]]:
    """The columns of every result that a job keeps from now on."""
    kept, stage = [], model.stage

    def noted(df):
        kept.append(set(df.columns))
        return stage(df)

    monkeypatch.setattr(model, "stage", noted)
    return kept


@pytest.mark.parametrize("job", [model.roll_audits_forward, model.end_policy_entries])
def test_rows_after_the_move_are_not_kept_for_a_single_use(spark, sf0001, monkeypatch, job):
    kept = kept_columns(monkeypatch)
    assert job(spark, sf0001).count() > 0
    assert kept and not any("from_policy_id" in columns for columns in kept)


@pytest.mark.parametrize("job", [model.cohort_premium, model.cohort_policy_events])
def test_end_entries_are_worked_out_once_for_the_cohort_ledger(spark, sf0001, monkeypatch, job):
    kept = kept_columns(monkeypatch)
    assert job(spark, sf0001).where("amount IS NOT NULL").count() > 0
    assert sum("end_reason" in columns for columns in kept) == 1

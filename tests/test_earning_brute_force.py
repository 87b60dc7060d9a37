"""Catch-up earning against an exact re-computation in plain Python.

Every policy below is made up for the test. The expected schedule is built
row by row with ``Fraction`` from the rule itself: month ``i`` earns the
ordinary premium processed before the month ends, less what earlier months
earned, over ``max(1, 12 - i)``; revenue uses the same share times R / T;
the last month (or the last special row) takes the remainders.
"""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from accrue.operators import earning
from tests.test_earning import model


def r2(x: Fraction) -> Fraction:
    """Round to cents, half to even, exactly."""
    cents = x * 100
    q, r = divmod(cents.numerator, cents.denominator)
    twice = 2 * r
    if twice > cents.denominator or (twice == cents.denominator and q % 2 == 1):
        q += 1
    return Fraction(q, 100)


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return dt.date(year, month, min(d.day, (nxt - dt.timedelta(days=1)).day))


def expected(start, term, rows, revenue_target):
    """Brute-force earned rows: list of (kind, premium, revenue)."""
    T = sum((Fraction(Decimal(r["premium"] or "0")) for r in rows), Fraction(0))
    R = Fraction(Decimal(revenue_target))
    rate = Fraction(0) if T == 0 else R / T
    special = [r for r in rows if "AUDIT" in r["txn_type"] or "FLAT" in r["txn_type"]]
    ordinary = [r for r in rows if r not in special]
    out, earned_p, earned_r = [], Fraction(0), Fraction(0)
    for i in range(term):
        end = add_months(start, i + 1) - dt.timedelta(days=1)
        known = sum(
            (Fraction(Decimal(r["premium"] or "0")) for r in ordinary
             if r["process_date"] and dt.date.fromisoformat(r["process_date"]) < end),
            Fraction(0),
        )
        e = (known - earned_p) / max(1, 12 - i)
        if i == term - 1 and not special:
            p, v = T - earned_p, R - earned_r
        else:
            p, v = r2(e), r2(e * rate)
        out.append(("period", p, v))
        earned_p, earned_r = earned_p + p, earned_r + v
    special.sort(key=lambda r: (r["process_date"] is None, r["process_date"] or "", r["src_seq"]))
    for k, r in enumerate(special):
        own = Fraction(Decimal(r["premium"] or "0"))
        if k == len(special) - 1:
            p, v = T - earned_p, R - earned_r
        else:
            p, v = own, r2(own * rate)
        out.append(("special", p, v))
        earned_p, earned_r = earned_p + p, earned_r + v
    return out


def policy(pid, start, end, commission, status="Expired"):
    return {"policy_id": pid, "label": f"X{pid} - 01/01/20", "customer_id": "B1", "carrier": "Other Co",
            "product_line": "Workers' Comp", "effective_date": start, "expiration_date": end,
            "status": status, "contract_type": "NEW", "other_commission": commission, "src_seq": 1}


def txn(seq, pid, code, premium, process_date):
    return {"record_id": f"r{seq}", "policy_id": pid, "txn_type": code, "premium": premium,
            "effective_date": "2020-01-15", "process_date": process_date, "src_seq": seq}


CASES = {
    # amounts large enough that products of cents pass 2^62
    "BIG": (policy("BIG", "2020-01-15", "2021-01-15", "9876543210.99"), [
        txn(1, "BIG", "REGISTER", "98765432109876.53", "2020-01-15"),
        txn(2, "BIG", "ENDORSEMENT", "-1234567890123.45", "2020-05-31"),
        txn(3, "BIG", "ENDORSEMENT", "333.33", None),
    ]),
    # an 18-month term reaches a divisor of 12 - i <= 0
    "LONG": (policy("LONG", "2020-01-31", "2021-07-31", "100.01"), [
        txn(4, "LONG", "REGISTER", "1000.01", "2020-02-28"),
        txn(5, "LONG", "ENDORSEMENT", "77.77", "2021-03-01"),
    ]),
    # zero total premium with a non-zero target, and specials with a null date
    "ZERO": (policy("ZERO", "2020-03-01", "2021-03-01", "50.00"), [
        txn(6, "ZERO", "REGISTER", "500.00", "2020-03-01"),
        txn(7, "ZERO", "AUDIT - EXPIRATION", "-200.00", None),
        txn(8, "ZERO", "CANCEL - FLAT", "-300.00", "2020-03-01"),
    ]),
    # negative ordinary premium and a late process date past the term
    "NEG": (policy("NEG", "2020-06-10", "2021-06-10", "19.99"), [
        txn(9, "NEG", "REGISTER", "-10.03", "2020-06-10"),
        txn(10, "NEG", "ENDORSEMENT", "41.17", "2022-01-01"),
        txn(11, "NEG", "NEGATE AUDIT", "1.01", "2020-09-09"),
        txn(12, "NEG", "AUDIT - REVISE", "2.02", "2020-09-09"),
    ]),
}


def test_catch_up_earning_matches_exact_recomputation(spark):
    pols = [p for p, _ in CASES.values()]
    rows = [r for _, rs in CASES.values() for r in rs]
    dim, txns, targets = model(spark, pols, other_rows=rows)
    terms = {r["policy_id"]: r["term_months"] for r in dim.collect()}
    got = {}
    for r in earning.earned_transactions(dim, txns, targets).orderBy("policy_id", "row_no").collect():
        got.setdefault(r["policy_id"], []).append((r["kind"], Fraction(r["premium"]), Fraction(r["revenue"])))
    assert terms["LONG"] == 18
    for pid, (pol, rs) in CASES.items():
        start = dt.date.fromisoformat(pol["effective_date"])
        want = expected(start, terms[pid], rs, pol["other_commission"])
        assert got[pid] == want, pid
        assert sum(p for _, p, _ in got[pid]) == sum(Fraction(Decimal(r["premium"])) for r in rs)

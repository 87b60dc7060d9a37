"""Payroll split, deal scoping and prospect grids on small made-up rows."""

import datetime as dt
from decimal import Decimal

from accrue.operators import books, sales


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def test_payroll_splits_commission_and_capitalises_only_the_first_letter(spark):
    # made-up payroll runs
    payroll = spark.createDataFrame(
        [("mary ann", "SMITH", "Sales", "bonus run", d("2020-01-01"), d("2020-01-15"), Decimal("1000.00"), Decimal("100.00"), Decimal("50.00")),
         ("joe", "doe", "Ops", None, None, d("2020-02-03"), Decimal("500.00"), None, Decimal("0.00")),
         ("mary ann", "smith", "Sales", "bonus run", d("2020-01-16"), d("2020-01-31"), Decimal("1000.00"), Decimal("0.00"), Decimal("0.00"))],
        "first_name string, last_name string, department string, memo string, period_start date, pay_date date, "
        "employer_cost decimal(18,2), commission decimal(18,2), commission_sup decimal(18,2)",
    )
    out = {(r["period"], r["type"], r["name"], r["memo"]): r["cost"] for r in books.payroll_summary(payroll).collect()}
    assert out == {
        (d("2020-01-01"), "Payroll", "Mary ann smith", "bonus run"): Decimal("1850.00"),
        (d("2020-01-01"), "Commission", "Mary ann smith", None): Decimal("150.00"),
        (d("2020-02-01"), "Payroll", "Joe doe", None): Decimal("500.00"),
    }


def test_scoped_deals_or_of_and_groups_null_safe(spark):
    deals = spark.createDataFrame(
        [(1, "p1", "closedlost", False, 7), (2, "p1", "open", False, 8), (3, "p2", "closedlost", False, None),
         (4, "p3", None, False, 7), (5, "p1", "open", True, 7), (6, "p3", "closedlost", False, 7)],
        "deal_id bigint, pipeline_id string, stage_id string, archived boolean, owner_id bigint",
    )
    groups = [[("stage_id", "NEQ", "closedlost"), ("pipeline_id", "NEQ", "p2")], [("pipeline_id", "EQ", "p2")]]
    stages = spark.createDataFrame([("open", "Open")], "stage_id string, stage_label string")
    owners = spark.createDataFrame([(7, "Ann", "Lee")], "owner_id bigint, first_name string, last_name string")
    out = {r["deal_id"]: (r["stage_label"], r["owner_name"])
           for r in sales.scoped_deals(deals, groups, stages=stages, owners=owners).collect()}
    # deal 4 has a NULL stage, which NEQ keeps; archived deal 5 and closed deal 6 drop
    assert out == {2: ("Open", "8"), 3: ("closedlost", None), 4: (None, "Ann Lee")}


def test_prospect_grids_count_early_imports_by_effective_month(spark):
    prospects = spark.createDataFrame(
        [(2020, 2, 2020, 6, "x", "Bureau", 3), (2020, 5, 2020, 7, "x", "Sales Declined", 2),
         (2020, 5, 2020, 5, "x", "Sales Approved", 4), (2020, 3, None, None, "x", "Market Hold", 1),
         (2020, 6, 2020, 3, "x", "Other", 9), (2020, 11, 2021, 2, "x", "Sales Approved", 5), (2021, 2, 2021, 3, None, "Bureau", 7)],
        "created_year int, created_month int, effective_year int, effective_month int, class_code string, stage string, total bigint",
    )
    folded = sales.fold_prospects(prospects)
    rows = {(r["view"], r["year"], r["month"]): r.asDict() for r in sales.prospect_grids(folded).collect()}
    assert rows["created", 2020, 2]["total"] == 3 and rows["created", 2020, 2]["risk"] == 3
    assert rows["created", 2021, 2]["total"] == 7
    assert rows["created", 2020, 5]["market_approved"] == 2 and rows["created", 2020, 5]["sales_approved"] == 4
    # February to June is an early import, May to July and November to next February come after
    # creation; the others are not after creation, or an import effective before its cutoff
    assert {k[1:] for k in rows if k[0] == "effective"} == {(2020, 6), (2020, 7), (2021, 2)}
    assert rows["effective", 2021, 2]["sales_approved"] == 5
    totals = {(r["created_month"], r["stage"]): r["total"] for r in sales.prospect_totals(folded).collect()}
    assert totals == {(2, "Risk"): 3, (5, "Market Approved"): 2, (5, "Sales Approved"): 4, (6, "Other"): 9, (11, "Sales Approved"): 5}
    classes = {r["class_code"]: (r["total"], r["risk"]) for r in sales.prospect_classes(folded).collect()}
    assert classes == {"x": (24, 4)}

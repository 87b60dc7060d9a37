"""Cohort ledger: written rows placed on each customer's timeline.

Each policy in a customer's renewal chain ends with an ``End Policy`` row that
reverses its total, dated when the next policy starts (or when the last one is
cancelled or runs out). Audits of a renewed policy are moved onto its
successor. Ages are calendar months since the customer's cohort month. One
customer may hold a large share of all policies, so the chain is numbered month
by month, and every per-policy step is an aggregate joined back on the policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.functions.dates import add_years, age_in_months
from accrue.functions.money import MONEY
from accrue.operators.policies import contains

CHAIN_COLUMNS = [
    "policy_id", "customer_id", "product", "chain_order", "successor_policy_id", "successor_date",
    "is_last",
]

COHORT_COLUMNS = [
    "policy_id", "customer_id", "product", "txn_type", "event_date", "process_date", "amount",
    "cohort_month", "policy_effective_date", "chain_order", "is_last", "age_months", "src_seq",
]


def event_date(type_col, effective, process) -> F.Column:
    """Registers, audits and flat cancels are dated when effective, the rest when processed."""
    keep = (type_col == "REGISTER") | contains(type_col, "AUDIT") | contains(type_col, "FLAT")
    return F.when(keep, effective).otherwise(process)


def number_opening_rows(opening: DataFrame) -> DataFrame:
    """Number rows per customer and product by effective date, then src_seq, as ``seq``.

    Rows are numbered within each month and then moved on by the count of the earlier
    months, so a customer's rows are spread over as many tasks as they have months.
    """
    keys = ["customer_id", "product"]
    rows = opening.withColumn("__month", F.trunc("effective_date", "month"))
    in_month = Window.partitionBy(*keys, "__month").orderBy("effective_date", "src_seq")
    earlier = Window.partitionBy(*keys).orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = rows.groupBy(*keys, "__month").agg(F.count(F.lit(1)).alias("__n")).select(
        F.col("customer_id").alias("__customer_id"),
        F.col("product").alias("__product"),
        F.col("__month").alias("__m"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"),
    )
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("customer_id", "__customer_id"), ("product", "__product"), ("__month", "__m"))]
    numbered = rows.withColumn("seq", F.row_number().over(in_month)).join(months, same)
    return numbered.select(*opening.columns, (F.col("seq") + F.col("__before")).cast("int").alias("seq"))


def renewal_chain(rows: DataFrame) -> DataFrame:
    """Order policies per customer and product and link each to its successor.

    ``rows`` has policy_id, customer_id, product, txn_type (canonical),
    effective_date, process_date and src_seq. Opening rows (REGISTER,
    REINSTATE) are numbered per (customer, product) by effective date, then
    src_seq; a policy's order is the number of its last opening row.
    Columns: ``CHAIN_COLUMNS``.
    """
    opening = rows.where(F.col("txn_type").isin("REGISTER", "REINSTATE")).select(
        "policy_id",
        "customer_id",
        "product",
        "effective_date",
        "src_seq",
        F.when(F.col("txn_type") == "REGISTER", F.col("effective_date"))
        .otherwise(F.col("process_date"))
        .alias("open_date"),
    )
    numbered = number_opening_rows(opening)
    policies = numbered.groupBy("policy_id", "customer_id", "product").agg(
        F.max("seq").alias("chain_order")
    )
    sizes = numbered.groupBy("customer_id", "product").agg(F.max("seq").alias("__n")).select(
        F.col("customer_id").alias("__sc"), F.col("product").alias("__sp"), "__n"
    )
    nxt = numbered.select(
        F.col("customer_id").alias("__nc"),
        F.col("product").alias("__np"),
        F.col("seq").alias("__ns"),
        F.col("policy_id").alias("successor_policy_id"),
        F.col("open_date").alias("successor_date"),
    )
    out = policies.join(
        nxt,
        policies["customer_id"].eqNullSafe(nxt["__nc"])
        & (policies["product"] == nxt["__np"])
        & (nxt["__ns"] == policies["chain_order"] + 1),
        "left",
    ).join(
        sizes,
        F.col("customer_id").eqNullSafe(F.col("__sc")) & (F.col("product") == F.col("__sp")),
        "left",
    )
    return out.select(
        "policy_id",
        "customer_id",
        "product",
        F.col("chain_order").cast("int").alias("chain_order"),
        "successor_policy_id",
        "successor_date",
        (F.col("chain_order") == F.col("__n")).alias("is_last"),
    )


def _with_chain(ledger: DataFrame, chain: DataFrame) -> DataFrame:
    c = chain.select(
        "policy_id", "chain_order", "successor_policy_id", "successor_date", "is_last"
    )
    rows = ledger.join(c, "policy_id", "left")
    return rows.withColumn("is_last", F.coalesce(F.col("is_last"), F.lit(True)))


def dated_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows re-dated for the cohort view, keeping the original dates."""
    return ledger.select(
        "policy_id",
        "customer_id",
        "product",
        "txn_type",
        "effective_date",
        "process_date",
        F.col("premium").alias("amount"),
        "cohort_month",
        "policy_effective_date",
        "src_seq",
        event_date(F.col("txn_type"), F.col("effective_date"), F.col("process_date")).alias("event_date"),
    )


def roll_audits_forward(ledger: DataFrame, chain: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move the audit rows of a renewed policy onto its successor and its start date.

    Returns (all rows after the move, the moved rows). The moved rows keep the
    order, last-policy flag and start date of the policy they came from.
    """
    rows = _with_chain(dated_ledger(ledger), chain)
    move = contains(F.col("txn_type"), "AUDIT") & ~F.col("is_last") & F.col("successor_policy_id").isNotNull()
    rows = rows.withColumn("__moved", move).withColumn("from_policy_id", F.col("policy_id"))
    rows = rows.withColumn(
        "policy_id", F.when(F.col("__moved"), F.col("successor_policy_id")).otherwise(F.col("policy_id"))
    ).withColumn(
        "original_date", F.col("event_date")
    ).withColumn(
        "event_date", F.when(F.col("__moved"), F.col("successor_date")).otherwise(F.col("event_date"))
    )
    moved = rows.where(F.col("__moved")).select(
        "src_seq",
        "from_policy_id",
        F.col("policy_id").alias("to_policy_id"),
        "txn_type",
        "amount",
        "original_date",
        F.col("event_date").alias("new_date"),
    )
    return rows.drop("__moved"), moved


def end_policy_entries(rolled: DataFrame, chain: DataFrame, dimension: DataFrame) -> DataFrame:
    """One ``End Policy`` row per policy reversing its total after audits moved.

    Dated at the successor's start; for a last policy by its first cancel
    (midterm: when processed; flat: the policy start) or a year after the start.
    Columns: policy_id, customer_id, product, event_date, amount, cohort_month,
    policy_effective_date, chain_order, is_last, end_reason, cancel_src_seq.
    """
    is_cancel = contains(F.col("txn_type"), "CANCEL")
    totals = rolled.groupBy("policy_id").agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("__total"),
        F.min(
            F.when(
                is_cancel,
                F.struct(
                    F.col("effective_date").alias("eff"),
                    F.col("src_seq").alias("seq"),
                    F.col("txn_type").alias("type"),
                    F.col("event_date").alias("date"),
                ),
            )
        ).alias("__cancel"),
    )
    attrs = dimension.select(
        "policy_id", "customer_id", "product", "cohort_month",
        F.col("effective_date").alias("policy_effective_date"),
    )
    own = chain.select("policy_id", "chain_order", "successor_date", "successor_policy_id", "is_last")
    rows = totals.join(attrs, "policy_id", "left").join(own, "policy_id", "left")
    last = F.coalesce(F.col("is_last"), F.lit(True)) | F.col("successor_policy_id").isNull()
    start = F.col("policy_effective_date")
    cancel_type = F.col("__cancel.type")
    date = (
        F.when(~last, F.col("successor_date"))
        .when(cancel_type == "MIDTERM CANCEL", F.col("__cancel.date"))
        .when(cancel_type.isNotNull(), start)
        .otherwise(add_years(start))
    )
    reason = (
        F.when(~last, F.lit("successor"))
        .when(cancel_type == "MIDTERM CANCEL", F.lit("midterm cancel"))
        .when(cancel_type.isNotNull(), F.lit("flat cancel"))
        .otherwise(F.lit("one year"))
    )
    return rows.select(
        "policy_id",
        "customer_id",
        "product",
        date.alias("event_date"),
        (-F.col("__total")).cast(MONEY).alias("amount"),
        "cohort_month",
        "policy_effective_date",
        "chain_order",
        last.alias("is_last"),
        reason.alias("end_reason"),
        F.when(last, F.col("__cancel.seq")).alias("cancel_src_seq"),
    )


def cohort_premium(rolled: DataFrame, ends: DataFrame) -> DataFrame:
    """The cohort ledger: moved rows plus End Policy rows, with ages; age-0 audits zeroed.

    A last policy's first cancel row is moved back to the policy start.
    Columns: ``COHORT_COLUMNS``.
    """
    first_cancel = ends.where(F.col("cancel_src_seq").isNotNull()).select(
        F.col("policy_id").alias("__cp"), F.col("cancel_src_seq").alias("__cs")
    )
    rows = rolled.join(
        first_cancel,
        (F.col("policy_id") == F.col("__cp")) & (F.col("src_seq") == F.col("__cs")),
        "left",
    )
    rows = rows.withColumn(
        "event_date",
        F.when(F.col("__cs").isNotNull(), F.col("policy_effective_date")).otherwise(F.col("event_date")),
    )
    body = rows.select(
        "policy_id", "customer_id", "product", "txn_type", "event_date", "process_date",
        F.col("amount").cast(MONEY).alias("amount"), "cohort_month", "policy_effective_date",
        F.col("chain_order").cast("int").alias("chain_order"), "is_last", "src_seq",
    )
    tail = ends.select(
        "policy_id", "customer_id", "product", F.lit("End Policy").alias("txn_type"), "event_date",
        F.lit(None).cast("date").alias("process_date"), "amount", "cohort_month",
        "policy_effective_date", F.col("chain_order").cast("int").alias("chain_order"), "is_last",
        F.lit(None).cast("bigint").alias("src_seq"),
    )
    out = body.unionByName(tail).withColumn(
        "age_months", age_in_months(F.col("cohort_month"), F.col("event_date"))
    )
    zero = contains(F.col("txn_type"), "AUDIT") & (F.col("age_months") <= 0)
    out = out.withColumn(
        "amount", F.when(zero, F.lit(0).cast(MONEY)).otherwise(F.col("amount"))
    )
    return out.select(*COHORT_COLUMNS)


def cohort_policy_events(cohort: DataFrame) -> DataFrame:
    """Per policy: its first opening row (as REGISTER) and its End Policy row, with ages.

    Columns: policy_id, customer_id, event, event_date, amount, cohort_month, age_months.
    """
    opening = cohort.where(F.col("txn_type").isin("REGISTER", "REINSTATE"))
    first = opening.groupBy("policy_id").agg(
        F.min(
            F.struct(
                F.col("age_months").alias("age"),
                F.when(F.col("txn_type") == "REINSTATE", F.lit("REGISTER"))
                .otherwise(F.col("txn_type"))
                .alias("type"),
                F.col("src_seq").alias("seq"),
                "customer_id",
                "event_date",
                "amount",
                "cohort_month",
            )
        ).alias("__f")
    ).select(
        "policy_id",
        F.col("__f.customer_id").alias("customer_id"),
        F.lit("REGISTER").alias("event"),
        F.col("__f.event_date").alias("event_date"),
        F.col("__f.amount").alias("amount"),
        F.col("__f.cohort_month").alias("cohort_month"),
        F.col("__f.age").alias("age_months"),
    )
    ends = cohort.where(F.col("txn_type") == "End Policy").select(
        "policy_id", "customer_id", F.lit("End Policy").alias("event"), "event_date", "amount",
        "cohort_month", "age_months",
    )
    return first.unionByName(ends)

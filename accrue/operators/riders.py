"""Rider (A&H) premium inferred from customer installments.

The agency is not told a rider's annual premium; it is inferred from the
installments customers pay: each payment is snapped to a whole number of heads
at the unit price, the most common installment of a policy is taken, and it
is scaled by the payment plan. Cancelled riders are prorated by days in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import month_offset, month_start
from accrue.functions.money import MONEY, cents, cents_long, dec, from_cents, rdiv
from accrue.operators.amortization import contract_anchors, monthly_sum, stub_amortize
from accrue.operators.ledger import latest_by
from accrue.operators.policies import FLAT, MIDTERM, REWRITE, contains, not_status

ANNUAL_COLUMNS = [
    "label", "policy_id", "contract_id", "status", "payment_plan", "start_date", "installment",
    "annual_premium",
]


def first_label(labels_col) -> F.Column:
    """The first of several labels joined by ``||``."""
    return F.split_part(labels_col, F.lit("||"), F.lit(1))


def label_start_date(label_col) -> F.Column:
    """The start date a label ends with (``... - MM/dd/yy``), years read as 20yy."""
    tail = F.substring_index(label_col, "- ", -1)
    full = F.concat(F.substring(tail, 1, 6), F.lit("20"), F.substring(tail, 7, 2))
    return F.when(F.length(tail) == 8, F.try_to_date(full, "MM/dd/yyyy"))


def snapped_installments(payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rider payments snapped to the unit price. Columns: label, installment, rider_paid."""
    unit_c = int(settings.rider_unit_price * 100)
    rows = payments.where(F.col("coverage_start").isNotNull()).select(
        first_label(F.col("labels")).alias("label"), "rider_paid"
    )
    rows = rows.where(~contains(F.col("label"), "ERROR"))
    heads = rdiv(cents(F.col("rider_paid")), F.lit(unit_c))
    snapped = from_cents(heads * unit_c)
    if settings.rider_exempt_labels:
        snapped = F.when(
            F.col("label").isin(*settings.rider_exempt_labels), F.col("rider_paid")
        ).otherwise(snapped)
    rows = rows.select("label", snapped.cast(MONEY).alias("installment"), "rider_paid")
    return rows.where(F.col("installment") > 0)


def modal_installments(payments: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Most frequent snapped installment per label, smallest on ties.

    Two aggregations (count per value, then the best value per label), both
    with partial aggregation, so a label with many payments stays cheap.
    """
    counts = snapped_installments(payments, settings).groupBy("label", "installment").count()
    best = counts.groupBy("label").agg(
        F.max(F.struct(F.col("count"), (-F.col("installment")).alias("neg"))).alias("__b")
    )
    return best.select("label", (-F.col("__b.neg")).cast(MONEY).alias("installment"))


def _plan_map(settings: Settings):
    pairs = []
    for plan, mult in settings.plan_multipliers.items():
        pairs += [F.lit(plan), F.lit(mult)]
    return F.create_map(*pairs)


def rider_candidates(payments: DataFrame, policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Modal installments joined to their policy, with the plan multiplier (NULL if unknown)."""
    modal = modal_installments(payments, settings)
    pol = latest_by(
        policies.select("label", "policy_id", "contract_id", "status", "payment_plan", "src_seq"),
        "label",
    )
    joined = modal.join(pol, "label", "inner").where(
        ~contains(F.col("status"), "Flat") & ~contains(F.col("status"), "Rewrite")
    )
    mult = F.when(F.col("payment_plan").isNull(), F.lit(None)).otherwise(
        F.try_element_at(_plan_map(settings), F.col("payment_plan"))
    )
    return joined.withColumn("start_date", label_start_date(F.col("label"))).withColumn("__mult", mult)


def rider_annual_premium(payments: DataFrame, policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Annual rider premium per policy label. Columns: ``ANNUAL_COLUMNS``."""
    rows = rider_candidates(payments, policies, settings).where(F.col("__mult").isNotNull())
    return rows.select(
        *ANNUAL_COLUMNS[:-1],
        (F.col("installment") * F.col("__mult")).cast(MONEY).alias("annual_premium"),
    )


def unknown_plan_labels(payments: DataFrame, policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rider labels quarantined for a payment plan outside the table."""
    rows = rider_candidates(payments, policies, settings).where(F.col("__mult").isNull())
    return rows.select("label", "policy_id", "payment_plan")


def unmatched_payment_labels(payments: DataFrame, policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rider labels with installments but no policy of that label."""
    modal = modal_installments(payments, settings)
    return modal.join(policies.select("label"), "label", "left_anti").select("label")


def rejected_rider_payments(payments: DataFrame, policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Labels whose rider payments cannot become annual premium, and why.

    Either no policy has the label, or the payment plan of one that has it is unknown. Columns:
    label, policy_id, reason, payment_plan, installment, n_payments, paid.
    """
    paid = snapped_installments(payments, settings).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("rider_paid").cast(MONEY).alias("paid")
    )
    labels = modal_installments(payments, settings).join(paid, "label")
    own = policies.select("label", "policy_id", "payment_plan", "status", F.lit(True).alias("__found"))
    rows = labels.join(own, "label", "left")
    known = F.coalesce(F.col("payment_plan").isin(*settings.plan_multipliers), F.lit(False))
    dropped = contains(F.col("status"), "Flat") | contains(F.col("status"), "Rewrite")
    reason = F.when(F.col("__found").isNull(), F.lit("no policy")).when(~known & ~dropped, F.lit("unknown plan"))
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "label", "policy_id", "reason", "payment_plan", "installment", "n_payments", "paid"
    )


def rider_transactions(policies: DataFrame, terms: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A register for the billable amount of each rider, and a cancel for cancelled ones.

    ``terms`` is ``policy_terms``: a midterm cancel is dated at the policy's expiry, a flat one
    processed then. Columns: policy_id, txn_type, parent_policy_id, premium, effective_date, process_date.
    """
    rows = policies.where(contains(F.col("product_line"), settings.rider_marker) & not_status(REWRITE)).join(
        terms.select("policy_id", "expiry"), "policy_id", "left"
    )

    def row(txn_type: str, premium, effective: str, process: str) -> F.Column:
        return F.struct(
            F.lit(txn_type).alias("txn_type"), F.coalesce(premium, F.lit(0)).cast(MONEY).alias("premium"),
            F.col(effective).alias("effective_date"), F.col(process).alias("process_date"),
        )

    register = row("REGISTER", F.col("rider_billable"), "effective_date", "effective_date")
    events = (
        F.when(F.col("status") == MIDTERM, F.array(register, row("CANCEL - MIDTERM", F.lit(0), "expiry", "expiry")))
        .when(F.col("status") == FLAT, F.array(register, row("CANCEL - FLAT", F.lit(0), "effective_date", "expiry")))
        .otherwise(F.array(register))
    )
    return rows.select(
        F.concat("policy_id", F.lit(settings.rider_id_suffix)).alias("__rider"), F.col("policy_id").alias("parent_policy_id"), F.explode(events).alias("e")
    ).select(F.col("__rider").alias("policy_id"), "e.txn_type", "parent_policy_id", "e.premium", "e.effective_date", "e.process_date")


def rider_written_rows(annual: DataFrame, primary: DataFrame) -> DataFrame:
    """Annual, final (prorated if cancelled) and adjustment per rider label."""
    anchors = contract_anchors(primary).select("contract_id", "cancel_date")
    rows = annual.join(anchors, "contract_id", "left")
    cancelled = F.col("cancel_date").isNotNull()
    days = F.datediff(F.col("cancel_date"), F.col("start_date"))
    prorated = from_cents(rdiv(days * cents(F.col("annual_premium")), F.lit(365)))
    final = F.when(cancelled, prorated).otherwise(F.col("annual_premium")).cast(MONEY)
    return rows.withColumn("final", final).withColumn(
        "adjustment", (F.col("final") - F.col("annual_premium")).cast(MONEY)
    )


def rider_written_premium(annual: DataFrame, primary: DataFrame) -> DataFrame:
    """Monthly rider written premium by start month. Columns: period, registered, adjustment, final."""
    rows = rider_written_rows(annual, primary).where(F.col("start_date").isNotNull())
    return rows.groupBy(month_start(F.col("start_date")).alias("period")).agg(
        F.sum("annual_premium").cast(MONEY).alias("registered"),
        F.sum("adjustment").cast(MONEY).alias("adjustment"),
        F.sum("final").cast(MONEY).alias("final"),
    )


def rider_amortized_rows(annual: DataFrame, primary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    rows = rider_written_rows(annual, primary)
    p = F.col("start_date")
    e = F.when(
        F.col("cancel_date").isNotNull(),
        month_offset(p, F.col("cancel_date"), settings.days_per_month),
    ).otherwise(F.lit(12))
    return stub_amortize(
        rows, p, F.lit(0), e, cents_long(F.col("annual_premium")), cents_long(F.col("final")), F.lit(1)
    )


def rider_earned_premium(annual: DataFrame, primary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly earned rider premium. Columns: period, earned_premium."""
    return monthly_sum(rider_amortized_rows(annual, primary, settings), "amount", "earned_premium")


def rider_carrier_due(written: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Premium due to the rider carrier per month: its share of final premium (unrounded)."""
    return written.select(
        "period", (F.col("final") * dec(settings.rider_carrier_share)).cast("decimal(24,6)").alias("due")
    )

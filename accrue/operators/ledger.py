"""Written premium ledger: canonical types, chosen rows, targets and revenue.

A policy has few written rows, so they are numbered, summed and compared in windows over the policy, which
share one shuffle. There are no windows over a customer or contract, which may hold a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.money import (
    MONEY,
    RATE_AMOUNT,
    cents_long,
    dec,
    from_cents,
    r2,
    share,
    zero_if_null,
)
from accrue.operators.policies import contains

NORMALIZED_COLUMNS = [
    "feed", "src_seq", "policy_key", "raw_type", "txn_type", "premium", "effective_date",
    "process_date", "accounting_date",
]


def both_feeds(primary: DataFrame, other: DataFrame) -> DataFrame:
    """Both carrier feeds in one shape, keyed by contract id or policy id."""
    p = primary.select(
        F.lit("primary").alias("feed"),
        "src_seq",
        F.col("contract_id").alias("policy_key"),
        F.col("txn_type").alias("raw_type"),
        "premium",
        "effective_date",
        "process_date",
        "policy_id",
        F.col("contract_type").alias("row_contract_type"),
    )
    o = other.select(
        F.lit("other").alias("feed"),
        "src_seq",
        F.col("policy_id").alias("policy_key"),
        F.col("txn_type").alias("raw_type"),
        "premium",
        "effective_date",
        "process_date",
        "policy_id",
        F.lit(None).cast("string").alias("row_contract_type"),
    )
    return p.unionByName(o)


def _code_map(settings: Settings):
    pairs = []
    for raw, canonical in settings.transaction_codes.items():
        pairs += [F.lit(raw), F.lit(canonical)]
    return F.create_map(*pairs)


def classify_types(rows: DataFrame, settings: Settings = DEFAULT, by_policy: bool = False) -> DataFrame:
    """Rewrites become registers, extra registers endorsements, then codes map.

    With ``by_policy``, ``policy_key`` is a policy with few rows, and rows that are already together by it stay so.

    Adds ``txn_type`` (canonical, NULL for a code outside the table),
    ``process_date`` defaulted to the effective date and ``accounting_date``.
    """
    step1 = F.when(F.col("raw_type") == "REWRITE", F.lit("REGISTER")).otherwise(F.col("raw_type"))
    rows = rows.withColumn("__t", step1)
    is_register = F.coalesce(F.col("__t") == "REGISTER", F.lit(False))
    # Only registers are compared, and a policy has few; all other rows are spread out, however many it has.
    spread = F.when(~is_register, F.xxhash64("src_seq"))
    own = Window.partitionBy("policy_key", "feed") if by_policy else Window.partitionBy("feed", "policy_key", spread)
    place = F.struct("effective_date", "src_seq")
    is_first = place.eqNullSafe(F.min(F.when(is_register, place)).over(own))
    rows = rows.withColumn("__t", F.when(is_register & ~is_first, F.lit("ENDORSEMENT")).otherwise(F.col("__t")))
    mapped = F.when(
        F.col("__t").isNull() | (F.col("__t") == ""), F.lit("EMPTY")
    ).otherwise(F.try_element_at(_code_map(settings), F.col("__t")))
    rows = rows.withColumn("txn_type", mapped).drop("__t")
    process = F.coalesce(F.col("process_date"), F.col("effective_date"))
    accounting = F.when(F.col("txn_type") == "REGISTER", F.col("effective_date")).otherwise(process)
    return rows.withColumn("process_date", process).withColumn("accounting_date", accounting)


def normalized_transactions_wide(
    primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Every row of both feeds with canonical types, unknown codes included (txn_type NULL)."""
    return classify_types(both_feeds(primary, other), settings)


def normalized_transactions(
    primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Rows of both feeds with a known code. Columns: ``NORMALIZED_COLUMNS``."""
    wide = normalized_transactions_wide(primary, other, settings)
    return wide.where(F.col("txn_type").isNotNull()).select(*NORMALIZED_COLUMNS)


def quarantined_transactions(
    primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Rows whose code is outside the table, with the code."""
    wide = normalized_transactions_wide(primary, other, settings)
    return wide.where(F.col("txn_type").isNull()).select(
        "feed", "src_seq", "policy_key", "raw_type"
    )


def policy_transactions(
    dimension: DataFrame, primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """The written rows of each policy in the dimension (``policy_dimension_wide``).

    Riders get one register for the billable amount at the start date; primary
    policies take their contract's non-zero rows; other carriers take every row
    of the policy id. Columns: policy_id, feed, src_seq, txn_type (raw),
    premium, effective_date, process_date.
    """
    cols = ["policy_id", "feed", "src_seq", "txn_type", "premium", "effective_date", "process_date"]
    riders = dimension.where(F.col("is_rider") & F.col("rider_billable").isNotNull()).select(
        "policy_id",
        F.lit("rider").alias("feed"),
        "src_seq",
        F.lit("REGISTER").alias("txn_type"),
        F.col("rider_billable").cast(MONEY).alias("premium"),
        "effective_date",
        F.col("effective_date").alias("process_date"),
    )
    is_primary = F.col("carrier") == settings.primary_carrier
    prim_pol = dimension.where(~F.col("is_rider") & is_primary & F.col("contract_id").isNotNull())
    prim_rows = primary.where(zero_if_null(F.col("premium")) != 0).select(
        "contract_id", "src_seq", "txn_type", "premium", "effective_date", "process_date"
    )
    prim = prim_pol.select("policy_id", "contract_id").join(prim_rows, "contract_id", "inner").select(
        "policy_id", F.lit("primary").alias("feed"), "src_seq", "txn_type", "premium",
        "effective_date", "process_date",
    )
    oth_pol = dimension.where(~F.col("is_rider") & ~is_primary).select("policy_id")
    oth = oth_pol.join(
        other.select("policy_id", "src_seq", "txn_type", "premium", "effective_date", "process_date"),
        "policy_id",
        "inner",
    ).select(
        "policy_id", F.lit("other").alias("feed"), "src_seq", "txn_type", "premium",
        "effective_date", "process_date",
    )
    return riders.select(*cols).unionByName(prim.select(*cols)).unionByName(oth.select(*cols))


def revenue_targets(
    dimension: DataFrame, txns: DataFrame, rating: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Premium total and revenue target of every policy that has written rows.

    ``txns`` is ``policy_transactions``. Columns: policy_id, total_premium,
    revenue_target, n_rows.
    """
    totals = txns.groupBy("policy_id").agg(
        F.sum(zero_if_null(F.col("premium"))).cast(MONEY).alias("total_premium"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    commissions = rating.groupBy("contract_id").agg(
        F.sum(zero_if_null(F.col("commission"))).cast(MONEY).alias("__commission")
    )
    dim = dimension.select(
        "policy_id", "is_rider", "carrier", "contract_id", "rider_billable", "other_commission"
    ).join(commissions, "contract_id", "left")
    rider_target = r2(F.col("rider_billable") * dec(settings.rider_commission_rate))
    target = (
        F.when(F.col("is_rider"), rider_target)
        .when(F.col("carrier") == settings.primary_carrier, zero_if_null(F.col("__commission")))
        .otherwise(zero_if_null(F.col("other_commission")))
    )
    if settings.revenue_overrides:
        target = F.when(F.col("policy_id").isin(*settings.revenue_overrides), F.lit(0)).otherwise(target)
    dim = dim.select("policy_id", target.cast(MONEY).alias("revenue_target"))
    return totals.join(dim, "policy_id", "inner").select(
        "policy_id", "total_premium", "revenue_target", "n_rows"
    )


def number_written_rows(txns: DataFrame, name: str = "row_no") -> DataFrame:
    """Number each policy's rows by process date (NULLs last), then src_seq."""
    order = Window.partitionBy("policy_id").orderBy(F.col("process_date").asc_nulls_last(), "src_seq")
    return txns.withColumn(name, F.row_number().over(order))


def written_revenue_allocation(txns: DataFrame, targets: DataFrame) -> DataFrame:
    """Spread each policy's revenue target over its rows pro rata to premium.

    Each row gets ``r2(premium * R / T)`` (0 when T = 0) and the last row the
    rest, so the rows sum to R. Columns: policy_id, row_no, src_seq, txn_type,
    process_date, premium, revenue.
    """
    rows = number_written_rows(txns).join(targets, "policy_id", "inner")
    t_c, r_c = cents_long(F.col("total_premium")), cents_long(F.col("revenue_target"))
    own = F.when(t_c == 0, F.lit(0)).otherwise(share(cents_long(zero_if_null(F.col("premium"))), r_c, t_c))
    rows = rows.withColumn("__rev", own)
    rows = rows.withColumn("__rev_sum", F.sum("__rev").over(Window.partitionBy("policy_id")))
    last = F.col("row_no") == F.col("n_rows")
    revenue = F.when(last, r_c - (F.col("__rev_sum") - F.col("__rev"))).otherwise(F.col("__rev"))
    return rows.select(
        "policy_id",
        "row_no",
        "src_seq",
        "txn_type",
        "process_date",
        "premium",
        from_cents(revenue).alias("revenue"),
        "feed",
        "effective_date",
    )


ALLOCATION_COLUMNS = ["policy_id", "row_no", "src_seq", "txn_type", "process_date", "premium", "revenue"]


def restated_rows(
    allocation: DataFrame, targets: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Every allocated row, with the primary carrier's revenue restated at a flat rate beside it.

    The gap to the target is booked on a policy's latest audit. Adds ``restated`` and ``commission_expense``,
    which are NULL for other carriers and riders, and ``is_primary``.
    """
    primary_policies = dimension.where(
        ~F.col("is_rider") & (F.col("carrier") == settings.primary_carrier)
    ).select("policy_id").distinct().withColumn("is_primary", F.lit(True))
    rate = dec(settings.restated_commission_rate)
    audit = F.when(
        contains(F.col("txn_type"), "AUDIT"),
        F.struct(
            F.col("process_date").isNotNull().alias("has_date"),
            F.col("process_date").alias("pd"),
            (-F.col("src_seq")).alias("neg_seq"),
            (-F.col("row_no")).alias("neg_row"),
        ),
    )
    goals = targets.select("policy_id", "total_premium", "revenue_target")
    rows = allocation.join(primary_policies, "policy_id", "left").join(goals, "policy_id", "left")
    rows = rows.withColumn("__latest", F.max(audit).over(Window.partitionBy("policy_id")))
    gap = F.col("revenue_target") - F.col("total_premium") * rate
    expense = F.when(F.col("is_primary") & (F.col("row_no") == -F.col("__latest.neg_row")), gap)
    return rows.select(
        *allocation.columns,
        F.coalesce("is_primary", F.lit(False)).alias("is_primary"),
        F.when(F.col("is_primary"), zero_if_null(F.col("premium")) * rate).cast(RATE_AMOUNT).alias("restated"),
        expense.cast(RATE_AMOUNT).alias("commission_expense"),
    )


def restate_commission(
    allocation: DataFrame, targets: DataFrame, dimension: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Restate primary-carrier revenue at a flat rate; book the gap on the latest audit.

    Columns: policy_id, row_no, src_seq, revenue, commission_expense.
    """
    rows = restated_rows(allocation, targets, dimension, settings).where("is_primary")
    return rows.select("policy_id", "row_no", "src_seq", F.col("restated").alias("revenue"), "commission_expense")


def latest_by(df: DataFrame, key: str) -> DataFrame:
    """One row per non-null key: the last landed (greatest src_seq)."""
    cols = [c for c in df.columns if c != key]
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct("src_seq", *[c for c in cols if c != "src_seq"])).alias("__best")
    )
    return best.select(key, *[F.col(f"__best.{c}").alias(c) for c in cols])


def movement_buckets(
    normalized_wide: DataFrame, policies: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """New, Renewal, Expansion or Churn, and WC or Cross, for every written row.

    ``normalized_wide`` is ``normalized_transactions_wide`` restricted to known
    codes. Columns: feed, src_seq, movement, product_bucket.
    """
    by_contract = latest_by(
        policies.select("contract_id", "product_line", "contract_type", "src_seq"), "contract_id"
    ).select(
        F.col("contract_id").alias("__ck"),
        F.col("product_line").alias("__c_line"),
    )
    by_policy = latest_by(
        policies.select("policy_id", "product_line", "contract_type", "src_seq"), "policy_id"
    ).select(
        F.col("policy_id").alias("__pk"),
        F.col("product_line").alias("__p_line"),
        F.col("contract_type").alias("__p_type"),
    )
    rows = normalized_wide.join(
        by_contract, (F.col("feed") == "primary") & (F.col("policy_key") == F.col("__ck")), "left"
    ).join(by_policy, (F.col("feed") == "other") & (F.col("policy_key") == F.col("__pk")), "left")
    contract_type = F.when(F.col("feed") == "primary", F.col("row_contract_type")).otherwise(
        F.col("__p_type")
    )
    line = F.when(F.col("feed") == "primary", F.col("__c_line")).otherwise(F.col("__p_line"))
    opening = F.col("txn_type").isin("REGISTER", "REINSTATE")
    movement = (
        F.when(opening & (contract_type == "NEW"), F.lit("New"))
        .when((opening & (contract_type == "RENEWAL")) | contract_type.isNull(), F.lit("Renewal"))
        .when(zero_if_null(F.col("premium")) > 0, F.lit("Expansion"))
        .otherwise(F.lit("Churn"))
    )
    bucket = F.when(line.eqNullSafe(settings.wc_product), F.lit("WC")).otherwise(F.lit("Cross"))
    return rows.select(
        "feed", "src_seq", movement.alias("movement"), bucket.alias("product_bucket"),
        *[c for c in normalized_wide.columns if c not in ("feed", "src_seq")],
    )


PREMIUM_LEDGER_COLUMNS = [
    "policy_id", "row_no", "src_seq", "feed", "raw_type", "txn_type", "effective_date",
    "process_date", "accounting_date", "premium", "revenue", "commission_expense", "billing_type",
    "product", "customer_id", "contract_type", "policy_effective_date", "cohort_month", "movement",
    "product_bucket",
]


def premium_ledger(
    dimension: DataFrame,
    restated: DataFrame,
    projected: DataFrame,
    rider_rows: DataFrame,
    settings: Settings = DEFAULT,
) -> tuple[DataFrame, DataFrame]:
    """The finished written premium ledger and the rows quarantined for unknown codes.

    Rows are each policy's written rows with their allocated revenue (``restated_rows``); the
    primary carrier's revenue is restated and carries the commission expense.
    Types are canonical (extra registers of a policy demoted), dates are
    accounting dates, and policy attributes and movement buckets are attached.
    Cancels of riders (from ``rider_transactions``) and projected audits are
    appended. Flat cancels never reach the dimension, and a projection whose
    policy is not in the dimension is left out with it.
    """
    cancels = rider_rows.where(contains(F.col("txn_type"), "CANCEL")).join(
        dimension.select("policy_id", "src_seq"), "policy_id"
    ).select(
        "policy_id", F.lit(None).cast("int").alias("row_no"), "src_seq", "txn_type", "process_date", "premium",
        F.lit(0).cast(MONEY).alias("revenue"), F.lit("rider").alias("feed"), "effective_date",
    )
    dim = dimension.select(
        "policy_id",
        "billing_type",
        "product",
        "customer_id",
        "contract_type",
        F.col("effective_date").alias("policy_effective_date"),
        "cohort_month",
    )
    opening = F.col("txn_type").isin("REGISTER", "REINSTATE")
    ctype = F.col("contract_type")
    movement = (
        F.when(opening & (ctype == "NEW"), F.lit("New"))
        .when((opening & (ctype == "RENEWAL")) | ctype.isNull(), F.lit("Renewal"))
        .when(zero_if_null(F.col("premium")) > 0, F.lit("Expansion"))
        .otherwise(F.lit("Churn"))
    )
    bucket = F.when(F.col("product") == settings.wc_product, F.lit("WC")).otherwise(F.lit("Cross"))

    def classified(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("policy_key", F.col("policy_id")).withColumnRenamed("txn_type", "raw_type")
        return classify_types(rows, settings, by_policy=True)

    def finished(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("txn_type").isNotNull()).join(dim, "policy_id", "inner")
        revenue = F.coalesce(F.col("restated"), F.col("revenue").cast(RATE_AMOUNT)).cast(RATE_AMOUNT)
        rows = rows.withColumns({"revenue": revenue, "movement": movement, "product_bucket": bucket})
        return rows.select(*PREMIUM_LEDGER_COLUMNS)

    # Riders' cancels are no registers, so they are classified apart, and neither part is shuffled again.
    nothing = F.lit(None).cast(RATE_AMOUNT)
    parts = [classified(restated.drop("is_primary")), classified(cancels.withColumns({"restated": nothing, "commission_expense": nothing}))]
    unknown = [p.where(F.col("txn_type").isNull()).select("policy_id", "row_no", "src_seq", "feed", "raw_type") for p in parts]
    quarantined = unknown[0].unionByName(unknown[1])
    written = finished(parts[0]).unionByName(finished(parts[1]))
    by_contract = latest_by(
        dimension.where(~F.col("is_rider")).select("contract_id", "src_seq", F.col("policy_id").alias("__own")), "contract_id"
    ).drop("src_seq")
    proj = projected.join(by_contract, "contract_id", "left").withColumn("policy_id", F.coalesce("__own", "policy_id")).join(
        dimension.select(
            "policy_id", "billing_type", "product", "contract_type",
            F.col("effective_date").alias("policy_effective_date"),
        ),
        "policy_id",
    ).select(
        "policy_id",
        F.lit(None).cast("int").alias("row_no"),
        F.lit(None).cast("bigint").alias("src_seq"),
        F.lit("projection").alias("feed"),
        F.col("txn_type").alias("raw_type"),
        "txn_type",
        "effective_date",
        "process_date",
        "accounting_date",
        r2(F.col("amount")).alias("premium"),
        F.col("revenue").cast(RATE_AMOUNT).alias("revenue"),
        F.lit(None).cast(RATE_AMOUNT).alias("commission_expense"),
        "billing_type",
        F.coalesce(F.col("product"), F.lit(settings.wc_product)).alias("product"),
        "customer_id",
        "contract_type",
        F.coalesce(F.col("policy_effective_date"), F.col("effective_date")).alias("policy_effective_date"),
        "cohort_month",
        "movement",
        "product_bucket",
    )
    return written.unionByName(proj), quarantined

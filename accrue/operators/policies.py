"""Policy dimension: terms, billing type, cohorts and the rider split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, POLICY_CANCEL_CODES, Settings
from accrue.functions.dates import calendar_months, month_start

REWRITE = "Cancelled (Rewrite)"
FLAT = "Cancelled (Flat)"
MIDTERM = "Cancelled (Midterm)"
ACTIVE_STATUSES = ("Active (New)", "Active (Renewed)")

DIMENSION_COLUMNS = [
    "policy_id", "parent_policy_id", "label", "customer_id", "carrier", "product",
    "billing_type", "status", "contract_type", "effective_date", "expiry", "term_months",
    "cohort_month",
]


def not_status(status: str) -> Column:
    """Null-safe ``status != value``."""
    return ~F.col("status").eqNullSafe(status)


def contains(col: Column, text: str) -> Column:
    """Null-safe substring test: NULL never contains anything."""
    return F.coalesce(col.contains(text), F.lit(False))


def scope_policies(policies: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Drop block-listed policy ids."""
    if not settings.excluded_policy_ids:
        return policies
    return policies.where(~F.col("policy_id").isin(*settings.excluded_policy_ids))


def first_cancels(txns: DataFrame, key: str) -> DataFrame:
    """Per key, the process date of the cancel row with the least src_seq."""
    return (
        txns.where(F.col(key).isNotNull() & F.col("txn_type").isin(*POLICY_CANCEL_CODES))
        .groupBy(key)
        .agg(F.min(F.struct("src_seq", "process_date")).alias("__first"))
        .select(F.col(key).alias("__key"), F.col("__first.process_date").alias("__cancel_process"))
    )


def policy_terms(
    policies: DataFrame, primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Cancel-adjusted expiry and calendar-month term of every policy.

    Columns: policy_id, expiry, term_months, cancel_found (plus every
    policies column when ``keep_all`` is used through ``with_terms``).
    """
    return with_terms(policies, primary, other, settings).select(
        "policy_id", "expiry", "term_months", "cancel_found"
    )


def with_terms(
    policies: DataFrame, primary: DataFrame, other: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Policies with expiry, term_months and cancel_found added."""
    is_primary = F.col("carrier") == settings.primary_carrier
    pc = first_cancels(primary, "contract_id").withColumn("__found_p", F.lit(True))
    oc = first_cancels(other, "policy_id").withColumn("__found_o", F.lit(True))
    pc = pc.withColumnsRenamed({"__key": "__pkey", "__cancel_process": "__pdate"})
    oc = oc.withColumnsRenamed({"__key": "__okey", "__cancel_process": "__odate"})
    joined = policies.join(
        pc, is_primary & (F.col("contract_id") == F.col("__pkey")), "left"
    ).join(oc, ~is_primary & (F.col("policy_id") == F.col("__okey")), "left")
    has_row = F.coalesce(F.col("__found_p"), F.col("__found_o"), F.lit(False))
    cancelled = contains(F.col("status"), "Cancelled")
    found = cancelled & has_row
    expiry = F.when(found, F.when(is_primary, F.col("__pdate")).otherwise(F.col("__odate"))).otherwise(
        F.col("expiration_date")
    )
    out = joined.withColumn("cancel_found", found).withColumn("expiry", expiry)
    term = F.greatest(F.lit(1), calendar_months(F.col("effective_date"), F.col("expiry")))
    term = F.when(
        F.col("effective_date").isNull() | F.col("expiry").isNull(), F.lit(None)
    ).otherwise(term)
    return out.withColumn("term_months", term.cast("int")).drop(
        "__pkey", "__pdate", "__okey", "__odate", "__found_p", "__found_o"
    )


def financed_labels(loans: DataFrame) -> DataFrame:
    return loans.where(F.col("label").isNotNull()).select("label").distinct()


def with_billing_type(
    policies: DataFrame, loans: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    financed = financed_labels(loans).withColumn("__financed", F.lit(True))
    joined = policies.join(financed, "label", "left")
    billing = (
        F.when(F.col("__financed"), F.lit("Financed"))
        .when(F.col("carrier") == settings.primary_carrier, F.lit("Agency"))
        .otherwise(F.lit("Direct"))
    )
    return joined.withColumn("billing_type", billing).drop("__financed")


def billing_types(policies: DataFrame, loans: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Financed if a loan carries the policy's label, else Agency for the primary carrier, else Direct."""
    return with_billing_type(policies, loans, settings).select("policy_id", "billing_type")


def customer_cohorts(policies: DataFrame) -> DataFrame:
    """Earliest policy start per customer (rewrites excluded, flat cancels kept).

    Columns: customer_id, first_effective, cohort_month, n_policies.
    """
    return (
        policies.where(not_status(REWRITE))
        .groupBy("customer_id")
        .agg(
            F.min("effective_date").alias("first_effective"),
            F.count(F.lit(1)).cast("bigint").alias("n_policies"),
        )
        .withColumn("cohort_month", month_start(F.col("first_effective")))
        .select("customer_id", "first_effective", "cohort_month", "n_policies")
    )


def customer_status(policies: DataFrame) -> DataFrame:
    """Active if any policy is active, else Cancelled. Columns: customer_id, status, n_active."""
    return (
        policies.where(not_status(REWRITE))
        .groupBy("customer_id")
        .agg(F.count_if(F.col("status").isin(*ACTIVE_STATUSES)).cast("bigint").alias("n_active"))
        .select(
            "customer_id",
            F.when(F.col("n_active") > 0, F.lit("Active")).otherwise(F.lit("Cancelled")).alias("status"),
            "n_active",
        )
    )


def join_on_customer(df: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Join on customer_id with NULL ids matching each other (they form one customer)."""
    renamed = customers.withColumnRenamed("customer_id", "__cust")
    joined = df.join(renamed, df["customer_id"].eqNullSafe(renamed["__cust"]), how)
    return joined.drop("__cust")


def policy_dimension_wide(
    policies: DataFrame,
    loans: DataFrame,
    primary: DataFrame,
    other: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """The policy dimension with the source attributes later jobs need.

    One row per policy and product: a line containing the rider marker gives a
    WC row and a rider row (id + suffix, rider carrier); others give one row.
    Rewrites and flat cancels are dropped after the cohort is taken.
    """
    policies = scope_policies(policies, settings)
    cohorts = customer_cohorts(policies).select("customer_id", "cohort_month")
    kept = policies.where(not_status(REWRITE) & not_status(FLAT))
    kept = with_billing_type(kept, loans, settings)
    kept = with_terms(kept, primary, other, settings)
    kept = join_on_customer(kept, cohorts)
    is_bundle = contains(F.col("product_line"), settings.rider_marker)
    wc = F.struct(
        F.col("policy_id").alias("__id"),
        F.lit(settings.wc_product).alias("__product"),
        F.col("carrier").alias("__carrier"),
        F.lit(False).alias("__is_rider"),
    )
    rider = F.struct(
        F.concat(F.col("policy_id"), F.lit(settings.rider_id_suffix)).alias("__id"),
        F.lit(settings.rider_product).alias("__product"),
        F.lit(settings.rider_carrier).alias("__carrier"),
        F.lit(True).alias("__is_rider"),
    )
    single = F.struct(
        F.col("policy_id").alias("__id"),
        F.col("product_line").alias("__product"),
        F.col("carrier").alias("__carrier"),
        F.lit(False).alias("__is_rider"),
    )
    parts = F.when(is_bundle, F.array(wc, rider)).otherwise(F.array(single))
    exploded = kept.withColumn("__part", F.explode(parts))
    return exploded.select(
        F.col("__part.__id").alias("policy_id"),
        F.col("policy_id").alias("parent_policy_id"),
        "label",
        "customer_id",
        F.col("__part.__carrier").alias("carrier"),
        F.col("carrier").alias("parent_carrier"),
        F.col("__part.__product").alias("product"),
        F.col("__part.__is_rider").alias("is_rider"),
        "billing_type",
        "status",
        "contract_type",
        "effective_date",
        "expiry",
        "term_months",
        "cohort_month",
        "contract_id",
        "product_line",
        "payment_plan",
        "rider_billable",
        "other_commission",
        "expiration_date",
        "cancel_found",
        "src_seq",
    )


def policy_dimension(
    policies: DataFrame,
    loans: DataFrame,
    primary: DataFrame,
    other: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Policy dimension: one row per policy and product. Columns: ``DIMENSION_COLUMNS``."""
    return policy_dimension_wide(policies, loans, primary, other, settings).select(*DIMENSION_COLUMNS)

"""Stub amortisation of written amounts over the months of a policy year.

An amount ``a`` written against a policy that starts on ``p`` is spread over
offsets ``i = s ... e`` (months after ``p``): the start month earns a part
month, every later offset one twelfth, and the last offset the rest, so that
the offsets sum to the final amount ``f``. ``s`` is the month the amount takes
effect and ``e`` the month the policy is cancelled, or 12 when it runs the
full year. Each row fans out to at most 13 rows, so the work is a bounded
``explode`` followed by one partial-then-final aggregation by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrue.config import CONTRACT_CANCEL_CODES, DEFAULT, Settings
from accrue.functions.dates import days_in_month, month_offset, month_start
from accrue.functions.money import MONEY, cents_long, from_cents_long, rdiv_small, zero_if_null


def contract_counts(primary: DataFrame) -> DataFrame:
    """Per primary contract: register and cancel counts and their effective dates."""
    is_register = F.coalesce(F.col("txn_type").contains("REGISTER"), F.lit(False))
    is_cancel = F.coalesce(F.col("txn_type").isin(*CONTRACT_CANCEL_CODES), F.lit(False))
    return (
        primary.where(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(
            F.count_if(is_register).alias("n_registers"),
            F.count_if(is_cancel).alias("n_cancels"),
            F.max(F.when(is_register, F.col("effective_date"))).alias("register_date"),
            F.max(F.when(is_cancel, F.col("effective_date"))).alias("cancel_date"),
        )
    )


def contract_anchors(primary: DataFrame) -> DataFrame:
    """Contracts with exactly one register and at most one cancel, with both dates.

    Columns: contract_id, register_date, cancel_date.
    """
    return (
        contract_counts(primary)
        .where((F.col("n_registers") == 1) & (F.col("n_cancels") <= 1))
        .select("contract_id", "register_date", "cancel_date")
    )


def register_cardinality_violations(primary: DataFrame) -> DataFrame:
    """Contracts without exactly one register, or with more than one cancel."""
    return (
        contract_counts(primary)
        .where((F.col("n_registers") != 1) | (F.col("n_cancels") > 1))
        .select(
            "contract_id",
            F.col("n_registers").cast("bigint").alias("n_registers"),
            F.col("n_cancels").cast("bigint").alias("n_cancels"),
        )
    )


def stub_amortize(
    df: DataFrame,
    start: Column,
    first_offset: Column,
    last_offset: Column,
    base_num: Column,
    final_num: Column,
    den: Column,
) -> DataFrame:
    """Explode each row into its amortised offsets.

    Amounts are exact rationals in cents: the base is ``base_num / den`` and
    the final amount ``final_num / den``. Adds ``offset``, ``period`` (first
    day of the month of ``start + offset months``) and ``amount`` (money).
    ``s > e`` gives no rows; ``e = 0`` gives only the stub. Numerators are
    whole numbers below 2^53 (cents, or cents times a rate in hundredths),
    so the arithmetic runs on longs.
    """
    staged = df.select(
        "*",
        start.alias("__p"),
        first_offset.alias("__s"),
        last_offset.alias("__e"),
        base_num.cast("bigint").alias("__a"),
        final_num.cast("bigint").alias("__f"),
        den.cast("bigint").alias("__den"),
    ).where(
        F.col("__p").isNotNull()
        & F.col("__s").isNotNull()
        & F.col("__e").isNotNull()
        & (F.col("__s") <= F.col("__e"))
    )
    m = rdiv_small(F.col("__a"), F.col("__den") * 12)  # r2(a / 12), cents
    dim = days_in_month(F.col("__p"))
    frac = rdiv_small((dim - F.dayofmonth(F.col("__p"))) * 100, dim)  # r2 of the first-month share, hundredths
    stub = rdiv_small(F.col("__m") * F.col("__frac"), F.lit(100))
    staged = staged.withColumn("__m", m).withColumn("__frac", frac).withColumn("__stub", stub)
    exploded = staged.withColumn("offset", F.explode(F.sequence(F.col("__s"), F.col("__e"))))
    i, s, e = F.col("offset"), F.col("__s"), F.col("__e")
    earlier = F.when(s == 0, F.col("__stub")).otherwise(F.lit(0)) + F.col("__m") * (
        e - F.greatest(s, F.lit(1))
    )
    true_up = rdiv_small(F.col("__f") - earlier * F.col("__den"), F.col("__den"))
    amount_cents = (
        F.when(i == 0, F.col("__stub")).when(i < e, F.col("__m")).otherwise(true_up)
    )
    out = exploded.withColumn("period", month_start(F.add_months(F.col("__p"), i))).withColumn(
        "amount", from_cents_long(amount_cents)
    )
    return out.drop("__p", "__s", "__e", "__a", "__f", "__den", "__m", "__frac", "__stub")


def monthly_sum(df: DataFrame, value: str, alias: str) -> DataFrame:
    return df.groupBy("period").agg(F.sum(value).cast(MONEY).alias(alias))


def wc_amortized_rows(
    primary: DataFrame, anchors: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Amortised offsets of every primary transaction of an anchored contract."""
    rows = primary.where(F.col("premium").isNotNull() & F.col("effective_date").isNotNull())
    rows = rows.join(
        anchors.where(F.col("register_date").isNotNull()), "contract_id", "inner"
    )
    p = F.col("register_date")
    s = month_offset(p, F.col("effective_date"), settings.days_per_month)
    e = F.when(
        F.col("cancel_date").isNotNull(),
        month_offset(p, F.col("cancel_date"), settings.days_per_month),
    ).otherwise(F.lit(12))
    amount = cents_long(F.col("premium"))
    return stub_amortize(rows, p, s, e, amount, amount, F.lit(1))


def wc_earned_premium(primary: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly earned WC premium. Columns: period, earned_premium."""
    anchors = contract_anchors(primary)
    return monthly_sum(wc_amortized_rows(primary, anchors, settings), "amount", "earned_premium")


def commission_amortized_rows(
    rating: DataFrame, anchors: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Amortised offsets of each rating line's unrounded commission."""
    rows = rating.where(
        F.col("premium").isNotNull()
        & F.col("commission_pct").isNotNull()
        & F.col("effective_date").isNotNull()
    ).join(anchors.where(F.col("register_date").isNotNull()), "contract_id", "inner")
    p = F.col("register_date")
    s = month_offset(p, F.col("effective_date"), settings.days_per_month)
    e = F.when(
        F.col("cancel_date").isNotNull(),
        month_offset(p, F.col("cancel_date"), settings.days_per_month),
    ).otherwise(F.lit(12))
    # premium * pct / 100 in cents is cents(premium) * (100 * pct) / 10^4
    num = cents_long(F.col("premium")) * (F.col("commission_pct") * 100).cast("bigint")
    return stub_amortize(rows, p, s, e, num, num, F.lit(10_000))


def commission_earned(
    rating: DataFrame, primary: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Monthly earned WC commission. Columns: period, earned_revenue."""
    anchors = contract_anchors(primary)
    return monthly_sum(
        commission_amortized_rows(rating, anchors, settings), "amount", "earned_revenue"
    )


def wc_written_premium(primary: DataFrame) -> DataFrame:
    """Monthly WC written premium by transaction effective month.

    Columns: period, registered, adjustment, final.
    """
    premium = zero_if_null(F.col("premium"))
    is_register = F.coalesce(F.col("txn_type") == "REGISTER", F.lit(False))
    return (
        primary.where(F.col("effective_date").isNotNull())
        .groupBy(month_start(F.col("effective_date")).alias("period"))
        .agg(
            F.sum(F.when(is_register, premium).otherwise(0)).cast(MONEY).alias("registered"),
            F.sum(F.when(is_register, 0).otherwise(premium)).cast(MONEY).alias("adjustment"),
            F.sum(premium).cast(MONEY).alias("final"),
        )
    )


def wc_amortization_gaps(
    primary: DataFrame, settings: Settings = DEFAULT, tolerance: str = "0.01"
) -> DataFrame:
    """Primary rows whose amortised amounts miss their premium by more than the tolerance.

    Columns: key_value (src_seq as text), expected, actual.
    """
    anchors = contract_anchors(primary)
    rows = (
        primary.where(F.col("premium").isNotNull() & F.col("effective_date").isNotNull())
        .join(anchors.where(F.col("register_date").isNotNull()).select("contract_id"), "contract_id", "left_semi")
        .dropDuplicates(["src_seq"])
    )
    amortized = (
        wc_amortized_rows(rows, anchors, settings)
        .groupBy("src_seq")
        .agg(F.sum("amount").alias("actual"))
    )
    joined = rows.join(amortized, "src_seq", "left").select(
        F.col("src_seq").cast("string").alias("key_value"),
        F.col("premium").cast(MONEY).alias("expected"),
        F.coalesce(F.col("actual"), F.lit(0)).cast(MONEY).alias("actual"),
    )
    return joined.where(F.abs(F.col("expected") - F.col("actual")) > F.lit(tolerance).cast(MONEY))

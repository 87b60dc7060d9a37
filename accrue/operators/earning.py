"""Catch-up earning of premium and revenue over each policy's coverage months.

Month ``i`` earns the premium known to be written before the month ends, less
what earlier months already earned, divided by the months left in the year.
Because each month's rounded amount feeds the next, this is a true recurrence:
sequential within a policy, independent across policies. It runs as a
vectorised numpy kernel in ``mapInPandas`` that steps through the months once
per Arrow batch and computes all policies still running at each step. Time and
memory follow the months returned, so one policy with a wrong expiry year costs
its own months only.
Transactions are first reduced to "premium first known in month i" with a
partial-then-final aggregation, so a policy with many rows costs no more in
the kernel than one with a few. Audit and flat-cancel rows are earned at once;
they are numbered in a window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accrue.functions.dates import first_period_covering
from accrue.functions.money import cents_long, from_cents, from_cents_long, share, whole, zero_if_null
from accrue.operators.policies import contains
from accrue.operators.ledger import number_written_rows
from accrue.session import stage


def coverage_schedule(dimension: DataFrame) -> DataFrame:
    """One row per policy month. Columns: policy_id, period_no, period_start, period_end, remaining."""
    dated = dimension.where(F.col("effective_date").isNotNull() & F.col("term_months").isNotNull())
    rows = dated.select(
        "policy_id",
        "effective_date",
        F.explode(F.sequence(F.lit(0), F.col("term_months") - 1)).alias("period_no"),
    )
    return rows.select(
        "policy_id",
        F.col("period_no").cast("int").alias("period_no"),
        F.add_months(F.col("effective_date"), F.col("period_no")).alias("period_start"),
        F.date_sub(F.add_months(F.col("effective_date"), F.col("period_no") + 1), 1).alias("period_end"),
        (F.lit(12) - F.col("period_no")).cast("int").alias("remaining"),
    )


def is_special(type_col) -> F.Column:
    return contains(type_col, "AUDIT") | contains(type_col, "FLAT")


_MONTHS_IN = "policy_id string, start date, n_periods int, n_special bigint, t_c bigint, r_c bigint"
CATCH_UP_SCHEMA = _MONTHS_IN + ", i int, prem bigint, rev bigint"
# month index of the per-policy totals row in the kernel's output
TOTALS_ROW = -1


def _catch_up_kernels():
    """Vectorised catch-up recurrence, as ``mapInPandas`` functions.

    Month ``i`` of a policy depends on the rounded amounts of all earlier
    months, so the recurrence is sequential per policy but independent across
    policies. Each Arrow batch holds many policies; the kernel steps through
    the months once and computes every policy of the batch at each step with
    numpy. The work per policy is bounded by its term.

    Amounts are whole cents. A batch whose products could pass 2^62 switches
    to Python integers, so the arithmetic is exact at any size.

    The functions are built in a closure so that executors need only numpy
    and pandas to run them, not this package.
    """
    import numpy as np
    import pandas as pd

    def round_div(n, d):
        # round n / d half to even; d != 0
        neg = d < 0
        n = np.where(neg, -n, n)
        d = np.where(neg, -d, d)
        q = n // d
        r = n - q * d
        up = (2 * r > d) | ((2 * r == d) & (q % 2 == 1))
        return q + up.astype(np.int64)

    def run(pdf, periods):
        """Premium and revenue of every month, policy by policy; ``periods`` must not increase."""
        n = len(pdf)
        last_i = np.where(pdf["n_special"].to_numpy(dtype=np.int64) == 0, periods - 1, -1)
        t_c = pdf["t_c"].to_numpy(dtype=np.int64)
        r_c = pdf["r_c"].to_numpy(dtype=np.int64)
        sizes = [0 if idx is None else len(idx) for idx in pdf["inc_i"]]
        owner = np.repeat(np.arange(n), sizes)
        month, amount = (
            np.concatenate([np.empty(0, np.int64), *[x for x, size in zip(pdf[c], sizes) if size]]).astype(np.int64) for c in ("inc_i", "inc_amt")
        )
        order = np.argsort(month, kind="stable")
        owner, month, amount = owner[order], month[order], amount[order]
        most = np.bincount(owner, np.abs(amount.astype(float)), minlength=n).max(initial=1)
        wide = float(most) * float(max(np.abs(r_c).max(initial=1), np.abs(t_c).max(initial=1))) * 24 >= 2.0**62
        known, earned, earned_rev = (np.zeros(n, np.int64) for _ in range(3))
        if wide:
            known, earned, earned_rev, t_c, r_c, amount = (x.astype(object) for x in (known, earned, earned_rev, t_c, r_c, amount))
        safe_t = np.where(t_c == 0, 1, t_c)
        starts = np.cumsum(periods) - periods
        out = np.zeros((2, periods.sum()), np.int64)
        months = int(periods.max(initial=0))
        running = np.searchsorted(-periods, -np.arange(months), "left")  # policies with more than i months come first
        news = np.searchsorted(month, np.arange(months + 1))
        for i, k in enumerate(running.tolist()):
            new = slice(news[i], news[i + 1])
            np.add.at(known, owner[new], amount[new])
            last = i == last_i[:k]
            num, d, total = known[:k] - earned[:k], max(1, 12 - i), t_c[:k]
            prem = np.where(last, total - earned[:k], round_div(num, d))
            rev = np.where(total == 0, 0, round_div(num * r_c[:k], safe_t[:k] * d))
            rev = np.where(last, r_c[:k] - earned_rev[:k], rev)
            earned[:k] += prem
            earned_rev[:k] += rev
            out[:, starts[:k] + i] = prem.astype(np.int64), rev.astype(np.int64)
        return out, starts, earned, earned_rev

    base = ["policy_id", "start", "n_periods", "n_special", "t_c", "r_c"]

    def months_and_totals(batches):
        for pdf in batches:
            pdf = pdf.sort_values("n_periods", ascending=False, kind="stable", ignore_index=True)
            periods = np.maximum(pdf["n_periods"].to_numpy(dtype=np.int64), 0)
            (prem, rev), starts, earned, earned_rev = run(pdf, periods)
            months = pdf[base].iloc[np.repeat(np.arange(len(pdf)), periods)].reset_index(drop=True)
            months["i"] = (np.arange(len(months)) - np.repeat(starts, periods)).astype(np.int32)
            months["prem"], months["rev"] = prem, rev
            totals = pdf[base].assign(i=np.full(len(pdf), TOTALS_ROW, dtype=np.int32), prem=earned.astype(np.int64), rev=earned_rev.astype(np.int64))
            yield pd.concat([months, totals], ignore_index=True) if len(months) else totals

    return months_and_totals


def catch_up(pol: DataFrame) -> DataFrame:
    """Per policy month, and per policy, the catch-up premium and revenue in cents.

    ``pol`` has one row per policy with ``start``, ``n_periods``,
    ``n_special``, total premium ``t_c`` and revenue target ``r_c`` in cents,
    and the premium first known in each month as parallel arrays ``inc_i``
    and ``inc_amt``. Rows with ``i >= 0`` are months (premium ``prem``,
    revenue ``rev``); without special rows the last month takes both
    remainders. The row with ``i = TOTALS_ROW`` holds what all the policy's
    months earn. Both come from one pass of the kernel.
    """
    return pol.mapInPandas(_catch_up_kernels(), CATCH_UP_SCHEMA)


def earned_transactions(dimension: DataFrame, txns: DataFrame, targets: DataFrame) -> DataFrame:
    """Earned rows of every policy with targets.

    ``dimension`` is ``policy_dimension_wide``, ``txns`` ``policy_transactions``
    and ``targets`` ``revenue_targets``. Columns: policy_id, row_no, kind,
    txn_type, accounting_date, premium, revenue.
    """
    special = is_special(F.col("txn_type"))
    pol = targets.join(
        dimension.select("policy_id", F.col("effective_date").alias("start"), "term_months"),
        "policy_id",
        "inner",
    ).withColumn(
        "n_periods",
        F.when(F.col("start").isNotNull(), F.coalesce(F.col("term_months"), F.lit(0))).otherwise(
            F.lit(0)
        ),
    )

    n_special = txns.where(special).groupBy("policy_id").agg(F.count(F.lit(1)).alias("n_special"))

    dated = txns.where(~special & F.col("process_date").isNotNull()).join(
        pol.select("policy_id", "start", "n_periods"), "policy_id", "inner"
    )
    dated = dated.withColumn(
        "i0", first_period_covering(F.col("start"), F.col("process_date"))
    ).where(F.col("i0") < F.col("n_periods"))
    # premium first known in month i, pre-aggregated per (policy, month) so a
    # policy with many rows still ships at most one entry per month
    known = (
        dated.groupBy("policy_id", "i0")
        .agg(F.sum(cents_long(zero_if_null(F.col("premium")))).alias("amt"))
        .groupBy("policy_id")
        .agg(F.collect_list(F.struct("i0", "amt")).alias("__inc"))
        .select("policy_id", F.col("__inc.i0").alias("inc_i"), F.col("__inc.amt").alias("inc_amt"))
    )

    pol = (
        pol.join(n_special, "policy_id", "left")
        .join(known, "policy_id", "left")
        .select(
            "policy_id",
            "start",
            F.col("n_periods").cast("int").alias("n_periods"),
            F.coalesce(F.col("n_special"), F.lit(0)).cast("bigint").alias("n_special"),
            cents_long(F.col("total_premium")).alias("t_c"),
            cents_long(F.col("revenue_target")).alias("r_c"),
            "inc_i",
            "inc_amt",
        )
    )

    # staged: the month rows and the totals both come from this one result
    caught_up = stage(catch_up(pol))
    periods = caught_up.where(F.col("i") >= 0).select(
        "policy_id",
        (F.col("i") + 1).cast("int").alias("row_no"),
        F.lit("period").alias("kind"),
        F.lit(None).cast("string").alias("txn_type"),
        F.add_months(F.col("start"), F.col("i")).alias("accounting_date"),
        from_cents_long(F.col("prem")).alias("premium"),
        from_cents_long(F.col("rev")).alias("revenue"),
    )
    earned_so_far = caught_up.where(F.col("i") == TOTALS_ROW).select(
        "policy_id", "n_periods", "n_special", "t_c", "r_c", F.col("prem").alias("S"), F.col("rev").alias("SR")
    )
    specials = number_written_rows(txns.where(special), "k").join(earned_so_far, "policy_id", "inner")
    p_c = cents_long(zero_if_null(F.col("premium")))
    own_rev = F.when(F.col("t_c") == 0, F.lit(0)).otherwise(share(p_c, F.col("r_c"), F.col("t_c")))
    specials = specials.withColumn("__p", whole(p_c)).withColumn("__r", whole(own_rev))
    own = Window.partitionBy("policy_id")
    specials = specials.withColumns({"__sp": F.sum("__p").over(own), "__sr": F.sum("__r").over(own)})
    last = F.col("k") == F.col("n_special")
    prem = F.when(last, F.col("t_c") - F.col("S") - (F.col("__sp") - F.col("__p"))).otherwise(F.col("__p"))
    rev = F.when(last, F.col("r_c") - F.col("SR") - (F.col("__sr") - F.col("__r"))).otherwise(F.col("__r"))
    special_rows = specials.select(
        "policy_id",
        (F.col("n_periods") + F.col("k")).cast("int").alias("row_no"),
        F.lit("special").alias("kind"),
        "txn_type",
        F.col("process_date").alias("accounting_date"),
        from_cents(prem).alias("premium"),
        from_cents(rev).alias("revenue"),
    )
    return periods.unionByName(special_rows)


def schedule_gaps(earned: DataFrame, targets: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Policies whose earned premium or revenue misses its target by more than the tolerance.

    Columns: check, key_value, expected, actual.
    """
    sums = earned.groupBy("policy_id").agg(
        F.sum("premium").alias("__p"), F.sum("revenue").alias("__r")
    )
    joined = targets.join(sums, "policy_id", "left")
    tol = F.lit(tolerance).cast("decimal(18,2)")
    prem = joined.select(
        F.lit("earned_premium").alias("check"),
        F.col("policy_id").alias("key_value"),
        F.col("total_premium").alias("expected"),
        F.coalesce(F.col("__p"), F.lit(0)).cast("decimal(18,2)").alias("actual"),
    )
    rev = joined.select(
        F.lit("earned_revenue").alias("check"),
        F.col("policy_id").alias("key_value"),
        F.col("revenue_target").alias("expected"),
        F.coalesce(F.col("__r"), F.lit(0)).cast("decimal(18,2)").alias("actual"),
    )
    both = prem.unionByName(rev)
    return both.where(F.abs(F.col("expected") - F.col("actual")) > tol)

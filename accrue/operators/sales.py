"""Sales funnel: deals, leads and prospects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accrue.config import DEFAULT, Settings
from accrue.functions.dates import month_start
from accrue.functions.money import MONEY, zero_if_null


def deal_bookings(deals: DataFrame) -> DataFrame:
    """Monthly count and amount of new-business and renewal deals.

    Columns: period, new_count, new_amount, renewal_count, renewal_amount.
    """
    rows = deals.where(F.col("effective_date").isNotNull() & (F.col("archived") == F.lit(False)))
    rows = rows.where(F.col("deal_type").isin("newbusiness", "Renewal"))
    is_new = F.col("deal_type") == "newbusiness"
    is_renewal = F.col("deal_type") == "Renewal"
    amount = zero_if_null(F.col("amount"))
    return rows.groupBy(month_start(F.col("effective_date")).alias("period")).agg(
        F.count_if(is_new).cast("bigint").alias("new_count"),
        F.sum(F.when(is_new, amount).otherwise(0)).cast(MONEY).alias("new_amount"),
        F.count_if(is_renewal).cast("bigint").alias("renewal_count"),
        F.sum(F.when(is_renewal, amount).otherwise(0)).cast(MONEY).alias("renewal_amount"),
    )


def deal_counts(deals: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Deals of chosen pipelines by effective year, month and deal type.

    Columns: effective_year, effective_month, deal_type, total.
    """
    rows = deals.where(
        F.col("pipeline_id").isin(*settings.deal_pipelines) & F.col("effective_date").isNotNull()
    )
    return rows.groupBy(
        F.year("effective_date").alias("effective_year"),
        F.month("effective_date").alias("effective_month"),
        "deal_type",
    ).agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def filter_groups(groups: Sequence[Sequence[tuple[str, str, object]]]) -> Column:
    """OR of AND-groups of ``(column, "EQ" | "NEQ", value)`` tests, NULL-safe.

    ``NEQ`` keeps rows whose value is NULL, as a CRM search does.
    """
    ors = None
    for group in groups:
        ands = F.lit(True)
        for column, op, value in group:
            test = F.col(column).eqNullSafe(F.lit(value))
            if op == "NEQ":
                test = ~test
            elif op != "EQ":
                raise ValueError(f"unknown filter operator {op}")
            ands = ands & test
        ors = ands if ors is None else ors | ands
    return ors if ors is not None else F.lit(True)


def scoped_deals(
    deals: DataFrame,
    groups: Sequence[Sequence[tuple[str, str, object]]],
    stages: DataFrame | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Unarchived deals kept by filter groups, with stage labels and owner names.

    ``stages`` has (stage_id, stage_label); ``owners`` (owner_id, first_name,
    last_name). Both are small dimensions; an id without a match passes
    through unchanged. Columns: every deal column plus stage_label and owner_name.
    """
    rows = deals.where((F.col("archived") == F.lit(False)) & filter_groups(groups))
    if stages is not None:
        s = stages.select(F.col("stage_id").alias("__sid"), F.col("stage_label").alias("__slabel"))
        rows = rows.join(s, F.col("stage_id") == F.col("__sid"), "left")
        rows = rows.withColumn("stage_label", F.coalesce(F.col("__slabel"), F.col("stage_id"))).drop(
            "__sid", "__slabel"
        )
    else:
        rows = rows.withColumn("stage_label", F.col("stage_id"))
    if owners is not None:
        o = owners.select(
            F.col("owner_id").alias("__oid"),
            F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("__oname"),
        )
        rows = rows.join(o, F.col("owner_id") == F.col("__oid"), "left")
        rows = rows.withColumn(
            "owner_name", F.coalesce(F.col("__oname"), F.col("owner_id").cast("string"))
        ).drop("__oid", "__oname")
    else:
        rows = rows.withColumn("owner_name", F.col("owner_id").cast("string"))
    return rows


def lost_lead_stage(leads: DataFrame, history: DataFrame) -> DataFrame:
    """The last real stage of each lost lead.

    Columns: lead_id, previous_stage, recovered_stage.
    """
    lost = leads.where(F.col("stage") == "Lost").select("lead_id")
    last = (
        history.join(lost, "lead_id", "left_semi")
        .groupBy("lead_id")
        .agg(F.max(F.struct("src_seq", "previous_stage")).alias("__h"))
        .select("lead_id", F.col("__h.previous_stage").alias("previous_stage"))
    )
    rows = lost.join(last, "lead_id", "left")
    prev = F.col("previous_stage")
    recovered = (
        F.when(prev.isNull() | (prev == "Won"), F.lit("Lost"))
        .when(prev == "New", F.lit("Connected"))
        .otherwise(prev)
    )
    return rows.select("lead_id", "previous_stage", recovered.alias("recovered_stage"))


def _step_map(settings: Settings):
    pairs = []
    for step, stages in settings.lead_steps.items():
        for stage in stages:
            pairs += [F.lit(stage), F.lit(step)]
    return F.create_map(*pairs)


def funnel_steps(leads: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Leads with a recovered stage and their funnel step (NULL for an unknown stage; dropped stages removed)."""
    recovered = lost_lead_stage(leads, history).select(
        F.col("lead_id").alias("__lid"), "recovered_stage"
    )
    rows = leads.join(recovered, F.col("lead_id") == F.col("__lid"), "left")
    stage = F.coalesce(F.col("recovered_stage"), F.col("stage"))
    rows = rows.withColumn("funnel_stage", stage).drop("__lid", "recovered_stage")
    rows = rows.where(~F.col("funnel_stage").isin(*settings.dropped_lead_stages))
    return rows.withColumn("step", F.try_element_at(_step_map(settings), F.col("funnel_stage")))


def lead_funnel(leads: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Leads by effective month, created month and funnel step; unknown stages quarantined.

    Columns: effective_year, effective_month, created_year, created_month, step, total.
    """
    rows = funnel_steps(leads.where(F.col("effective_date").isNotNull()), history, settings)
    rows = rows.where(F.col("step").isNotNull())
    return rows.groupBy(
        F.year("effective_date").alias("effective_year"),
        F.month("effective_date").alias("effective_month"),
        F.year("created_at").alias("created_year"),
        F.month("created_at").alias("created_month"),
        "step",
    ).agg(F.count(F.lit(1)).cast("bigint").alias("total"))


def lead_funnel_cumulative(funnel: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The funnel in which each step also counts the leads that went further.

    ``funnel`` is ``lead_funnel``; the columns are the same.
    """
    steps = F.array(*[F.lit(s) for s in settings.lead_steps])
    passed = F.slice(steps, F.lit(1), F.array_position(steps, F.col("step")).cast("int"))
    keys = ["effective_year", "effective_month", "created_year", "created_month"]
    return funnel.select(*keys, F.explode(passed).alias("step"), "total").groupBy(*keys, "step").agg(F.sum("total").alias("total"))


def quarantined_leads(leads: DataFrame, history: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Leads whose (recovered) stage is in none of the funnel lists."""
    rows = funnel_steps(leads, history, settings)
    return rows.where(F.col("step").isNull()).select("lead_id", "stage", "funnel_stage")


def lead_totals(lead_counts: DataFrame, by_class: bool = True) -> DataFrame:
    """Pre-counted leads summed by effective month, with or without class code.

    ``lead_counts`` has effective_year, effective_month, class_code, total.
    NULL keys are dropped, as the counts come from a spreadsheet extract.
    """
    keys = ["effective_year", "effective_month"] + (["class_code"] if by_class else [])
    rows = lead_counts
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.sum("total").cast("bigint").alias("total"))


def _fold_map(settings: Settings):
    pairs = []
    for stage, folded in settings.prospect_stage_fold.items():
        pairs += [F.lit(stage), F.lit(folded)]
    return F.create_map(*pairs)


def fold_prospects(prospects: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Prospects with coarser stages.

    ``prospects`` has created_year, created_month, effective_year, effective_month, class_code, stage
    and total.
    """
    folded = F.coalesce(F.try_element_at(_fold_map(settings), F.col("stage")), F.col("stage"))
    return prospects.withColumn("stage", folded)


def prospect_totals(prospects: DataFrame) -> DataFrame:
    """Folded prospects by created and effective month, class code and stage (null months and codes dropped)."""
    keys = ["created_year", "created_month", "effective_year", "effective_month", "class_code"]
    rows = prospects.dropna(subset=keys)
    return rows.groupBy(*keys, "stage").agg(F.sum("total").cast("bigint").alias("total"))


def _stage_counts(stages: Sequence[str]) -> list[F.Column]:
    counts = [F.sum(F.when(F.col("stage") == s, F.col("total")).otherwise(0)).cast("bigint").alias(s.lower().replace(" ", "_")) for s in stages]
    return [F.sum("total").cast("bigint").alias("total"), *counts]


PROSPECT_STAGES = ("Risk", "Market Approved", "Sales Approved")


def prospect_grids(prospects: DataFrame, cutoff: int = 4, stages: Sequence[str] = PROSPECT_STAGES) -> DataFrame:
    """Folded prospects by year and month, created or effective, overall and per stage.

    Prospects of the ``cutoff`` month or earlier in a year came with an import. By effective month
    they count only if they are effective after that month of the same year, and later ones only if they
    are effective after the month they were created in. Columns: view, year, month, total and
    one per stage.
    """
    def counts(df: DataFrame, view: str) -> DataFrame:
        keys = [F.col(f"{view}_year").alias("year"), F.col(f"{view}_month").alias("month")]
        return df.groupBy(*keys).agg(*_stage_counts(stages)).withColumn("view", F.lit(view))

    created = prospects.dropna(subset=["created_year", "created_month"])
    c, e = F.col("created_month"), F.col("effective_month") + 12 * (F.col("effective_year") - F.col("created_year"))
    effective = created.where(F.when(c <= cutoff, e > cutoff).otherwise(e > c))
    out = counts(created, "created").unionByName(counts(effective, "effective"))
    return out.select("view", "year", "month", "total", *[s.lower().replace(" ", "_") for s in stages])


def prospect_classes(prospects: DataFrame, stages: Sequence[str] = PROSPECT_STAGES) -> DataFrame:
    """Folded prospects by class code, overall and per stage."""
    return prospects.where(F.col("class_code").isNotNull()).groupBy("class_code").agg(*_stage_counts(stages))

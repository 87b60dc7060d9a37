"""Monthly series: calendars, alignment and running totals.

A series is a small DataFrame with one row per month (``period`` is the first
day of the month). Series are combined by a union and one aggregation, so a
month missing on one side counts 0 instead of spoiling the result. Running
totals use a window ordered by month; the series holds one row per calendar
month (or per party and month), so that window is bounded by the calendar,
never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accrue.functions.money import MONEY


def calendar(
    series: Sequence[DataFrame], start: str | None = None, end: str | None = None
) -> DataFrame:
    """Every month from the earliest to the latest period of the series (or ``start``/``end``)."""
    periods = None
    for s in series:
        p = s.select("period").where(F.col("period").isNotNull())
        periods = p if periods is None else periods.unionByName(p)
    bounds = periods.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    if start is not None:
        bounds = bounds.withColumn("lo", F.trunc(F.lit(start).cast("date"), "month"))
    if end is not None:
        bounds = bounds.withColumn("hi", F.trunc(F.lit(end).cast("date"), "month"))
    months = bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= F.col("hi"))).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("period")
    )
    return months


def densify(series: DataFrame, months: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Pad a series to the calendar with zeros and clip periods outside it."""
    joined = months.join(series, "period", "left")
    return joined.select(
        "period",
        *[F.coalesce(F.col(c), F.lit(0)).cast(series.schema[c].dataType).alias(c) for c in value_cols],
    )


def combine(series: dict[str, tuple[DataFrame, str]], types: dict[str, str] | None = None) -> DataFrame:
    """Align several series on period; a month missing from one counts 0 there.

    ``series`` maps an output column to ``(df, value column)``. One row per
    month present in any series.
    """
    names = list(series)
    parts = None
    for name, (df, col) in series.items():
        cols = [F.col("period")] + [
            (F.col(col) if n == name else F.lit(None)).alias(n) for n in names
        ]
        part = df.select(*cols)
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=False)
    types = types or {}
    aggs = [
        F.coalesce(F.sum(n), F.lit(0)).cast(types.get(n, MONEY)).alias(n) for n in names
    ]
    return parts.groupBy("period").agg(*aggs)


def running_sum(value: Column | str, partition: Sequence[str] = ()) -> Column:
    """Running sum in month order, carrying across years."""
    w = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if partition:
        w = Window.partitionBy(*partition).orderBy("period").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w)

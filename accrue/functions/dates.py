"""Date helpers for the three meanings of "month" used by the jobs.

* calendar difference: ``12 * (year b - year a) + (month b - month a)``,
  ignoring days (terms and cohort ages);
* average length: a day gap divided by the average month (amortisation
  offsets);
* anniversary: ``add_months`` on the original date, clamped to month end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from accrue.functions.money import rdiv_small


def month_start(d) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(d, "month")


def calendar_months(start, end) -> Column:
    """Calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def month_offset(start, d, days_per_month: Decimal) -> Column:
    """``max(0, round-half-even(days from start to d / days_per_month))``.

    NULL when either date is NULL (``greatest`` alone would turn it into 0).
    """
    num, den = Decimal(days_per_month).as_integer_ratio()
    days = F.datediff(d, start)
    rounded = rdiv_small(days.cast("bigint") * F.lit(den), F.lit(num)).cast("int")
    return F.when(days.isNull(), F.lit(None).cast("int")).otherwise(F.greatest(F.lit(0), rounded))


def days_in_month(d) -> Column:
    return F.dayofmonth(F.last_day(d))


def add_years(d, years: int = 1) -> Column:
    """Same day ``years`` later; 29 Feb becomes 28 Feb."""
    return F.add_months(d, 12 * years)


def first_period_covering(start, process_date) -> Column:
    """Smallest period index ``i >= 0`` whose period end is after ``process_date``.

    Period ``i`` ends the day before ``add_months(start, i + 1)``, so
    ``process_date < end_i`` holds exactly when ``process_date + 1 day <
    add_months(start, i + 1) - 1 day + 1 day``, i.e. when
    ``add_months(start, i + 1) > process_date + 1 day``.
    """
    x = F.date_add(process_date, 1)
    c = calendar_months(start, x)
    j = F.when(F.add_months(start, c) > x, c).otherwise(c + 1)
    return F.greatest(F.lit(0), j - 1)


def age_in_months(cohort, d) -> Column:
    """``max(0, calendar months from cohort to d)``; NULL when either is NULL."""
    months = calendar_months(cohort, d)
    return F.when(months.isNull(), F.lit(None).cast("int")).otherwise(
        F.greatest(F.lit(0), months).cast("int")
    )

"""Exact money arithmetic.

Money is ``DECIMAL(18,2)``. Rounding to cents is half-to-even on the exact
value. Products of decimals are exact in Spark, so ``r2`` can round them with
``bround``. Quotients are not: Spark may cut a decimal quotient to six places
before it is rounded again, so every division that is rounded goes through
``rdiv``, which works on whole numbers (usually cents) and never loses digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATE_AMOUNT = "decimal(24,6)"
WHOLE = "decimal(38,0)"
# Two factors up to this have a product below 2^62.
LONG_FACTOR = 2**31 - 1


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def whole(value) -> Column:
    """Cast to a whole-number decimal wide enough for products of cents."""
    return col_or_lit(value).cast(WHOLE)


def cents(value) -> Column:
    """Money (or any value with at most two decimals) as whole cents."""
    return whole(col_or_lit(value) * 100)


def from_cents(value) -> Column:
    """Whole cents back to ``DECIMAL(18,2)``."""
    return (whole(value) / 100).cast(MONEY)


def rdiv(n, d) -> Column:
    """Round the exact quotient ``n / d`` of two whole numbers half to even.

    With ``q = |n| div |d|`` and ``r = |n| mod |d|``, the result is ``q + 1``
    when ``2r > |d|`` or when ``2r = |d|`` and ``q`` is odd, else ``q``, with
    the sign of ``n / d``. ``d`` must not be zero; a NULL operand gives NULL.
    """
    n, d = whole(n), whole(d)
    an, ad = F.abs(n), F.abs(d)
    r = an % ad
    q = ((an - r) / ad).cast(WHOLE)  # exact: an - r is a multiple of ad
    up = (r * 2 > ad) | ((r * 2 == ad) & (q % 2 == 1))
    mag = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return whole(F.when((n < 0) != (d < 0), -mag).otherwise(mag))


def r2(value) -> Column:
    """Round an exact decimal (a sum or product, never a quotient) to cents."""
    return F.bround(col_or_lit(value), 2).cast(MONEY)


def rate_amount(value) -> Column:
    """An unrounded amount such as ``0.18 * premium``, kept to six places."""
    return col_or_lit(value).cast(RATE_AMOUNT)


def dec(value: str | Decimal) -> Column:
    """A decimal literal with its own precision, so products stay exact."""
    text = str(value)
    scale = len(text.split(".")[1]) if "." in text else 0
    digits = len(text.replace("-", "").replace(".", ""))
    return F.lit(Decimal(text)).cast(f"decimal({max(digits, scale + 1)},{scale})")


def zero_if_null(value) -> Column:
    return F.coalesce(col_or_lit(value), F.lit(0).cast(MONEY))


def rate_as_fraction(rate: Decimal) -> tuple[int, int]:
    """A decimal rate as a whole numerator and denominator."""
    num, den = Decimal(rate).as_integer_ratio()
    return num, den


def rdiv_small(n, d) -> Column:
    """``rdiv`` on ``bigint`` operands below 2^62.

    The whole computation stays in code-generated long arithmetic instead of
    arbitrary-precision decimals.
    """
    n, d = col_or_lit(n).cast("bigint"), col_or_lit(d).cast("bigint")
    flip = d < 0
    n2 = F.when(flip, -n).otherwise(n)
    d2 = F.abs(d)
    r = F.pmod(n2, d2)
    q = F.call_function("div", n2 - r, d2)
    up = (r * 2 > d2) | ((r * 2 == d2) & (F.pmod(q, F.lit(2)) == 1))
    return q + F.when(up, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def share(amount, part, total) -> Column:
    """``rdiv(amount * part, total)`` of whole cents in ``bigint``, exact at any size.

    Products that fit stay in long arithmetic. The others need wide decimals; their long expression stands in
    a lambda, which keeps it out of the generated code that all rows run through.
    """
    amount, part, total = col_or_lit(amount), col_or_lit(part), col_or_lit(total)
    small = amount.between(-LONG_FACTOR, LONG_FACTOR) & part.between(-LONG_FACTOR, LONG_FACTOR)
    wide = F.transform(F.array(whole(amount) * whole(part)), lambda product: rdiv(product, total))[0]
    return F.when(small, whole(rdiv_small(amount * part, total))).otherwise(wide)


def cents_long(value) -> Column:
    """Money as whole cents in a ``bigint``."""
    return (col_or_lit(value) * 100).cast("bigint")


def from_cents_long(value) -> Column:
    return (col_or_lit(value).cast("decimal(20,0)") / 100).cast(MONEY)

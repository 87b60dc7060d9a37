"""Shares of amounts in cents, also where their product passes 64 bits."""

from fractions import Fraction

from pyspark.sql import functions as F

from accrue.functions.money import share


def test_shares_are_exact_at_any_size(spark):
    big = 2**31
    rows = [
        (5, 1, 2), (7, 1, 2), (-5, 1, 2), (5, 1, -2), (100, 200, 3), (big - 1, big - 1, 7), (big, big, 7), (-big, 3, 2),
        (999999999999999999, 999999999999999999, 999999999999999998), (big + 1, 1, 2), (None, 4, 3), (4, None, 3),
    ]
    got = spark.createDataFrame(rows, "a bigint, b bigint, t bigint").select("a", "b", "t", share(F.col("a"), F.col("b"), F.col("t")).alias("s"))
    for r in got.collect():
        want = None if r["a"] is None or r["b"] is None else round(Fraction(r["a"] * r["b"], r["t"]))  # half to even
        assert (None if r["s"] is None else int(r["s"])) == want, r

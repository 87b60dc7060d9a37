"""Results that several steps read."""

from pyspark.sql import functions as F

from accrue.session import stage


def test_a_kept_result_is_computed_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def counted(n):
        calls.add(1)
        return n + 1

    kept = stage(spark.range(20).select(F.udf(counted, "bigint")("id").alias("n")))
    assert sorted(r["n"] for r in kept.collect()) == list(range(1, 21))
    assert kept.where("n > 5").count() == 15
    assert calls.value == 20


def test_later_steps_read_only_their_own_columns_of_a_kept_result(spark, capsys):
    kept = stage(spark.range(3).selectExpr("id AS n", "cast(id AS string) AS name"))
    kept.select("n").explain()
    assert "ReadSchema: struct<n:bigint>" in capsys.readouterr().out

"""Distinct counts by sketches."""

from pyspark.sql import functions as F

from marquee.operators.approx import approx_distinct


def shuffled_bytes(plan) -> int:
    metric, below = plan.metrics().get("dataSize"), plan.children()
    return (metric.get().value() if metric.isDefined() else 0) + sum(shuffled_bytes(below.apply(i)) for i in range(below.size()))


def test_keys_with_few_values_have_small_sketches(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = approx_distinct(spark.range(6000).select((F.col("id") % 2000).alias("k"), F.col("id").alias("v")), "k", "v", out="n")
        assert {row.n for row in counts.collect()} == {3}
        assert 0 < shuffled_bytes(counts._jdf.queryExecution().executedPlan()) < 2000 * 4 * 200
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_estimates(spark):
    rows = [(1, v % 5000) for v in range(10000)] + [(2, None), (3, 7), (3, None), (3, 7)]
    got = {row.k: row.n for row in approx_distinct(spark.createDataFrame(rows, "k long, v long"), "k", "v", out="n").collect()}
    assert abs(got.pop(1) - 5000) < 400 and got == {2: 0, 3: 1}

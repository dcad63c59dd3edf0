"""Several distinct counts by group, against Spark's own."""

import random

from pyspark.sql import functions as F

from distrilytics.operators.distinct_counts import group_with_distinct
from distrilytics.plans import customers, distributors
from tests.compare import normalise


def test_equals_one_aggregate_with_null_keys_and_values(spark):
    rng = random.Random(6)
    some = lambda *values: rng.choice([None, *values])
    rows = [(some("x", "y", "z"), some(1, 2), some(*range(9)), some("p", "q"), some(3, 4)) for _ in range(300)] + [("only", 1, None, None, None)]
    df = spark.createDataFrame(rows, "a string, b int, c int, d string, amount int")
    plain = df.groupBy("a", "b").agg(F.sum("amount").alias("total"), F.count_distinct("c").alias("cs"), F.count_distinct("d").alias("ds"))
    found = group_with_distinct(df, ["a", "b"], [F.sum("amount").alias("total")], {"cs": "c", "ds": "d"})
    assert found.columns == plain.columns
    assert normalise([tuple(r) for r in found.collect()]) == normalise([tuple(r) for r in plain.collect()])


def test_lifetimes_do_not_repeat_the_sales(spark, sf001):
    assert "Expand" not in customers.customer_lifetime_summary(spark, sf001)._jdf.queryExecution().toString()


def test_years_do_not_repeat_the_sales(spark, sf001):
    assert "Expand" not in distributors.distributor_year_summary(spark, sf001)._jdf.queryExecution().toString()

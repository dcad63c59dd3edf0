"""Exact medians and customer classes worked out in plain Python, with one
group that holds most of all values."""

import random
from decimal import Decimal
from statistics import median

from distrilytics.operators.running import band_sums
from distrilytics.plans import customers
from distrilytics.plans.quality import exact_medians
from pyspark.sql import functions as F


def test_exact_medians_with_a_hot_key(spark):
    rng = random.Random(5)
    rows = [(1, Decimal(rng.randrange(-10**6, 10**8)) / 100) for _ in range(20_000)]
    rows += [(k, Decimal(v)) for k, vs in {2: [7], 3: [-5, 3], None: [0, 0, 9, 10], 4: [-9, -8, -1]}.items() for v in vs]
    df = spark.createDataFrame(rows + [(5, None)], "k int, v decimal(18,2)").repartition(5)
    want = {k: median(v for key, v in rows if key == k) for k in {key for key, _ in rows}}
    assert {r.k: r.median for r in exact_medians(df, "k", "v").collect()} == want
    largest = df.withColumn("w", F.lit(1)).transform(band_sums, "k", "v", "w").agg(F.max("_inside")).first()[0]
    assert largest < 1_000  # of 20,000 values of one key, so many at most are sorted together


def _tables(spark, folder, sales):
    spark.createDataFrame([("1", "North"), (" 02 ", None)], "distributor_code string, distributor_name string").write.parquet(
        f"{folder}/distributors.parquet")
    spark.createDataFrame(sales, "sale_date string, distributor_code int, customer_id int, seller_name string, "
                          "quantity decimal(18,2), amount decimal(18,2)").withColumn(
        "sale_date", F.to_date("sale_date")).write.parquet(f"{folder}/sale_facts.parquet")
    return str(folder)


def test_customer_classes_by_hand(spark, tmp_path):
    amounts = [(1, 10, 80), (1, 11, 10), (1, 12, 5), (1, None, 5), (1, 13, -4), (1, 14, None), (2, 10, 1)]
    base = _tables(spark, tmp_path, [(None, code, who, "s", None, None if a is None else Decimal(a)) for code, who, a in amounts])
    got = {(r.distributor_name, r.customer_id): (r.total_amount, r.abc_class) for r in customers.customer_abc_classes(spark, base).collect()}
    assert got == {("North", 10): (80, "A"), ("North", 11): (10, "B"), ("North", 12): (5, "B"), ("North", None): (5, "C"),
                   ("North", 13): (-4, "C"), ("North", 14): (0, "C"), (None, 10): (1, "A")}


def test_only_customers_near_a_class_limit_are_put_in_order(spark, tmp_path, monkeypatch):
    """One distributor with very different totals and one whose customers all bring the same."""
    rng = random.Random(7)
    north = {who: Decimal(rng.randrange(-10**5, 10**7)) / 100 for who in range(2_000)} | {None: Decimal("0.01"), 5_000: Decimal(0)}
    equal = {who: Decimal(1) for who in [*range(99), None]}
    base = _tables(spark, tmp_path, [(None, code, who, "s", None, amount) for code, of in ((1, north), (2, equal)) for who, amount in of.items()])
    want = {}
    for name, of in (("North", north), (None, equal)):
        before, all_earned = 0, sum(max(amount, 0) for amount in of.values())
        for who, amount in sorted(of.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0)):
            share = before * 100 / all_earned
            want[name, who] = "C" if amount <= 0 or share >= 95 else "A" if share < 80 else "B"
            before += max(amount, 0)
    ordered, whole = [], customers.with_running_sum

    def watched(*args):
        ordered.append(whole(*args))
        return ordered[-1]

    monkeypatch.setattr(customers, "with_running_sum", watched)
    rows = customers.customer_abc_classes(spark, base).collect()
    assert len(rows) == len(want) and {(r.distributor_name, r.customer_id): r.abc_class for r in rows} == want
    assert sum(df.where("distributor_name = 'North'").count() for df in ordered) < 200


def test_no_customer_classes_without_sales(spark, tmp_path):
    assert customers.customer_abc_classes(spark, _tables(spark, tmp_path, [])).collect() == []


def test_active_customers_by_hand(spark, tmp_path):
    visits = [("2023-01-31", 1, 10), ("2024-01-01", 1, 10), ("2023-02-10", 1, 11), ("2024-03-01", 2, 12), ("2024-03-05", 1, None)]
    base = _tables(spark, tmp_path, [(day, code, who, "s", None, Decimal(1)) for day, code, who in visits])
    got = {(r.distributor_name, r.year_month): tuple(r)[2:] for r in customers.active_customers_trailing_year(spark, base).collect()}
    assert len(got) == 16 and got[(None, "2024-03")] == (1, 1, 0)
    assert got[("North", "2023-01")] == (1, 1, 0) and got[("North", "2023-02")] == (2, 1, 0)
    assert got[("North", "2024-01")] == (2, 0, 0) and got[("North", "2024-02")] == (1, 0, 1)
    assert got[("North", "2024-03")] == (1, 0, 0)


def test_no_active_customers_without_sales(spark, tmp_path):
    assert customers.active_customers_trailing_year(spark, _tables(spark, tmp_path, [])).collect() == []

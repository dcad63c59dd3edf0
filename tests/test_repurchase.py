"""Labels against a plain computation, and accuracy on held-out customers."""

import datetime as dt

from pyspark.sql import functions as F

from distrilytics.plans import repurchase
from distrilytics.sources import tables


def test_training_labels_and_features_match_brute_force(spark, sf01):
    sales = tables.sales(spark, sf01)
    rows = [r for r in sales.collect() if r.customer_id is not None and r.sale_date is not None]
    latest = max(r.sale_date for r in sales.collect() if r.sale_date is not None)
    cutoff = latest - dt.timedelta(days=repurchase.HORIZON_DAYS)
    before, after = {}, set()
    for r in rows:
        if r.sale_date <= cutoff:
            before.setdefault(r.customer_id, []).append(r)
        elif r.sale_date <= latest:
            after.add(r.customer_id)
    got = {r.customer_id: r for r in repurchase.training_set(sales).collect()}
    assert set(got) == set(before)
    for c, rs in before.items():
        g = got[c]
        assert g.label == (1.0 if c in after else 0.0)
        assert g.recency_days == (cutoff - max(x.sale_date for x in rs)).days
        assert g.frequency == len({x.sale_date for x in rs})


def test_model_beats_chance_on_held_out_customers(spark, sf01):
    out = repurchase.customer_repurchase_model(spark, sf01)
    stats = out.agg(F.min("repurchase_probability"), F.max("repurchase_probability"),
                    F.first("holdout_auc"), F.count(F.lit(1))).first()
    dated = tables.sales(spark, sf01).where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    assert stats[3] == dated.select("customer_id").distinct().count()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] > 0.6


def test_training_reads_the_amounts_once(spark, sf001):
    sales, read = tables.sales(spark, sf001), spark.sparkContext.accumulator(0)

    def counted(amount):
        read.add(1)
        return amount

    repurchase.train(sales.withColumn("amount", F.udf(counted, "decimal(18,2)")("amount")))
    assert 0 < read.value <= sales.count()

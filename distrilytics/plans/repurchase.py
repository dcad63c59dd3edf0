"""Will a customer buy again within 90 days?

Labels come from later sales: the training snapshot is taken 90 days before
the last sale date, with each customer's recency, frequency, spend, tenure
and distributor codes as of that day, and the label says whether the
customer bought in the 90 days that followed. A Spark ML logistic regression
is trained on four fifths of the customers (chosen by a hash of the id) and
scored on the rest (area under the ROC curve); then every customer is scored
from its features as of the last sale date.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from distrilytics.operators.distinct_counts import group_with_distinct
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables

HORIZON_DAYS = 90
FEATURES = ["recency_days", "frequency", "monetary", "tenure_days", "codes"]


def snapshot(sales: DataFrame, as_of: Column) -> DataFrame:
    """Per known customer, features from its dated sales up to ``as_of``."""
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()
                       & (F.col("sale_date") <= as_of))
    agg = group_with_distinct(
        rows, ["customer_id"],
        [F.max("sale_date").alias("_last"), F.min("sale_date").alias("_first"),
         F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary")],
        {"frequency": "sale_date", "codes": "distributor_code"})
    return agg.select("customer_id", F.datediff(as_of, F.col("_last")).alias("recency_days"), "frequency",
                      "monetary", F.datediff(as_of, F.col("_first")).alias("tenure_days"), "codes")


def training_set(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features as of the cutoff (last sale date - horizon) and the label:
    1.0 when the customer bought in the ``horizon`` days after it."""
    latest = sales.select(F.max("sale_date")).scalar()
    cutoff = F.date_sub(latest, horizon)
    buyers = (sales.where(F.col("customer_id").isNotNull() & (F.col("sale_date") > cutoff)
                          & (F.col("sale_date") <= latest))
              .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    return (snapshot(sales, cutoff).join(buyers, "customer_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def _signed_log(c: str) -> Column:
    return F.signum(F.col(c)) * F.log1p(F.abs(F.col(c).cast("double")))


def _prepared(df: DataFrame) -> DataFrame:
    return df.withColumns({"_f_" + c: _signed_log(c) for c in FEATURES})


def holdout(df: DataFrame) -> Column:
    """One customer in five, chosen by a hash of the id (repeatable)."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0


def train(sales: DataFrame):
    """The fitted pipeline and its held-out area under the ROC curve. The
    features are stored first, as training and evaluation read them often."""
    data = reliable_checkpoint(_prepared(training_set(sales)).select("customer_id", "label", *["_f_" + c for c in FEATURES]))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_f_" + c for c in FEATURES], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.001)])
    model = pipeline.fit(data.where(~holdout(data)))
    scored = model.transform(data.where(holdout(data)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, auc


def customer_repurchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's probability of buying again within 90 days of the
    last sale date, with the model's held-out AUC."""
    sales = tables.sales(spark, base_dir)
    model, auc = train(sales)
    latest = sales.select(F.max("sale_date")).scalar()
    scored = model.transform(_prepared(snapshot(sales, latest)))
    return scored.select("customer_id", *FEATURES,
                         vector_to_array("probability")[1].alias("repurchase_probability"),
                         F.lit(float(auc)).alias("holdout_auc"))

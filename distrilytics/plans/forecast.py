"""Next-month revenue per distributor name from its monthly history.

A least-squares trend over the last 12 calendar months (months without a
sale count as zero revenue) is fitted per name with Spark's regression
aggregates, and extended one month. The same fit made one month earlier is
scored against the month that followed, as a built-in backtest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from distrilytics import session
from distrilytics.functions.periods import grouped_by_period, month_index_of_label
from distrilytics.operators.enrich import attach_distributor
from distrilytics.plans.reports import _inputs

WINDOW_MONTHS = 12


def label_of_index(index: Column) -> Column:
    """'yyyy-MM' of a 12 x year + month index."""
    return F.format_string("%04d-%02d", F.floor((index - 1) / 12).cast("int"), ((index - 1) % 12 + 1).cast("int"))


def monthly_history(joined: DataFrame) -> DataFrame:
    """(distributor_name, _m, revenue) for dated sales; NULL amounts count as 0."""
    monthly = grouped_by_period(joined.where(F.col("sale_date").isNotNull()), ["distributor_name"], "month", [],
                                [F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue")])
    return monthly.select("distributor_name", month_index_of_label("year_month").alias("_m"), "revenue")


def forecast_revenue(joined: DataFrame, months: int = WINDOW_MONTHS) -> DataFrame:
    """Trend forecast of the month after each name's last month, and the
    same fit one month earlier scored against that last month.

    The monthly history (names x months rows) is checkpointed once; a grid
    of the last ``months + 1`` calendar months per name fills missing months
    with zero, and both fits are conditional regression aggregates over that
    grid, so the sales are read once."""
    history = session.reliable_checkpoint(monthly_history(joined))
    last = F.max("_m").over(Window.partitionBy("distributor_name"))
    ends = history.withColumn("_end", last).select("distributor_name", "_end").distinct()
    grid = ends.select("distributor_name", "_end",
                       F.explode(F.sequence(F.col("_end") - months, F.col("_end"))).alias("_m"))
    h = history.select(F.col("distributor_name").alias("_name"), F.col("_m").alias("_hm"), "revenue")
    filled = (grid.join(h, F.col("distributor_name").eqNullSafe(F.col("_name")) & (F.col("_m") == F.col("_hm")),
                        "left")
              .withColumn("revenue", F.coalesce("revenue", F.lit(0.0))))
    ahead = F.col("_m") > F.col("_end") - months
    back = F.col("_m") < F.col("_end")

    def fit(window):
        y, x = F.when(window, F.col("revenue")), F.when(window, F.col("_m").cast("double"))
        return F.regr_slope(y, x), F.regr_intercept(y, x), F.avg(y)

    a_slope, a_icpt, a_mean = fit(ahead)
    b_slope, b_icpt, b_mean = fit(back)
    fits = filled.groupBy("distributor_name", "_end").agg(
        a_slope.alias("_as"), a_icpt.alias("_ai"), a_mean.alias("_am"),
        b_slope.alias("_bs"), b_icpt.alias("_bi"), b_mean.alias("_bm"),
        F.sum(F.when(F.col("_m") == F.col("_end"), F.col("revenue"))).alias("backtest_actual"))
    target = F.col("_end") + 1
    forecast = F.coalesce(F.col("_ai") + F.col("_as") * target, F.col("_am"))
    backtest = F.coalesce(F.col("_bi") + F.col("_bs") * F.col("_end"), F.col("_bm"))
    return fits.select(
        "distributor_name", label_of_index(target).alias("forecast_month"), forecast.alias("forecast_revenue"),
        F.lit(months).alias("fitted_months"), label_of_index(F.col("_end")).alias("backtest_month"),
        "backtest_actual", backtest.alias("backtest_forecast"),
        F.abs(F.col("backtest_actual") - backtest).alias("backtest_abs_error"))


def monthly_revenue_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next month's revenue per distributor name from a 12-month trend, with
    a one-month backtest of the same method."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "sale_date", "amount"), lookup)
    return forecast_revenue(joined)

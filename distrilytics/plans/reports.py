"""The three business questions and the operators they are built from.

* New customers: the month of each customer's first purchase, under every
  distributor name the customer bought from that day (a customer is new once,
  across all distributors).
* Selling days: per distributor code and month, days with and without sales
  out of a 30-day month, labelled with the distributor's name.
* Seller rankings: the top 10 sellers by exact total amount per distributor
  name and month, quarter or year, ties broken by seller name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from distrilytics.functions.periods import add_periods, grouped_by_period
from distrilytics.operators import cohorts, ranking
from distrilytics.operators.activity import active_days, calendar_active_days, daily_activity, with_idle_days
from distrilytics.operators.enrich import (DistributorLookup, attach_distributor, prepare_lookup)
from distrilytics.plans.oracle import LOOKUP_CTE
from distrilytics.schemas import SALE_COLUMNS
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables

TOP_N = 10
SELLING_DAYS_COLUMNS = ["distributor_name", "year_month", "days_total", "days_with_sales", "days_without_sales"]


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DistributorLookup]:
    return tables.sales(spark, base_dir), prepare_lookup(tables.distributors(spark, base_dir))


# ---------------------------------------------------------------- new customers

def build_new_customers(sales: DataFrame, lookup) -> DataFrame:
    """(distributor_name, customer_id, year_month) of first purchases."""
    joined = attach_distributor(sales.select("distributor_code", "customer_id", "sale_date"), lookup)
    return cohorts.new_customers(joined)


def build_new_customers_by_month(sales: DataFrame, lookup) -> DataFrame:
    """One row per (distributor_name, customer_id) and one column per month
    holding a first purchase, 1 in the customer's first month.

    The long list, one row per (name, customer), is kept once: the months are
    read from it and the wide table is a projection of it, so the sales are
    scanned and joined a single time."""
    long = reliable_checkpoint(build_new_customers(sales, lookup))
    months = cohorts.months_of(long)
    return cohorts.presence_columns(long, ["distributor_name", "customer_id"], "year_month", months)


def new_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first-purchase month under every distributor name the
    customer bought from on the first day."""
    return build_new_customers(*_inputs(spark, base_dir))


def new_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor name and customer, 1 in the month of the first
    purchase, one column per month."""
    return build_new_customers_by_month(*_inputs(spark, base_dir))


NEW_CUSTOMERS_SQL = "WITH" + LOOKUP_CTE + """,
dated AS (SELECT distributor_name, customer_id, sale_date,
                 min(sale_date) OVER (PARTITION BY customer_id) AS first_date
          FROM joined WHERE sale_date IS NOT NULL)
SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month
FROM dated WHERE sale_date = first_date"""

NEW_CUSTOMERS_BY_MONTH_SQL = "WITH" + LOOKUP_CTE + """,
dated AS (SELECT distributor_name, customer_id, sale_date,
                 min(sale_date) OVER (PARTITION BY customer_id) AS first_date
          FROM joined WHERE sale_date IS NOT NULL),
nc AS (SELECT DISTINCT distributor_name, customer_id, strftime(sale_date, '%Y-%m') AS year_month, 1 AS flag
       FROM dated WHERE sale_date = first_date)
PIVOT nc ON year_month USING max(flag) GROUP BY distributor_name, customer_id"""


# ---------------------------------------------------------------- selling days

def build_selling_days(sales: DataFrame, lookup) -> DataFrame:
    """Selling days per distributor code and month, labelled with every
    dimension row of the code. The counts are aggregated before the join, so
    the join sees one row per code and month."""
    counts = with_idle_days(active_days(sales.select("distributor_code", "sale_date")))
    return attach_distributor(counts, lookup).select(*SELLING_DAYS_COLUMNS)


def build_selling_days_calendar(sales: DataFrame, lookup) -> DataFrame:
    counts = calendar_active_days(sales.select("distributor_code", "sale_date"))
    length = F.dayofmonth(F.last_day(F.to_date(F.concat(F.col("year_month"), F.lit("-01")))))
    counts = with_idle_days(counts, length)
    return attach_distributor(counts, lookup).select(*SELLING_DAYS_COLUMNS)


def selling_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with and without sales per distributor and month, out of 30."""
    return build_selling_days(*_inputs(spark, base_dir))


def selling_days_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days with and without sales against the month's real length."""
    return build_selling_days_calendar(*_inputs(spark, base_dir))


SELLING_DAYS_SQL = "WITH" + LOOKUP_CTE + """,
m AS (SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month,
             count(DISTINCT sale_date) AS n
      FROM sale_facts GROUP BY 1, 2)
SELECT l.distributor_name, m.year_month, 30 AS days_total,
       m.n AS days_with_sales, 30 - m.n AS days_without_sales
FROM m JOIN lookup l ON m.distributor_code = l.code_value"""

SELLING_DAYS_CALENDAR_SQL = "WITH" + LOOKUP_CTE + """,
m AS (SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month,
             count(DISTINCT sale_date) AS n, max(day(last_day(sale_date))) AS len
      FROM sale_facts WHERE sale_date IS NOT NULL GROUP BY 1, 2)
SELECT l.distributor_name, m.year_month, CAST(m.len AS INTEGER) AS days_total,
       m.n AS days_with_sales, m.len - m.n AS days_without_sales
FROM m JOIN lookup l ON m.distributor_code = l.code_value"""


# ---------------------------------------------------------------- seller rankings

def seller_totals(sales: DataFrame, lookup, grain: str = "month") -> DataFrame:
    """Exact total amount per distributor name, period and seller, over all
    sellers, with the joined row count."""
    joined = attach_distributor(sales.select("distributor_code", "sale_date", "seller_name", "amount"), lookup)
    return grouped_by_period(joined, ["distributor_name"], grain, ["seller_name"],
                             [F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("sale_rows")])


def rank_sellers(totals: DataFrame, grain: str, n: int = TOP_N, position: str | None = None) -> DataFrame:
    group = ["distributor_name", *ranking.GRAIN_COLUMNS[grain]]
    top = ranking.top_n(totals, group, ranking.by_total_then_member(), n, position)
    cols = [*group, "seller_name", "total_amount"] + ([position] if position else [])
    return top.select(*cols)


def build_top_sellers(sales: DataFrame, lookup, grain: str, n: int = TOP_N) -> DataFrame:
    return rank_sellers(seller_totals(sales, lookup, grain).drop("sale_rows"), grain, n)


def top_sellers_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 sellers by total amount per distributor name and month."""
    return build_top_sellers(*_inputs(spark, base_dir), "month")


def top_sellers_quarterly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 sellers by total amount per distributor name, year and quarter."""
    return build_top_sellers(*_inputs(spark, base_dir), "quarter")


def top_sellers_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 sellers by total amount per distributor name and year."""
    return build_top_sellers(*_inputs(spark, base_dir), "year")


def top_sellers_with_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly top 10 with each seller's 1-based position."""
    sales, lookup = _inputs(spark, base_dir)
    totals = seller_totals(sales, lookup, "month").drop("sale_rows")
    return rank_sellers(totals, "month", TOP_N, position="seller_position")


def seller_period_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total amount and joined rows per distributor name, month and seller,
    for every seller: the base of every ranking."""
    sales, lookup = _inputs(spark, base_dir)
    return seller_totals(sales, lookup, "month").select(
        "distributor_name", "year_month", "seller_name", "total_amount", "sale_rows")


def _ranking_sql(period_select: str, period_cols: str, position: bool = False) -> str:
    pos = ", rn AS seller_position" if position else ""
    return "WITH" + LOOKUP_CTE + f""",
t AS (SELECT distributor_name, {period_select}, seller_name, sum(amount) AS total_amount
      FROM joined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY distributor_name, {period_cols}
                                   ORDER BY total_amount DESC NULLS LAST, seller_name ASC NULLS LAST) AS rn FROM t)
SELECT distributor_name, {period_cols}, seller_name, total_amount{pos} FROM r WHERE rn <= 10"""


TOP_SELLERS_MONTHLY_SQL = _ranking_sql("strftime(sale_date, '%Y-%m') AS year_month", "year_month")
TOP_SELLERS_QUARTERLY_SQL = _ranking_sql(
    "strftime(sale_date, '%Y') AS sale_year, CAST(quarter(sale_date) AS INTEGER) AS sale_quarter",
    "sale_year, sale_quarter")
TOP_SELLERS_YEARLY_SQL = _ranking_sql("strftime(sale_date, '%Y') AS sale_year", "sale_year")
TOP_SELLERS_WITH_POSITION_SQL = _ranking_sql(
    "strftime(sale_date, '%Y-%m') AS year_month", "year_month", position=True)
SELLER_PERIOD_TOTALS_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month, seller_name,
       sum(amount) AS total_amount, count(*) AS sale_rows
FROM joined GROUP BY ALL"""


# ---------------------------------------------------------------- building blocks

def sales_with_distributor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with the code text and name of every dimension row it joins."""
    sales, lookup = _inputs(spark, base_dir)
    return attach_distributor(sales, lookup, keep_dim_code=True).select(
        *SALE_COLUMNS, "dim_code", "distributor_name")


SALES_WITH_DISTRIBUTOR_SQL = "WITH" + LOOKUP_CTE + """
SELECT sale_date, distributor_code, customer_id, seller_name, quantity, amount, dim_code, distributor_name
FROM joined"""


def sale_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale with the calendar labels the reports group by."""
    return add_periods(tables.sales(spark, base_dir))


SALE_PERIODS_SQL = """
SELECT *, strftime(sale_date, '%Y-%m') AS year_month, strftime(sale_date, '%Y') AS sale_year,
       CAST(quarter(sale_date) AS INTEGER) AS sale_quarter,
       CAST(day(last_day(sale_date)) AS INTEGER) AS days_in_month
FROM sale_facts"""


def first_purchase_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sale on its customer's earliest sale date, ties included."""
    return cohorts.earliest_rows(tables.sales(spark, base_dir), ["customer_id"]).select(*SALE_COLUMNS)


FIRST_PURCHASE_ROWS_SQL = """
SELECT sale_date, distributor_code, customer_id, seller_name, quantity, amount
FROM (SELECT *, min(sale_date) OVER (PARTITION BY customer_id) AS first_date FROM sale_facts)
WHERE sale_date = first_date"""


def distributor_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and exact amount per distributor code and day."""
    return daily_activity(tables.sales(spark, base_dir))


DISTRIBUTOR_DAILY_ACTIVITY_SQL = """
SELECT distributor_code, sale_date, count(*) AS sale_rows, sum(amount) AS total_amount
FROM sale_facts GROUP BY ALL"""


def distributor_month_active_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct selling days per distributor code and month, before any join."""
    return active_days(tables.sales(spark, base_dir)).withColumnRenamed("days_with_sales", "active_days")


DISTRIBUTOR_MONTH_ACTIVE_DAYS_SQL = """
SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month, count(DISTINCT sale_date) AS active_days
FROM sale_facts GROUP BY ALL"""


def new_customers_per_distributor(spark: SparkSession, base_dir: str) -> DataFrame:
    """First purchase date and month of each customer at each distributor name."""
    sales, lookup = _inputs(spark, base_dir)
    joined = attach_distributor(sales.select("distributor_code", "customer_id", "sale_date"), lookup)
    return cohorts.first_month_per_pair(joined, ["distributor_name", "customer_id"]).select(
        "distributor_name", "customer_id", "first_date", "year_month")


NEW_CUSTOMERS_PER_DISTRIBUTOR_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_name, customer_id, min(sale_date) AS first_date,
       strftime(min(sale_date), '%Y-%m') AS year_month
FROM joined WHERE sale_date IS NOT NULL GROUP BY ALL"""


def ordered_preview(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The selling-days report's first ``n`` rows by name, month and days
    with sales, ascending with NULLs last."""
    report = build_selling_days(*_inputs(spark, base_dir))
    order = [F.col(c).asc_nulls_last() for c in ("distributor_name", "year_month", "days_with_sales")]
    return report.orderBy(*order).limit(n)


ORDERED_PREVIEW_SQL = "WITH" + LOOKUP_CTE + """,
m AS (SELECT distributor_code, strftime(sale_date, '%Y-%m') AS year_month,
             count(DISTINCT sale_date) AS n FROM sale_facts GROUP BY 1, 2)
SELECT l.distributor_name, m.year_month, 30 AS days_total, m.n AS days_with_sales, 30 - m.n AS days_without_sales
FROM m JOIN lookup l ON m.distributor_code = l.code_value
ORDER BY 1 NULLS LAST, 2 NULLS LAST, 4 NULLS LAST LIMIT 10"""


"""Data-quality checks: what the reports silently drop, merge or double.

The reports use an inner join against a dirty dimension; these queries
measure the consequences: sales with unmatched codes, dimension rows that cannot join or join twice, repeated sale rows,
look-alike seller names, names shared by several codes and outlier amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from distrilytics.functions.codes import code_value
from distrilytics.functions.names import normal_name
from distrilytics.functions.periods import grouped_by_period
from distrilytics.operators.enrich import attach_distributor, prepare_lookup, unmatched_rows, with_match_flag
from distrilytics.operators.joins import join_small
from distrilytics.operators.running import band_sums, with_running_sum
from distrilytics.plans.oracle import LOOKUP_CTE, lookup_cte
from distrilytics.schemas import SALE_COLUMNS, SALES
from distrilytics.session import reliable_checkpoint
from distrilytics.sources import tables


def unmatched_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distributor code that joins no dimension row (NULL included): the
    rows, exact amount and date range the reports drop."""
    sales = tables.sales(spark, base_dir)
    lost = unmatched_rows(sales, prepare_lookup(tables.distributors(spark, base_dir)))
    return lost.groupBy("distributor_code").agg(
        F.count(F.lit(1)).alias("sale_rows"), F.sum("amount").alias("total_amount"),
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))


UNMATCHED_SALES_SQL = "WITH" + LOOKUP_CTE + """
SELECT distributor_code, count(*) AS sale_rows, sum(amount) AS total_amount,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM sale_facts s
WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.code_value = s.distributor_code)
GROUP BY distributor_code"""


def distributor_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dimension row with the integer its code denotes and a status:
    'null_code', 'not_integer', 'duplicate' (another row denotes the same
    integer) or 'ok'; plus how many rows carry exactly the same name.

    Only spaces and tabs may surround a code: one with a line break joins sales,
    but is reported so that it gets mended. The dimension is small; the windows
    run over it alone."""
    clean = F.col("distributor_code").rlike(r"\A[ \t]*[^\s][^\n\x0B\f\r]*\z")
    dims = tables.distributors(spark, base_dir).withColumn("code_value", F.when(clean, code_value("distributor_code")))
    by_value = Window.partitionBy("code_value")
    by_name = Window.partitionBy("distributor_name")
    status = (F.when(F.col("distributor_code").isNull(), "null_code")
              .when(F.col("code_value").isNull(), "not_integer")
              .when(F.count(F.lit(1)).over(by_value) > 1, "duplicate")
              .otherwise("ok"))
    rows_with_name = F.when(F.col("distributor_name").isNull(), F.lit(0).cast("long")) \
        .otherwise(F.count(F.lit(1)).over(by_name))
    return dims.select("distributor_code", "distributor_name", "code_value",
                       status.alias("status"), rows_with_name.alias("rows_with_name"))


DISTRIBUTOR_CODE_AUDIT_SQL = r"""
WITH d AS (
  SELECT distributor_code, distributor_name,
         CASE WHEN regexp_matches(trim(distributor_code, ' ' || chr(9)),
                                  '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(regexp_extract(trim(distributor_code, ' ' || chr(9)),
                                           '^[+-]?[0-9]+') AS INTEGER) END AS code_value
  FROM distributors)
SELECT distributor_code, distributor_name, code_value,
       CASE WHEN distributor_code IS NULL THEN 'null_code'
            WHEN code_value IS NULL THEN 'not_integer'
            WHEN count(*) OVER (PARTITION BY code_value) > 1 THEN 'duplicate'
            ELSE 'ok' END AS status,
       CASE WHEN distributor_name IS NULL THEN 0
            ELSE count(*) OVER (PARTITION BY distributor_name) END AS rows_with_name
FROM d"""


def duplicate_sale_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale rows occurring more than once (NULLs equal), with their count."""
    sales = tables.sales(spark, base_dir)
    return (sales.groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


DUPLICATE_SALE_ROWS_SQL = """
SELECT sale_date, distributor_code, customer_id, seller_name, quantity, amount, count(*) AS copies
FROM sale_facts GROUP BY ALL HAVING count(*) >= 2"""


def sale_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per sale column: rows, NULLs, distinct non-NULL values and
    the smallest and largest value as text.

    Each column is profiled by its own aggregate; Parquet reads only that
    column, so the six scans together cost about one full read, and each
    distinct count runs as two partial aggregates rather than one global set.
    """
    sales = tables.sales(spark, base_dir)
    parts = []
    for field in SALES.fields:
        c = F.col(field.name)
        parts.append(sales.select(field.name).agg(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(c.isNull()).alias("null_rows"),
            F.count_distinct(c).alias("distinct_values"),
            F.min(c).cast("string").alias("min_value"),
            F.max(c).cast("string").alias("max_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SALE_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_rows,
       count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value,
       CAST(max({c}) AS VARCHAR) AS max_value FROM sale_facts"""
    for c in SALE_COLUMNS)


def seller_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct seller names whose normal form (NFC, trimmed, lower case)
    is shared with another distinct name, with the rows carrying each.

    Names are counted first, so normalisation runs once per distinct name."""
    names = (tables.sales(spark, base_dir).where(F.col("seller_name").isNotNull())
             .groupBy("seller_name").agg(F.count(F.lit(1)).alias("sale_rows"))
             .withColumn("normal_name", normal_name("seller_name")))
    shared = Window.partitionBy("normal_name")
    return (names.withColumn("_spellings", F.count(F.lit(1)).over(shared))
            .where(F.col("_spellings") >= 2)
            .select("seller_name", "normal_name", "sale_rows"))


SELLER_NAME_VARIANTS_SQL = r"""
WITH n AS (SELECT seller_name, count(*) AS sale_rows,
                  lower(regexp_replace(nfc_normalize(seller_name), '^\s+|\s+$', '', 'g')) AS normal_name
           FROM sale_facts WHERE seller_name IS NOT NULL GROUP BY seller_name)
SELECT seller_name, normal_name, sale_rows
FROM (SELECT *, count(*) OVER (PARTITION BY normal_name) AS spellings FROM n) WHERE spellings >= 2"""


def names_with_several_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distributor names carried by two or more distinct code texts."""
    dims = tables.distributors(spark, base_dir).where(F.col("distributor_name").isNotNull())
    return (dims.groupBy("distributor_name")
            .agg(F.count_distinct("distributor_code").alias("codes"), F.count(F.lit(1)).alias("dim_rows"))
            .where(F.col("codes") >= 2))


NAMES_WITH_SEVERAL_CODES_SQL = """
SELECT distributor_name, count(DISTINCT distributor_code) AS codes, count(*) AS dim_rows
FROM distributors WHERE distributor_name IS NOT NULL
GROUP BY distributor_name HAVING count(DISTINCT distributor_code) >= 2"""


def weighted_medians(counts: DataFrame, key: str, value: str, weight: str = "_n",
                     result_type: str = "decimal(38,6)") -> DataFrame:
    """Exact median of ``value`` per ``key`` from a table holding one row per
    (key, value) and how many times it occurs (``weight``); the mean of the
    two middle values for an even count. Only the band of values that holds
    the middle of a key is sorted, so a key with most of all values is no
    burden to one task. ``counts`` is read twice."""
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.ceil((F.col("_total") + 1) / 2)
    bands = band_sums(counts, key, value, weight).where(
        (F.col("_before") < hi) & (F.col("_before") + F.col("_inside") >= lo))
    ranked = with_running_sum(counts, bands, key, value, weight, [F.asc(value)])
    middle = ranked.where((F.col("_upto") >= lo) & (F.col("_upto") - F.col(weight) < hi))
    # one middle value, or two neighbours: their mean is the median
    return middle.groupBy(key).agg(
        ((F.min(value).cast(result_type) + F.max(value).cast(result_type)) / 2)
        .cast(result_type).alias("median"))


def value_counts(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, value, _n) for non-NULL values: a partial aggregate, so a key
    holding a quarter of all rows becomes one row per distinct value."""
    return df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))


def exact_medians(df: DataFrame, key: str, value: str, result_type: str = "decimal(38,6)") -> DataFrame:
    """Exact median of ``value`` per ``key`` over the rows of ``df``."""
    counts = reliable_checkpoint(value_counts(df, key, value))
    return weighted_medians(counts, key, value, result_type=result_type)


def amount_outliers(spark: SparkSession, base_dir: str, factor: int = 100) -> DataFrame:
    """Sale rows whose amount exceeds ``factor`` times the exact median
    amount of their distributor code, when that median is positive."""
    sales = tables.sales(spark, base_dir)
    medians = (exact_medians(sales, "distributor_code", "amount")
               .select(F.col("distributor_code").alias("_code"), F.col("median").alias("code_median"))
               .where(F.col("code_median") > 0))
    joined = join_small(sales, medians, F.col("distributor_code").eqNullSafe(F.col("_code")), "inner")
    return (joined.where(F.col("amount") > F.col("code_median") * F.lit(factor))
            .select(*SALE_COLUMNS, "code_median"))


AMOUNT_OUTLIERS_SQL = """
WITH m AS (SELECT distributor_code, median(CAST(amount AS DECIMAL(38,6))) AS code_median
           FROM sale_facts WHERE amount IS NOT NULL GROUP BY distributor_code)
SELECT s.sale_date, s.distributor_code, s.customer_id, s.seller_name, s.quantity, s.amount, m.code_median
FROM sale_facts s JOIN m ON s.distributor_code IS NOT DISTINCT FROM m.distributor_code
WHERE m.code_median > 0 AND s.amount > 100 * m.code_median"""


def orphan_and_null_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the sale rows and amount lost to NULL or unmatched codes."""
    sales = tables.sales(spark, base_dir).select("sale_date", "distributor_code", "amount")
    flagged = with_match_flag(sales, prepare_lookup(tables.distributors(spark, base_dir)))
    lost = ~F.col("matched")
    out = grouped_by_period(flagged, [], "month", [],
                            [F.count(F.lit(1)).alias("all_rows"), F.count_if(lost).alias("lost_rows"),
                             F.sum("amount").alias("all_amount"),
                             F.sum(F.when(lost, F.col("amount"))).alias("lost_amount")])
    return out.select("year_month", "all_rows", "lost_rows",
                      (F.col("lost_rows") / F.col("all_rows")).cast("double").alias("lost_share"),
                      "all_amount", "lost_amount")


ORPHAN_AND_NULL_SHARE_BY_MONTH_SQL = "WITH" + LOOKUP_CTE + """,
f AS (SELECT s.*, EXISTS (SELECT 1 FROM lookup l WHERE l.code_value = s.distributor_code) AS matched
      FROM sale_facts s)
SELECT strftime(sale_date, '%Y-%m') AS year_month, count(*) AS all_rows,
       count(*) FILTER (WHERE NOT matched) AS lost_rows,
       CAST(count(*) FILTER (WHERE NOT matched) AS DOUBLE) / count(*) AS lost_share,
       sum(amount) AS all_amount, sum(amount) FILTER (WHERE NOT matched) AS lost_amount
FROM f GROUP BY 1"""


def month_end_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each month's revenue had arrived when the month ended, per
    distributor name. Of a line delivered several times the earliest delivery
    counts; it is late if it came after the last day of its sale's month."""
    line = F.struct("received_at", "sale_date", "distributor_code", "amount")
    lines = (tables.sale_feed(spark, base_dir).groupBy("file_name", "line_no")
             .agg(F.min_by(line, "received_at").alias("_line")).select("_line.*").where(F.col("sale_date").isNotNull()))
    joined = attach_distributor(lines, tables.distributors(spark, base_dir))
    late = F.col("received_at").cast("date") > F.last_day("sale_date")

    def revenue(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")

    out = grouped_by_period(joined, ["distributor_name"], "month", [],
                            [revenue(F.when(~late, F.col("amount"))).alias("month_end_revenue"),
                             revenue(F.col("amount")).alias("final_revenue"),
                             F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines")])
    return out.withColumn("late_share", (F.col("late_lines") / F.col("lines")).cast("double"))


MONTH_END_COMPLETENESS_SQL = """
WITH first AS (SELECT * FROM sale_feed
               QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY received_at) = 1),""" + lookup_cte("first") + """,
m AS (SELECT *, received_at >= date_trunc('month', sale_date) + INTERVAL 1 MONTH AS late
      FROM joined WHERE sale_date IS NOT NULL)
SELECT distributor_name, strftime(sale_date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(28,2)) AS month_end_revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS final_revenue,
       count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share
FROM m GROUP BY 1, 2"""

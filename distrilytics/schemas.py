"""Typed schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
"""Amounts and quantities as stored: exact decimals with two fraction digits."""

TOTAL = T.DecimalType(28, 2)
"""Type of an exact sum of ``MONEY`` values (Spark widens a sum by ten digits)."""

SALES = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("distributor_code", T.IntegerType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("seller_name", T.StringType()),
    T.StructField("quantity", MONEY),
    T.StructField("amount", MONEY),
])
SALE_COLUMNS = [f.name for f in SALES.fields]

DISTRIBUTORS = T.StructType([
    T.StructField("distributor_code", T.StringType()),
    T.StructField("distributor_name", T.StringType()),
])

FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *SALES.fields,
])
FEED_KEY = ["file_name", "line_no"]

CSV_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

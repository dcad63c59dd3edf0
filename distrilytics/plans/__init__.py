"""Named queries: each function takes a SparkSession and the folder holding
the tables as ``<name>.parquet``, reads whole tables and returns a lazy
DataFrame. SQL constants beside them state the same results for DuckDB and
serve as test oracles."""

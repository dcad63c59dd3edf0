"""Reading and writing: Parquet tables, delivered ';'-separated files, CSV and
Parquet folders, database tables over JDBC, and publishing to several targets."""

"""All reports in one run: from a database with names of its own, in any number
of slices, and from delivered files. The expected rows were worked out by hand."""

import pytest
from distrilytics.schemas import CSV_LINES
from distrilytics.sources import jdbc, tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
NAMES = {"sale_facts": "orders_2024", "distributors": "dealers"}
COLUMNS = {"sale_facts": {"sale_date": "day", "distributor_code": "dealer", "customer_id": "buyer", "seller_name": "rep", "amount": "net value"},
           "distributors": {"distributor_code": "nr", "distributor_name": "label"}}

NEW = [("North", "2024-01", "100", 1), ("South", "2024-01", "100", 1), ("North", "2024-01", None, 1), ("North", "2024-02", "200", 1),
       ("Twice", "2024-03", "500", 1), ("South", "2024-04", "300", 1)]
DAYS = [("North", "2024-01", None, 3), ("North", "2024-02", None, 1), ("North", None, None, 0), ("South", "2024-01", None, 1),
        ("South", "2024-04", None, 1), ("South", "2024-04", None, 1), ("Twice", "2024-03", None, 1), ("Twice", "2024-03", None, 1)]
MONTHS = [("North", "2024-01", "Ana", 20), ("North", "2024-01", None, -2), ("North", "2024-01", "Davi", None), ("North", "2024-02", "Caio", 7.5),
          ("North", None, "Ana", 9), ("South", "2024-01", "Bia", 5), ("South", "2024-04", "Bia", 7), ("Twice", "2024-03", "Eva", 12)]
QUARTERS = [("North", "2024-Q1", "Ana", 20), ("North", "2024-Q1", "Caio", 7.5), ("North", "2024-Q1", None, -2), ("North", "2024-Q1", "Davi", None),
            ("North", None, "Ana", 9), ("South", "2024-Q1", "Bia", 5), ("South", "2024-Q2", "Bia", 7), ("Twice", "2024-Q1", "Eva", 12)]
YEARS = [("North", "2024", "Ana", 20), ("North", "2024", "Caio", 7.5), ("North", "2024", None, -2), ("North", "2024", "Davi", None),
         ("North", None, "Ana", 9), ("South", "2024", "Bia", 12), ("Twice", "2024", "Eva", 12)]


def database(spark, folder: str, slices: int, url: str = "jdbc:derby:memory:own_names;create=true") -> tables.Database:
    for name, read in (("sale_facts", tables.sales), ("distributors", tables.distributors)):
        jdbc.write_jdbc(read(spark, folder).withColumnsRenamed(COLUMNS[name]), url, NAMES[name], "overwrite", DERBY)
    return tables.Database(url, DERBY, NAMES, COLUMNS, slices)


def test_slices_hold_about_equally_many_rows(spark, sf001):
    source = database(spark, sf001, 6, "jdbc:derby:memory:balanced;create=true")
    sizes = [len(rows) for rows in tables.sales(spark, source).rdd.glom().collect()]
    assert len(sizes) == 6 and sum(sizes) == tables.sales(spark, sf001).count()
    assert max(sizes) < 1.2 * min(sizes)


def lines(name: str, *records: str) -> list:
    return [(name, i + 1, record) for i, record in enumerate(records)]

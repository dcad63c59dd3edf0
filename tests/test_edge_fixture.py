"""The reports on a hand-made fixture whose results were worked out by hand."""

import pytest

from distrilytics.plans import customers, distributors, quality, reports
from tests.compare import NULL, normalise
from tests.fixtures import EDGE_DISTRIBUTORS, EDGE_SALES, write_tables


@pytest.fixture(scope="module")
def edge(spark):
    return write_tables(spark, EDGE_SALES, EDGE_DISTRIBUTORS)


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_new_customers_by_month(spark, edge):
    df = reports.new_customers_by_month(spark, edge)
    assert df.columns == ["distributor_name", "customer_id", "2024-01", "2024-02", "2024-03", "2024-04"]
    assert rows(df) == normalise([
        ("North", 100, 1, None, None, None),
        ("North", 200, None, 1, None, None),
        ("North", None, 1, None, None, None),
        ("South", 100, 1, None, None, None),
        ("South", 300, None, None, None, 1),
        ("Twice", 500, None, None, 1, None),
    ])


def test_selling_days(spark, edge):
    assert rows(reports.selling_days(spark, edge)) == normalise([
        ("North", "2024-01", 30, 3, 27),
        ("North", "2024-02", 30, 1, 29),
        ("North", None, 30, 0, 30),
        ("South", "2024-01", 30, 1, 29),
        ("South", "2024-04", 30, 1, 29),
        ("South", "2024-04", 30, 1, 29),
        ("Twice", "2024-03", 30, 1, 29),
        ("Twice", "2024-03", 30, 1, 29),
    ])


def test_top_sellers_monthly(spark, edge):
    assert rows(reports.top_sellers_monthly(spark, edge)) == normalise([
        ("North", "2024-01", "Ana", 20.00),
        ("North", "2024-01", None, -2.00),
        ("North", "2024-01", "Davi", None),
        ("North", "2024-02", "Caio", 7.50),
        ("North", None, "Ana", 9.00),
        ("South", "2024-01", "Bia", 5.00),
        ("South", "2024-04", "Bia", 7.00),
        ("Twice", "2024-03", "Eva", 12.00),
    ])


def test_top_sellers_quarterly(spark, edge):
    assert rows(reports.top_sellers_quarterly(spark, edge)) == normalise([
        ("North", "2024", 1, "Ana", 20.00),
        ("North", "2024", 1, "Caio", 7.50),
        ("North", "2024", 1, None, -2.00),
        ("North", "2024", 1, "Davi", None),
        ("North", None, None, "Ana", 9.00),
        ("South", "2024", 1, "Bia", 5.00),
        ("South", "2024", 2, "Bia", 7.00),
        ("Twice", "2024", 1, "Eva", 12.00),
    ])


def test_top_sellers_yearly(spark, edge):
    assert rows(reports.top_sellers_yearly(spark, edge)) == normalise([
        ("North", "2024", "Ana", 20.00),
        ("North", "2024", "Caio", 7.50),
        ("North", "2024", None, -2.00),
        ("North", "2024", "Davi", None),
        ("North", None, "Ana", 9.00),
        ("South", "2024", "Bia", 12.00),
        ("Twice", "2024", "Eva", 12.00),
    ])


def test_full_month_gives_minus_one(spark):
    import datetime as dt
    sales = [(dt.date(2024, 1, d), 7, 1, "S", 1, 1) for d in range(1, 32)]
    folder = write_tables(spark, sales, [("7", "Full")])
    assert [tuple(r) for r in reports.selling_days(spark, folder).collect()] == [("Full", "2024-01", 30, 31, -1)]
    cal = reports.selling_days_calendar(spark, folder).collect()
    assert [tuple(r) for r in cal] == [("Full", "2024-01", 31, 31, 0)]


def test_tie_at_the_cut_keeps_first_names_under_any_partitioning(spark):
    import datetime as dt
    sales = [(dt.date(2024, 5, 1), 1, i, f"S{i:02d}", 1, 10) for i in range(12, 0, -1)]
    folder = write_tables(spark, sales, [("1", "D")])
    for parts in (1, 3, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            names = sorted(r.seller_name for r in reports.top_sellers_monthly(spark, folder).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert names == [f"S{i:02d}" for i in range(1, 11)]


def test_exact_money(spark):
    import datetime as dt
    folder = write_tables(spark, [(dt.date(2024, 1, 1), 1, 1, "A", 1, 0.10),
                                  (dt.date(2024, 1, 2), 1, 1, "A", 1, 0.20)], [("1", "D")])
    (row,) = reports.top_sellers_monthly(spark, folder).collect()
    assert str(row.total_amount) == "0.30"


def test_empty_input(spark):
    folder = write_tables(spark, [], [("1", "D")])
    wide = reports.new_customers_by_month(spark, folder)
    assert wide.columns == ["distributor_name", "customer_id"] and wide.count() == 0
    for fn in (reports.selling_days, reports.top_sellers_monthly, reports.top_sellers_yearly):
        assert fn(spark, folder).count() == 0


def test_null_marker_is_not_a_value():
    assert NULL == "<NULL>"


def test_customers_that_distributors_share(spark):
    """Customer 1 buys at all three names, 2 at two of them, 3 and the unknown customer at one."""
    day = EDGE_SALES[0][0]
    pairs = [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2), (2, 2), (1, 3), (2, None), (9, 3)]
    folder = write_tables(spark, [(day, code, customer, "Ana", 1, 1) for code, customer in pairs],
                          [("1", "b"), ("2", "a"), ("02", "a"), ("3", "B"), ("3", None)])
    assert rows(distributors.distributor_customer_overlap(spark, folder)) == normalise([
        ("B", "a", 1, 1, 2, 1 / 2), ("B", "b", 1, 1, 3, 1 / 3), ("a", "b", 2, 2, 3, 2 / 3)])


def test_customers_who_have_not_returned_still_count(spark):
    """Four customers are new at X: one returns after 1 day, one at another name after 3, one waits 2 days
    up to the last sale, one 9. A fifth is new at Y that last day."""
    day = EDGE_SALES[0][0].replace(year=2024, month=1)
    buys = [(1, 1, 10), (1, 1, 11), (1, 1, 12), (1, 2, 10), (2, 2, 13), (1, 3, 17), (1, 4, 10), (2, 5, 19), (1, None, 9), (7, 3, 1)]
    folder = write_tables(spark, [(day.replace(day=d), code, customer, "Ana", 1, 1) for code, customer, d in buys], [("1", "X"), ("2", "Y")])
    assert rows(customers.second_purchase_timing(spark, folder)) == normalise([("X", 1, 4, 1, 0.25), ("X", 3, 2, 1, 0.625)])


def test_codes_with_line_breaks_are_reported(spark):
    codes = [" 12\t", "12\n", "\r13", "14.9 ", "", None, "+15"]
    folder = write_tables(spark, distributors=[(c, "N") for c in codes])
    found = {r.distributor_code: (r.code_value, r.status) for r in quality.distributor_code_audit(spark, folder).collect()}
    bad = (None, "not_integer")
    assert found == {" 12\t": (12, "ok"), "12\n": bad, "\r13": bad, "14.9 ": (14, "ok"), "": bad, None: (None, "null_code"), "+15": (15, "ok")}

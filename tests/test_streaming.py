"""Feed ingestion and live reports: exactly once across stops, restarts,
redeliveries and replayed micro-batches."""

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest

from distrilytics import schemas
from distrilytics.streaming import feed as live, live_reports

T = dt.datetime


def line(file, no, received, date, code=1, customer=1, seller="S", amount="1.00"):
    return (file, no, received, date, code, customer, seller, Decimal("1.00"), Decimal(amount))


def drop(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.FEED).coalesce(1).write.parquet(os.path.join(folder, name))


def run_ingest(spark, landing, table, checkpoint):
    q = live.ingest_feed(spark, landing, table, checkpoint)
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_keeps_each_line_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table, ck = (os.path.join(root, p) for p in ("landing", "table", "ck"))
    d1 = dt.date(2024, 1, 1)
    first = [line("a.csv", n, T(2024, 1, 1, 9), d1) for n in (1, 2, 3)] + [line("b.csv", 1, T(2024, 1, 1, 10), d1)]
    drop(spark, landing, "p1", first)
    run_ingest(spark, landing, table, ck)
    # a redelivery of a.csv, a new file, and the same new line delivered twice in one batch
    second = ([line("a.csv", n, T(2024, 1, 3, 9), d1) for n in (1, 2, 3)]
              + [line("c.csv", 1, T(2024, 1, 3, 9), d1), line("c.csv", 1, T(2024, 1, 4, 9), d1)])
    drop(spark, landing, "p2", second)
    run_ingest(spark, landing, table, ck)
    run_ingest(spark, landing, table, ck)
    got = sorted((r.file_name, r.line_no, r.received_at) for r in spark.read.parquet(table).collect())
    assert got == [("a.csv", 1, T(2024, 1, 1, 9)), ("a.csv", 2, T(2024, 1, 1, 9)), ("a.csv", 3, T(2024, 1, 1, 9)),
                   ("b.csv", 1, T(2024, 1, 1, 10)), ("c.csv", 1, T(2024, 1, 3, 9))]


def test_earliest_delivery_wins_within_one_batch(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    d = dt.date(2024, 1, 1)
    drop(spark, landing, "p1", [line("a.csv", 1, T(2024, 1, 5, 9), d, amount="9.00"),
                                line("a.csv", 1, T(2024, 1, 2, 9), d, amount="1.00"),
                                line("a.csv", 5000, T(2024, 1, 2, 9), d)])
    run_ingest(spark, landing, table, os.path.join(root, "ck"))
    got = sorted((r.line_no, r.received_at, r.amount) for r in spark.read.parquet(table).collect())
    assert got == [(1, T(2024, 1, 2, 9), Decimal("1.00")), (5000, T(2024, 1, 2, 9), Decimal("1.00"))]


class BlockState:
    """The part of a group's streaming state that the de-duplication uses."""

    def __init__(self):
        self.get, self.exists = None, False

    def update(self, value):
        self.get, self.exists = value, True


def delivered(*rows):
    return pd.DataFrame(rows, columns=["line_no", "received_at", "amount"]).assign(_block=0)


def test_lines_delivered_once_are_not_sorted(monkeypatch):
    def unexpected(*args, **kwargs):
        raise AssertionError("sorted a block that repeats no line")

    monkeypatch.setattr(pd.DataFrame, "sort_values", unexpected)
    state = BlockState()
    (new,) = live._new_lines_of_block(None, [delivered((2, T(2024, 1, 1), None), (1, T(2024, 1, 1), Decimal("3.00")))], state)
    assert sorted(new["line_no"]) == [1, 2] and list(new.columns) == ["line_no", "received_at", "amount"]
    assert state.get == ([1, 2],)


def test_repeated_lines_of_a_block_in_parts():
    """The earliest delivery may lie in a later part, and its values may be missing."""
    state = BlockState()
    parts = [delivered((1, T(2024, 1, 3), Decimal("9.00")), (2, T(2024, 1, 3), Decimal("5.00"))), delivered((1, T(2024, 1, 2), None))]
    (new,) = live._new_lines_of_block(None, parts, state)
    assert sorted((r.line_no, r.received_at, r.amount) for r in new.itertuples()) == [
        (1, T(2024, 1, 2), None), (2, T(2024, 1, 3), Decimal("5.00"))]
    (new,) = live._new_lines_of_block(None, [delivered((2, T(2024, 1, 1), None), (3, T(2024, 1, 4), None))], state)
    assert list(new["line_no"]) == [3] and state.get == ([1, 2, 3],)
    assert list(live._new_lines_of_block(None, [delivered((3, T(2024, 1, 5), None))], state)) == []
    assert list(live._new_lines_of_block(None, [delivered()], state)) == []


def test_late_line_revises_first_purchase(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    result = os.path.join(root, "result")
    dims = spark.createDataFrame([("1", "North"), ("2", "South")], schemas.DISTRIBUTORS)

    def refresh():
        run_ingest(spark, landing, table, os.path.join(root, "ck-ingest"))
        q = live.maintain(live.first_dates_stream(live.read_sale_table(spark, table), dims), result,
                          os.path.join(root, "ck-report"))
        q.awaitTermination()
        assert q.exception() is None
        return sorted(tuple(r) for r in live.new_customers_from_first_dates(
            live.latest_rows(spark, result, ["customer_id", "distributor_name"])).collect())

    drop(spark, landing, "p1", [line("a.csv", 1, T(2024, 3, 1, 9), dt.date(2024, 3, 1), code=1, customer=7)])
    assert refresh() == [("North", 7, "2024-03")]
    drop(spark, landing, "p2", [line("b.csv", 1, T(2024, 3, 2, 9), dt.date(2024, 2, 10), code=2, customer=7),
                                line("b.csv", 2, T(2024, 3, 2, 9), dt.date(2024, 2, 11), code=1, customer=8)])
    assert refresh() == [("North", 8, "2024-02"), ("South", 7, "2024-02")]
    drop(spark, landing, "p3", [line("c.csv", 1, T(2024, 3, 3, 9), dt.date(2024, 2, 10), code=1, customer=7)])
    assert refresh() == [("North", 7, "2024-02"), ("North", 8, "2024-02"), ("South", 7, "2024-02")]


def test_daily_revenue_counts_late_lines_apart(spark):
    rows = [line("a.csv", 1, T(2024, 1, 8, 23, 59), dt.date(2024, 1, 1), amount="5.00"),
            line("a.csv", 2, T(2024, 1, 9, 0, 0), dt.date(2024, 1, 1), amount="7.00")]
    folder = tempfile.mkdtemp(prefix="feed-")
    drop(spark, folder, "p", rows)
    table = os.path.join(folder, "table")
    run_ingest(spark, os.path.join(folder, "p"), table, os.path.join(folder, "ck"))
    out = live.daily_revenue_stream(spark.read.parquet(table)).collect()
    assert [(r.revenue, r.on_time_lines, r.late_lines) for r in out] == [(Decimal("5.00"), 1, 1)]


def test_hourly_arrivals_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table, ck = (os.path.join(root, p) for p in ("landing", "table", "ck"))
    d = dt.date(2024, 1, 1)

    def refresh():
        q = live.maintain(live.hourly_arrivals_stream(live.read_feed(spark, landing)), table, ck)
        q.awaitTermination()
        assert q.exception() is None
        rows = live.hourly_arrivals_from_files(
            live.latest_rows(spark, table, ["window_start", "file_name"])).collect()
        return sorted((r.window_start, r.window_end, r.row_count, r.files, r.late_rows) for r in rows)

    drop(spark, landing, "p1", [line("a.csv", 1, T(2024, 1, 1, 9, 5), d), line("a.csv", 2, T(2024, 1, 1, 9, 5), d),
                                line("b.csv", 1, T(2024, 1, 1, 9, 50), d)])
    assert refresh() == [(T(2024, 1, 1, 9), T(2024, 1, 1, 10), 3, 2, 0)]
    # a redelivery in the same hour counts again; a late line in a later hour
    drop(spark, landing, "p2", [line("a.csv", 1, T(2024, 1, 1, 9, 55), d),
                                line("c.csv", 1, T(2024, 1, 12, 8, 0), d)])
    assert refresh() == [(T(2024, 1, 1, 9), T(2024, 1, 1, 10), 4, 2, 0),
                         (T(2024, 1, 12, 8), T(2024, 1, 12, 9), 1, 1, 1)]
    # a file that arrived earlier but is read last still counts in its hour
    drop(spark, landing, "p3", [line("d.csv", 1, T(2024, 1, 1, 9, 1), d), line("d.csv", 2, T(2024, 1, 1, 9, 1), d)])
    assert refresh()[0] == (T(2024, 1, 1, 9), T(2024, 1, 1, 10), 6, 3, 0)


def test_only_a_missing_table_counts_as_missing(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    assert not live._table_exists(spark, os.path.join(folder, "none"))
    with open(os.path.join(folder, "part-0.parquet"), "w") as damaged:
        damaged.write("made-up text that is no Parquet file")
    with pytest.raises(Exception):
        live._table_exists(spark, folder)


def test_days_close_once_the_stream_passes_their_cutoff(spark):
    from distrilytics.plans.feed import _daily_revenue_sink
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    result, closed = os.path.join(root, "result"), os.path.join(root, "closed")
    d = dt.date(2024, 1, 1)

    def refresh():
        run_ingest(spark, landing, table, os.path.join(root, "ck-ingest"))
        q = live.run(live.daily_revenue_stream(live.read_sale_table(spark, table)), os.path.join(root, "ck"),
                     _daily_revenue_sink(result, closed), "complete")
        q.awaitTermination()
        assert q.exception() is None
        done = [] if not live._table_exists(spark, closed) else [
            (r.sale_date, r.revenue, r.on_time_lines) for r in spark.read.parquet(closed).collect()]
        return sorted(done)

    drop(spark, landing, "p1", [line("a.csv", 1, T(2024, 1, 2, 9), d, amount="5.00")])
    assert refresh() == []
    drop(spark, landing, "p2", [line("b.csv", 1, T(2024, 1, 9, 1), d, amount="7.00"),
                                line("b.csv", 2, T(2024, 1, 9, 1), dt.date(2024, 1, 5), amount="1.00")])
    assert refresh() == [(d, Decimal("5.00"), 1)]
    drop(spark, landing, "p3", [line("c.csv", 1, T(2024, 1, 20, 1), dt.date(2024, 1, 5), amount="2.00")])
    assert refresh() == [(d, Decimal("5.00"), 1), (dt.date(2024, 1, 5), Decimal("1.00"), 1)]


def test_late_line_updates_its_month_total(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table, totals = (os.path.join(root, p) for p in ("landing", "table", "totals"))

    def refresh():
        run_ingest(spark, landing, table, os.path.join(root, "ck-ingest"))
        q = live.maintain(live.seller_month_totals_stream(live.read_sale_table(spark, table)), totals,
                          os.path.join(root, "ck"))
        q.awaitTermination()
        assert q.exception() is None
        return sorted(tuple(r)[:5] for r in live.latest_rows(
            spark, totals, ["distributor_code", "year_month", "seller_name"]).collect())

    drop(spark, landing, "p1", [line("a.csv", 1, T(2024, 1, 5, 9), dt.date(2024, 1, 3), amount="2.00"),
                                line("a.csv", 2, T(2024, 1, 5, 9), dt.date(2024, 2, 1), amount="3.00")])
    assert refresh() == [(1, "2024-01", "S", Decimal("2.00"), 1), (1, "2024-02", "S", Decimal("3.00"), 1)]
    # a late line for January and a redelivery of a line already counted
    drop(spark, landing, "p2", [line("b.csv", 1, T(2024, 3, 1, 9), dt.date(2024, 1, 20), amount="4.00"),
                                line("a.csv", 1, T(2024, 3, 2, 9), dt.date(2024, 1, 3), amount="2.00")])
    assert refresh() == [(1, "2024-01", "S", Decimal("6.00"), 2), (1, "2024-02", "S", Decimal("3.00"), 1)]


def test_a_failed_write_loses_no_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, totals, ck = (os.path.join(root, p) for p in ("landing", "totals", "ck"))
    keys = ["distributor_code", "year_month", "seller_name"]

    def refresh():
        q = live.maintain(live.seller_month_totals_stream(live.read_feed(spark, landing)), totals, ck)
        q.awaitTermination()

    def stored():
        return sorted((r.seller_name, r.total_amount) for r in live.latest_rows(spark, totals, keys).collect())

    day = dt.date(2024, 1, 3)
    drop(spark, landing, "p1", [line("a.csv", n, T(2024, 1, 5, 9), day, seller=s) for n, s in enumerate("ABC", 1)])
    refresh()
    drop(spark, landing, "p2", [line("b.csv", 1, T(2024, 1, 6, 9), day, seller="B")])
    whole = live.keep_changes

    def broken(table):
        def sink(batch, epoch_id):
            whole(table)(batch.limit(0), epoch_id)
            raise OSError("made-up failure after a part of the batch was written")
        return sink

    with monkeypatch.context() as patched:
        patched.setattr(live, "keep_changes", broken)
        with pytest.raises(Exception):
            refresh()
    assert stored() == [(s, Decimal("1.00")) for s in "ABC"]
    refresh()
    assert stored() == [("A", Decimal("1.00")), ("B", Decimal("2.00")), ("C", Decimal("1.00"))]
    assert sorted(r["count"] for r in spark.read.parquet(totals).groupBy("epoch").count().collect()) == [1, 3]


def test_days_are_given_out_once_when_they_close(spark):
    """Invented deliveries; the first of January closes at the midnight that starts the ninth."""
    root = tempfile.mkdtemp(prefix="feed-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "closed")
    first, second, third = (dt.date(2024, 1, d) for d in (1, 2, 3))

    def closed():
        query = live.give_out_closed_days(spark, landing, table, os.path.join(root, "ck"), max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
        rows = spark.read.schema(live.CLOSED_DAYS).parquet(table).collect()
        return sorted((r.distributor_code or 0, r.sale_date.day, r.revenue and float(r.revenue), r.on_time_lines) for r in rows)

    monday = [line("a.csv", 1, T(2024, 1, 2), first, amount="10.00"), line("a.csv", 2, T(2024, 1, 2), second, amount="5.00"),
              line("a.csv", 3, T(2024, 1, 2), None), line("a.csv", 4, T(2024, 1, 2), first, code=None, amount="2.00")]
    drop(spark, landing, "p1", monday)
    drop(spark, landing, "p2", [line("b.csv", 1, T(2024, 1, 8, 23, 59, 59, 999999), first, amount="7.00")])
    assert closed() == []
    again = [(*r[:2], T(2024, 1, 9), *r[3:]) for r in monday]
    drop(spark, landing, "p3", again)
    assert closed() == [(0, 1, 2.0, 1), (1, 1, 17.0, 2)]
    drop(spark, landing, "p4", [line("c.csv", 1, T(2024, 1, 9, 10), first, amount="100.00"), line("c.csv", 2, T(2024, 1, 9, 10), third)])
    assert closed() == [(0, 1, 2.0, 1), (1, 1, 17.0, 2)]
    drop(spark, landing, "p5", [line("d.csv", 1, T(2024, 1, 10), dt.date(2024, 1, 10))])
    drop(spark, landing, "p6", [line("e.csv", 1, T(2024, 3, 1), first)])
    every_day = [(0, 1, 2.0, 1), (1, 1, 17.0, 2), (1, 2, 5.0, 1), (1, 3, 1.0, 1), (1, 10, 1.0, 1)]
    assert closed() == closed() == every_day


def test_closing_days_carries_only_the_columns_it_uses(spark, capsys):
    live.closed_days_stream(live.read_feed(spark, tempfile.mkdtemp(prefix="feed-"))).explain()
    passed_on = [step for step in capsys.readouterr().out.splitlines() if "Project" in step or "FlatMapGroupsInPandasWithState" in step]
    assert any("amount" in step and "FlatMapGroupsInPandasWithState" in step for step in passed_on)
    assert not any(unused in step for step in passed_on for unused in ("customer_id", "seller_name", "quantity"))


def test_a_replayed_batch_adds_nothing_to_the_reports(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="feed-"), "reports")
    dims = spark.createDataFrame([("1", "North")], schemas.DISTRIBUTORS)
    batch = spark.createDataFrame([line("a.csv", 1, T(2024, 2, 1), dt.date(2024, 1, 1))], schemas.FEED)
    for _ in range(2):  # the second call stands for a batch that failed after its version was complete
        live_reports._new_versions(table, dims)(batch, 0)
    assert {float(r.value) for r in live_reports.read_reports(spark, table).collect()} == {1.0}

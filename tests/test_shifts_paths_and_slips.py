"""Level shifts, adoption paths, near names and restatements against plain
versions and hand-worked rows."""

import datetime as dt
import itertools
import pathlib
import random
from collections import defaultdict
from statistics import median

from distrilytics.plans import adoption, distributors, level_shifts, name_slips, restatements
from tests.compare import normalise
from tests.fixtures import money, write_tables


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def every_cut(values):
    """The best of all cuts by (cost, runs, cuts)."""
    n = len(values)
    changes = [abs(b - a) for a, b in zip(values, values[1:]) if a != b]
    price = 10 * median(changes) if changes else 0
    found = []
    for k in range(max(1, n // 3)):
        for cuts in itertools.combinations(range(1, n), k):
            runs = list(zip((0, *cuts), (*cuts, n)))
            if k == 0 or min(b - a for a, b in runs) >= 3:
                cost = sum(abs(v - median(values[a:b])) for a, b in runs for v in values[a:b]) + price * len(runs)
                found.append((cost, len(runs), cuts, runs))
    return min(found)[3]


def test_cheapest_cut_equals_exhaustive_search():
    rng = random.Random(4)
    for _ in range(300):
        n = rng.randint(1, 12)
        level = [rng.choice([0, 0, 40, 200]) for _ in range(n // 4 + 1)]
        values = [level[i // 4] + rng.randint(0, rng.choice([0, 1, 3])) for i in range(n)]
        assert level_shifts.cut_into_runs(values) == every_cut(values), values


def test_revenue_levels(spark):
    """X sells 10 a month, then 500 from July; the unnamed one sells in November only; December is Y's."""
    sales = [(dt.date(2023, m, 5), 1, 1, "Ana", 1, 10 if m < 7 else 500) for m in range(1, 13) if m != 3]
    sales += [(dt.date(2023, 3, 1), 1, 1, "Ana", 1, 11), (dt.date(2023, 11, 1), 2, 1, "Ana", 1, 3), (dt.date(2023, 12, 1), 3, 1, "Ana", 1, None),
              (None, 1, 1, "Ana", 1, 9)]
    folder = write_tables(spark, sales, [("1", "X"), ("2", None), ("3", "Y")])
    assert rows(level_shifts.revenue_level_shifts(spark, folder)) == normalise([
        ("X", "2023-01", "2023-06", 6, 10), ("X", "2023-07", "2023-12", 6, 500), (None, "2023-11", "2023-12", 2, 1.5), ("Y", "2023-12", "2023-12", 1, 0)])


def test_paths_equal_enumeration(spark):
    rng = random.Random(7)
    taken = {(c, n): rng.randint(1, 5) for c in range(40) for n in rng.sample("abcdef", rng.randint(1, 5))}
    follows = defaultdict(set)
    for c in range(40):
        mine = [n for k, n in taken if k == c]
        for size in range(1, 6):
            for path in itertools.permutations(mine, size):
                if all(taken[c, a] < taken[c, b] for a, b in zip(path, path[1:])):
                    follows[path].add(c)
    expected = {p: len(c) for p, c in follows.items() if len(c) * 20 >= 40}
    df = spark.createDataFrame([(c, n, dt.date(2024, 1, d)) for (c, n), d in taken.items()], "customer_id int, name string, day date")
    found = adoption.frequent_paths(df, one_in=20).collect()
    assert {tuple(r.path): r.customers for r in found} == expected and len(found) == len(expected)
    assert max(map(len, expected)) >= 3 and all(r.share == r.customers / 40 for r in found)


def test_long_paths_take_little_room(spark):
    """300 customers who take up 12 names in orders of their own follow 240,000 paths together, which need not be stored."""
    rng = random.Random(2)
    taken = [(c, n, dt.date(2024, 1, d)) for c in range(300) for d, n in enumerate(rng.sample("abcdefghijkl", 12), 1)]
    stored = lambda: sum(f.stat().st_size for f in pathlib.Path(spark.conf.get("spark.checkpoint.dir")).rglob("*") if f.is_file())
    before = stored()
    found = adoption.frequent_paths(spark.createDataFrame(taken, "customer_id int, name string, day date"), one_in=20)
    assert found.where("size(path) = 2").count() == 132
    assert stored() - before < 1_000_000


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    """Short names over few letters, and slips in names around and beyond the length at which the keys change."""
    rng = random.Random(3)
    names = {"".join(rng.choice("aéb") for _ in range(rng.randint(1, 6))) for _ in range(60)}
    for size in (61, 62, 63, 64, 65, 66, 67, 90):
        base = "".join(rng.choice("abcdefçß😀") for _ in range(size))
        names.add(base)
        for _ in range(12):
            letters = list(base)
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(letters))
                letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            names.add("".join(letters))
    expected = [(a, b, edits(a, b)) for a, b in itertools.combinations(sorted(names), 2) if abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    assert rows(name_slips.near_names(df)) == normalise(expected)


def test_misspelt_sellers(spark):
    day = dt.date(2024, 1, 1)
    sold = [(1, "Ana Lima"), (1, " ANA LIMA "), (2, "Ana Lima"), (None, "Ana Lima"), (2, "Ana Lma"), (1, "ana lma"), (None, "Ana Lma"),
            (3, "Bruno"), (3, "  "), (3, None), (4, "Brunna")]
    folder = write_tables(spark, [(day, code, 1, name, 1, 1) for code, name in sold], [("1", "X")])
    assert rows(name_slips.misspelt_seller_names(spark, folder)) == normalise([("ana lima", "ana lma", 1, 4, 3, 2), ("brunna", "bruno", 2, 1, 1, 0)])


def test_revenue_bridge(spark):
    """Customer 1 buys more, 2 less, 3 is lost, the unknown one is won; nobody buys in 2023, and Y's 2024 ends the report."""
    sold = [(2021, 1, 1, 10), (2021, 1, 2, 10), (2021, 1, 3, 5), (2022, 1, 1, 12), (2022, 1, 2, 4), (2022, 1, 2, None), (2022, 1, None, 7), (2024, 2, 1, 1)]
    folder = write_tables(spark, [(dt.date(y, 6, 1), code, c, "Ana", 1, a) for y, code, c, a in sold], [("1", "X"), ("2", "Y")])
    assert rows(distributors.revenue_bridge_yearly(spark, folder)) == normalise([
        ("X", "2021", 0, 25, 0, 0, 0, 25), ("X", "2022", 25, 7, -5, 2, -6, 23), ("X", "2023", 23, 0, -23, 0, 0, 0), ("Y", "2024", 0, 1, 0, 0, 0, 1)])


def test_restated_reports(spark, scratch):
    """Customer 1 looks new in February until a January line arrives in March; Ana's late sale joins February's ranking."""
    def line(number, received, sold, customer, seller, amount):
        return ("f", number, dt.datetime(2024, *received), dt.date(2024, *sold), 1, customer, seller, money(1), money(amount))
    feed = [line(1, (2, 29, 23, 59), (2, 10), 1, "Bia", 5), line(1, (3, 9), (2, 10), 1, "Bia", 5), line(2, (3, 1), (1, 20), 1, "Bia", 3),
            line(3, (3, 1), (2, 10), 2, "Ana", 4)]
    schema = ("file_name string, line_no int, received_at timestamp, sale_date date, distributor_code int, customer_id int, seller_name string, "
              "quantity decimal(18,2), amount decimal(18,2)")
    folder = write_tables(spark, distributors=[("1", "X")], extra={"sale_feed": (feed, schema)})
    found = restatements.month_end_restatements_job(spark, folder, scratch + "/restated")
    assert rows(found) == normalise([
        ("new_customers", "X", "2024-02", "1", 1, "withdrawn"), ("new_customers", "X", "2024-01", "1", 1, "added"),
        ("new_customers", "X", "2024-02", "2", 1, "added"), ("selling_days", "X", "2024-01", None, 1, "added"),
        ("top_sellers_monthly", "X", "2024-01", "Bia", 3, "added"), ("top_sellers_monthly", "X", "2024-02", "Ana", 4, "added")])
    assert spark.read.parquet(scratch + "/restated/published.parquet").count() == 3

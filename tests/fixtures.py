"""Small tables built by the tests, written as Parquet folders so that the
queries read them exactly as they read real tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from distrilytics import schemas

D = dt.date


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# A hand-made dimension: padded and non-numeric codes, one name on two codes,
# a duplicated row and a distributor without sales.
EDGE_DISTRIBUTORS = [
    ("1", "North"),
    ("2", "South"),
    ("003", "South"),
    ("4", "Idle"),
    ("5", "Twice"),
    ("5", "Twice"),
    ("X9", "Junk"),
]

# Hand-made sales: an orphan code, a repeated row, a first-day tie, NULL keys,
# a NULL amount, a leap day, a fanned-out code and a NULL date.
EDGE_SALES = [
    (D(2023, 12, 31), 99, 100, "Ana", 1.00, 500.00),
    (D(2024, 1, 10), 1, 100, "Ana", 1.00, 10.00),
    (D(2024, 1, 10), 1, 100, "Ana", 1.00, 10.00),
    (D(2024, 1, 10), 2, 100, "Bia", 1.00, 5.00),
    (D(2024, 1, 11), 1, None, None, 1.00, -2.00),
    (D(2024, 1, 12), 1, 100, "Davi", 1.00, None),
    (D(2024, 2, 29), 1, 200, "Caio", 1.00, 7.50),
    (D(2024, 3, 31), 5, 500, "Eva", 1.00, 6.00),
    (D(2024, 4, 1), 2, 200, "Bia", 1.00, 3.00),
    (D(2024, 4, 2), 3, 300, "Bia", 1.00, 4.00),
    (None, 1, 400, "Ana", 1.00, 9.00),
]


def sales_rows(rows):
    return [(d, c, cu, s, money(q), money(a)) for d, c, cu, s, q, a in rows]


def write_tables(spark, sales=None, distributors=None, extra=None) -> str:
    """Write the given rows as sale_facts / distributors Parquet tables in a
    new folder and return it."""
    folder = tempfile.mkdtemp(prefix="distrilytics-fixture-")
    if sales is not None:
        spark.createDataFrame(sales_rows(sales), schemas.SALES).coalesce(1).write.parquet(
            os.path.join(folder, "sale_facts.parquet"))
    if distributors is not None:
        spark.createDataFrame(distributors, schemas.DISTRIBUTORS).coalesce(1).write.parquet(
            os.path.join(folder, "distributors.parquet"))
    for name, (rows, schema) in (extra or {}).items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

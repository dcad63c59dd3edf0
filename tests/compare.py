"""Comparing results as multisets of rows, with numbers compared by value."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

NULL = "<NULL>"


def _value(v):
    if v is None:
        return NULL
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, (int, float, decimal.Decimal)):
        return f"{float(v):.6f}"
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return str(v)


def normalise(rows) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, con, sql, check_columns=True):
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    if check_columns:
        assert df.columns == cols, (df.columns, cols)
    g, e = normalise(got), normalise(expected)
    if g != e:
        only_g = list((g - e).elements())[:5]
        only_e = list((e - g).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected;\n"
                             f" only in result: {only_g}\n only expected: {only_e}")

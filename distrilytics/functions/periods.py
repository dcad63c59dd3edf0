"""Calendar labels derived from a sale date; a NULL date gives NULL labels."""

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def month_label(date: Column | str) -> Column:
    """The month as ``yyyy-MM`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def year_label(date: Column | str) -> Column:
    """The year as four-digit text."""
    return F.date_format(_col(date), "yyyy")


def quarter_number(date: Column | str) -> Column:
    """The calendar quarter, 1 (January to March) to 4."""
    return F.quarter(_col(date))


def days_in_month(date: Column | str) -> Column:
    """The calendar length of the date's month, 28 to 31."""
    return F.dayofmonth(F.last_day(_col(date)))


def month_index(date: Column | str) -> Column:
    """12 x year + month, so that consecutive months differ by one."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d)


def month_index_of_label(label: Column | str) -> Column:
    """``month_index`` of a ``yyyy-MM`` label."""
    lab = _col(label)
    return F.substring(lab, 1, 4).cast("int") * 12 + F.substring(lab, 6, 2).cast("int")


def add_periods(df, date: str = "sale_date"):
    """``df`` with ``year_month``, ``sale_year``, ``sale_quarter`` and
    ``days_in_month`` derived from ``date``."""
    return df.withColumns({
        "year_month": month_label(date),
        "sale_year": year_label(date),
        "sale_quarter": quarter_number(date),
        "days_in_month": days_in_month(date),
    })


_TRUNC_UNIT = {"month": "month", "quarter": "quarter", "year": "year"}


def period_start(grain: str, date: Column | str) -> Column:
    """First day of the date's month, quarter or year: a cheap grouping key."""
    if grain not in _TRUNC_UNIT:
        raise ValueError(f"unknown grain {grain!r}; expected month, quarter or year")
    return F.trunc(_col(date), _TRUNC_UNIT[grain])


def labels_of_start(grain: str, start: Column | str) -> dict[str, Column]:
    """The report labels of a period given its first day."""
    s = _col(start)
    if grain == "month":
        return {"year_month": F.date_format(s, "yyyy-MM")}
    if grain == "quarter":
        return {"sale_year": F.date_format(s, "yyyy"), "sale_quarter": F.quarter(s)}
    return {"sale_year": F.date_format(s, "yyyy")}


def grouped_by_period(df, before: list, grain: str, after: list, aggs: list, date: str = "sale_date"):
    """``df`` grouped by ``before``, the period of ``date`` and ``after``,
    with the period's labels in place of its key.

    Grouping on the period's first day (a date) and formatting the label
    once per group is markedly cheaper than formatting a label on every row.
    """
    out = df.groupBy(*before, period_start(grain, date).alias("_period"), *after).agg(*aggs)
    labels = [c.alias(n) for n, c in labels_of_start(grain, "_period").items()]
    names = [F.col(c) if isinstance(c, str) else c for c in before]
    tail = [F.col(c) if isinstance(c, str) else c for c in after]
    agg_names = out.columns[len(before) + 1 + len(after):]
    return out.select(*names, *labels, *tail, *agg_names)

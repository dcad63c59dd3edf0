"""Parsing delivered ';'-separated files that arrive as one row per record.

A delivered file is stored as rows of (file_name, line_no, line): line 1 is the
header, every other row is one record whose text may hold quoted ';', doubled
quotes and line feeds. Records are split and typed with JVM regular
expressions and ``try_*`` casts, so a bad value never raises: it marks the
record, and the loaders accept or reject each file as a whole.

Dialect: fields are split on ';' outside double quotes; inside quotes '""' is a
quote; an unquoted empty field is NULL and a quoted empty field is the empty
string; blanks are kept; one trailing carriage return per record is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from distrilytics import schemas

# Possessive repeats never backtrack, so a field of any length needs no deep recursion.
_FIELD = r'"(?:[^"]++|"")*+"|[^;"]*+'
_EACH_FIELD = r"(?<=^|;)(" + _FIELD + r")(?=;|\z)"

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL_2 = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"

SALE_FIELDS = ["sale_date", "distributor_code", "customer_id", "seller_name", "quantity", "amount"]
DISTRIBUTOR_FIELDS = ["distributor_code", "distributor_name"]


def record_text(line: Column) -> Column:
    """The record without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def raw_fields(record: Column) -> Column:
    """The record's fields as written (quotes included), or NULL when the
    record cannot be split because a quote is misplaced.

    Misplaced quotes make the extraction skip text, so a record is well
    formed exactly when its fields joined by ';' give back the record."""
    fields = F.regexp_extract_all(record, F.lit(_EACH_FIELD), 1)
    return F.when(F.array_join(fields, ";") == record, fields)


def field_value(raw: Column) -> Column:
    """A raw field's value: NULL when empty and unquoted, else unquoted text."""
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')
    return F.when(raw == "", F.lit(None).cast("string")).when(raw.startswith('"'), inner).otherwise(raw)


def evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """``df[keep]`` plus ``columns``, computed once per row behind a generator.

    Catalyst pushes a filter on a derived column below the projection that
    derives it by substituting the expression, so a filter on a parse result
    would re-run every regular expression it depends on. A one-element
    ``inline`` is a generator: filters on its output stay above it.
    """
    row = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(*keep, F.inline(F.array(row)))


def split_records(lines: DataFrame, names: list[str]) -> DataFrame:
    """Data records (header skipped) with their fields as text columns.

    Adds ``field_count`` (NULL for a record that cannot be split) and one
    string column per expected field, NULL when absent.
    """
    data = lines.where(F.col("line_no") > 1)
    keep = ["file_name", "line_no", "line"]
    out = evaluate_once(data, keep, {"_raw": raw_fields(record_text(F.col("line")))})
    fields = {name: field_value(F.get(F.col("_raw"), i)) for i, name in enumerate(names)}
    return evaluate_once(out, keep, {"field_count": F.size("_raw"), **fields})


def _typed_sale_columns() -> dict[str, Column]:
    def date(c):
        return F.when(F.col(c).rlike(_DATE), F.try_to_date(F.col(c), "yyyy-MM-dd"))

    def integer(c):
        return F.when(F.col(c).rlike(_INTEGER), F.col(c).try_cast("int"))

    def money(c):
        return F.when(F.col(c).rlike(_DECIMAL_2), F.col(c).try_cast(schemas.MONEY))

    return {
        "sale_date": date("sale_date"),
        "distributor_code": integer("distributor_code"),
        "customer_id": integer("customer_id"),
        "seller_name": F.col("seller_name"),
        "quantity": money("quantity"),
        "amount": money("amount"),
    }


def check_sale_records(lines: DataFrame) -> DataFrame:
    """Every data record of the sale files, typed, with ``reason`` saying why
    it cannot be loaded: 'field_count', the first failing column in file
    order, or NULL for a good record."""
    split = split_records(lines, SALE_FIELDS)
    keep = ["file_name", "line_no", "line", "field_count"]
    typed = evaluate_once(split, keep, {**{"_text_" + n: F.col(n) for n in SALE_FIELDS},
                                        **_typed_sale_columns()})
    reason = F.when(F.col("field_count").isNull() | (F.col("field_count") != len(SALE_FIELDS)),
                    F.lit("field_count"))
    for name in SALE_FIELDS:
        if name == "seller_name":
            continue
        reason = reason.when(F.col("_text_" + name).isNotNull() & F.col(name).isNull(), F.lit(name))
    return typed.select("file_name", "line_no", "line", reason.alias("reason"), *SALE_FIELDS)


def check_distributor_records(lines: DataFrame) -> DataFrame:
    """Every data record of the distributor file, with ``reason``
    'field_count' when it does not hold exactly two fields."""
    split = split_records(lines, DISTRIBUTOR_FIELDS)
    reason = F.when(F.col("field_count").isNull() | (F.col("field_count") != len(DISTRIBUTOR_FIELDS)),
                    F.lit("field_count"))
    return split.select("file_name", "line_no", "line", reason.alias("reason"), *DISTRIBUTOR_FIELDS)


# A record: quoted fields (which may hold line feeds) and unquoted text up to
# the line feed that ends it.
_RECORD = r'((?:"(?:[^"]++|"")*+"|[^"\n]++)*+)\n'


def read_delivered_files(spark, path: str) -> DataFrame:
    """Delivered files at ``path`` (a folder, file or glob) as rows of
    (file_name, line_no, line), one per record, header included.

    Each file is read whole, so a file is one task, as with any CSV reader
    that honours quoted line feeds; delivery files of a few megabytes keep
    that cheap. The last record needs no final line feed. A file whose quotes
    don't pair up can't be cut into records: all behind its header becomes one
    record, which no check accepts, so the file is rejected with its text.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.concat(F.col("value"), F.when(F.col("value").endswith("\n"), F.lit("")).otherwise(F.lit("\n")))
        .alias("_text"))
    found = F.regexp_extract_all("_text", F.lit(_RECORD), 1)
    files = evaluate_once(files, ["file_name", "_text"], {"_records": found})
    header = F.substring_index("_text", "\n", 1)
    uncut = F.array(header, F.expr("substring(_text, length(substring_index(_text, '\n', 1)) + 2)"))
    whole = F.concat(F.array_join("_records", "\n"), F.lit("\n")) == F.col("_text")
    records = files.select("file_name", F.posexplode(F.when(whole, F.col("_records")).otherwise(uncut)))
    return records.select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
                          F.col("col").alias("line"))

"""Loading delivered ';'-separated files: dialect, typing and whole-file
rejection, checked against a plain Python parser."""

import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pytest

from distrilytics import schemas
from distrilytics.plans import loading
from distrilytics.sources import delimited, tables
from tests.compare import normalise

HEADER = "SALE_DATE;DISTRIBUTOR_CODE;CUSTOMER;SELLER;QTY;AMOUNT"


def parse_record(text):
    """Plain splitter: a character loop over one record. Returns the
    fields as (value, quoted) pairs, or None for a misplaced quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            fields.append(("".join(buf), True))
            i = j + 1
            if i < n and text[i] != ";":
                return None
        else:
            j = text.find(";", i)
            j = n if j < 0 else j
            raw = text[i:j]
            if '"' in raw:
                return None
            fields.append((raw if raw else None, False))
            i = j
        if i >= n:
            return fields
        i += 1


def typed_sale(fields):
    """(reason, values) for one record by the loader's rules."""
    if fields is None or len(fields) != 6:
        return "field_count", None
    vals = [v for v, _ in fields]
    out = []
    for name, v in zip(delimited.SALE_FIELDS, vals):
        if v is None or name == "seller_name":
            out.append(v)
            continue
        try:
            if name == "sale_date":
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                    raise ValueError
                out.append(dt.date.fromisoformat(v))
            elif name in ("distributor_code", "customer_id"):
                if not re.fullmatch(r"[+-]?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                    raise ValueError
                out.append(int(v))
            else:
                if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", v):
                    raise ValueError
                d = Decimal(v)
                if abs(d) >= Decimal(10) ** 16:
                    raise InvalidOperation
                out.append(d)
        except (ValueError, InvalidOperation):
            return name, None
    return None, out


def brute_force(lines):
    per_file = {}
    for f, n, line in lines:
        if n == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        reason, values = typed_sale(parse_record(text))
        per_file.setdefault(f, []).append((n, reason, values, line))
    good, bad = [], []
    for f, recs in per_file.items():
        if any(r for _, r, _, _ in recs):
            bad += [(f, n, r, line) for n, r, _, line in recs if r]
        else:
            good += [(f, n, *v) for n, _, v, _ in recs]
    return good, bad


def lines_table(spark, rows, name="sale_csv_lines"):
    import tempfile
    folder = tempfile.mkdtemp(prefix="distrilytics-lines-")
    spark.createDataFrame(rows, schemas.CSV_LINES).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# Made-up delivery files: one clean file with every dialect case, one with a
# bad customer number and one with a record of five fields.
DIALECT_FILE = [
    ("good.csv", 1, HEADER + "\r"),
    ("good.csv", 2, '2024-01-05;1;10;"Ana; Filial";1;2.5\r'),
    ("good.csv", 3, '2024-01-06;1;11;"Say ""hi""";2.00;3\r'),
    ("good.csv", 4, '2024-01-07;1;12;"Two\nlines";1;1\r'),
    ("good.csv", 5, "2024-01-08;1;13;  padded  ;1;1\r"),
    ("good.csv", 6, "2024-01-09;;;;;\r"),
    ("good.csv", 7, '2024-01-10;1;14;"";1;1\r'),
    ("bad.csv", 1, HEADER),
    ("bad.csv", 2, "2024-01-05;1;12A;Ana;1;2"),
    ("bad.csv", 3, "2024-01-05;1;13;Ana;1;2"),
    ("short.csv", 1, HEADER),
    ("short.csv", 2, "2024-01-05;1;13;Ana;1"),
    ("dates.csv", 1, HEADER),
    ("dates.csv", 2, "15/03/2022;1;13;Ana;1;2"),
    ("dates.csv", 3, "2023-02-30;1;13;Ana;1,5;2"),
    ("money.csv", 1, HEADER),
    ("money.csv", 2, "2023-02-03;1;13;Ana;1,50;2"),
]


def test_dialect_values_are_preserved(spark, scratch):
    folder = lines_table(spark, DIALECT_FILE)
    loaded = loading.load_sale_files(spark, folder, target=os.path.join(scratch, "load-dialect"))
    got = {r.line_no: r for r in loaded.collect()}
    assert set(got) == {2, 3, 4, 5, 6, 7} and {r.file_name for r in got.values()} == {"good.csv"}
    assert got[2].seller_name == "Ana; Filial"
    assert (got[2].quantity, got[2].amount) == (Decimal("1.00"), Decimal("2.50"))
    assert got[3].seller_name == 'Say "hi"'
    assert got[4].seller_name == "Two\nlines"
    assert got[5].seller_name == "  padded  "
    assert got[6].distributor_code is None and got[6].seller_name is None and got[6].amount is None
    assert got[7].seller_name == ""


def test_bad_records_and_reasons(spark):
    folder = lines_table(spark, DIALECT_FILE)
    bad = {(r.file_name, r.line_no): r.reason for r in loading.sale_csv_bad_records(spark, folder).collect()}
    assert bad == {("bad.csv", 2): "customer_id", ("short.csv", 2): "field_count",
                   ("dates.csv", 2): "sale_date", ("dates.csv", 3): "sale_date",
                   ("money.csv", 2): "quantity"}


def test_rejected_files_report_their_first_failing_line(spark, scratch):
    folder = lines_table(spark, DIALECT_FILE)
    checked = delimited.check_sale_records(tables.sale_csv_lines(spark, folder))
    _, rejected = loading.load_files(checked, loading.SALE_LOAD_COLUMNS, os.path.join(scratch, "load-report"))
    got = {r.file_name: (r.bad_records, r.line_no, r.reason) for r in rejected.collect()}
    assert got == {"bad.csv": (1, 2, "customer_id"), "short.csv": (1, 2, "field_count"),
                   "dates.csv": (2, 2, "sale_date"), "money.csv": (1, 2, "quantity")}


def test_rejected_file_loads_nothing_and_target_keeps_earlier_rows(spark, scratch):
    folder = lines_table(spark, DIALECT_FILE)
    target = os.path.join(scratch, "load-append")
    first = loading.load_sale_files(spark, folder, target=target).count()
    again = loading.load_sale_files(spark, folder, target=target).count()
    assert (first, again) == (6, 12)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_sale_files_match_brute_force(spark, scratch, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    lines = [tuple(r) for r in tables.sale_csv_lines(spark, base).collect()]
    good, bad = brute_force(lines)
    loaded = loading.load_sale_files(spark, base, target=os.path.join(scratch, "load-" + scale))
    assert normalise([tuple(r) for r in loaded.collect()]) == normalise(good)
    got_bad = loading.sale_csv_bad_records(spark, base)
    assert normalise([tuple(r) for r in got_bad.collect()]) == normalise(bad)


def test_distributor_file_matches_brute_force(spark, scratch, sf01):
    lines = [tuple(r) for r in tables.distributor_csv_lines(spark, sf01).collect()]
    expected = []
    for f, n, line in lines:
        if n > 1:
            fields = parse_record(line[:-1] if line.endswith("\r") else line)
            assert fields is not None and len(fields) == 2
            expected.append((f, n, fields[0][0], fields[1][0]))
    loaded = loading.load_distributor_file(spark, sf01, target=os.path.join(scratch, "dims"))
    assert normalise([tuple(r) for r in loaded.collect()]) == normalise(expected)


def test_distributor_file_with_wrong_field_count_is_rejected(spark, scratch):
    folder = lines_table(spark, [("d.csv", 1, "DISTRIBUTOR_CODE;DISTRIBUTOR_NAME"), ("d.csv", 2, "1;A"),
                                 ("d.csv", 3, "2;B;extra")], "distributor_csv_lines")
    assert loading.load_distributor_file(spark, folder, target=os.path.join(scratch, "dims-bad")).count() == 0


def write_files(lines, folder):
    """Write (file_name, line_no, line) rows back out as delivered files."""
    by_file = {}
    for f, n, line in sorted(lines, key=lambda r: (r[0], r[1])):
        by_file.setdefault(f, []).append(line)
    for f, records in by_file.items():
        with open(os.path.join(folder, f), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(records) + "\n")


def test_files_on_disk_read_back_as_records(spark, sf01, scratch):
    lines = [tuple(r) for r in tables.sale_csv_lines(spark, sf01).collect()]
    folder = os.path.join(scratch, "delivered")
    os.makedirs(folder)
    write_files(lines, folder)
    got = delimited.read_delivered_files(spark, folder)
    assert normalise([tuple(r) for r in got.collect()]) == normalise(lines)


def test_load_sale_folder_equals_loading_the_records(spark, sf01, scratch):
    lines = [tuple(r) for r in tables.sale_csv_lines(spark, sf01).collect()]
    folder = os.path.join(scratch, "delivered-load")
    os.makedirs(folder)
    write_files(lines, folder)
    loaded, rejected = loading.load_sale_folder(spark, folder, os.path.join(scratch, "from-files"))
    good, bad = brute_force(lines)
    assert normalise([tuple(r) for r in loaded.collect()]) == normalise(good)
    assert {r.file_name for r in rejected.collect()} == {b[0] for b in bad}


@pytest.mark.parametrize("record", [
    'ab"c;d;e;f;g;h',         # a quote inside an unquoted field
    '"open;b;c;d;e;f',        # a quote never closed
    '"a"x;b;c;d;e;f',         # text after a closing quote
    "a;b;c;d;e;",             # six fields, the last empty
    "",                       # an empty record
    "a;b;c;d;e;f\r\r",        # only one carriage return is removed
    '"";"";"";"";"";""',      # six quoted empty fields
])
def test_splitting_matches_the_plain_parser(spark, record):
    lines = spark.createDataFrame([("f.csv", 1, HEADER), ("f.csv", 2, record)], schemas.CSV_LINES)
    got = delimited.split_records(lines, delimited.SALE_FIELDS).collect()[0]
    text = record[:-1] if record.endswith("\r") else record
    fields = parse_record(text)
    if fields is None:
        assert got.field_count is None
    else:
        assert got.field_count == len(fields)
        if len(fields) == 6:
            assert [got[n] for n in delimited.SALE_FIELDS] == [v for v, _ in fields]


def test_a_field_of_a_million_characters_loads(spark, scratch):
    name = "n;" * 500_000
    lines = spark.createDataFrame([("f.csv", 1, HEADER), ("f.csv", 2, f'2024-01-01;1;2;"{name}";1;1')], schemas.CSV_LINES)
    loaded, rejected = loading.load_files(delimited.check_sale_records(lines), loading.SALE_LOAD_COLUMNS,
                                          os.path.join(scratch, "long-field"))
    assert rejected.count() == 0 and loaded.first().seller_name == name


def test_files_with_unpaired_quotes_are_rejected_and_others_load(spark, scratch):
    """Made-up files: one never closes a quote, one has a stray quote before a record."""
    folder = os.path.join(scratch, "unpaired")
    os.makedirs(folder)
    record = "2024-01-01;1;2;x;1;1\n"
    files = {"good.csv": record * 3, "open.csv": '2024-01-01;1;2;"x;1;1\n' + record * 100_000, "stray.csv": '"' + record * 2}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(HEADER + "\n" + text)
    loaded, rejected = loading.load_sale_folder(spark, folder, os.path.join(scratch, "unpaired-table"))
    assert {r.file_name for r in loaded.collect()} == {"good.csv"} and loaded.count() == 3
    assert {r.file_name for r in rejected.collect()} == {"open.csv", "stray.csv"}


def test_every_rejected_file_is_recorded(spark, scratch):
    rows = [(f"f{i}.csv", n, line) for i in range(25) for n, line in ((1, HEADER), (2, "too;few"))]
    target = os.path.join(scratch, "all-rejected")
    loading.load_files(delimited.check_sale_records(spark.createDataFrame(rows, schemas.CSV_LINES)), loading.SALE_LOAD_COLUMNS, target)
    assert spark.read.parquet(target + "_rejected").count() == 25

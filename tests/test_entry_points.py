"""The command-line runner and reading tables from a database."""

import os

from distrilytics import __main__ as cli
from distrilytics.plans import catalog, reports
from distrilytics.sources import jdbc, tables
from tests.compare import normalise

DERBY = "jdbc:derby:memory:tables_from_db;create=true"


def test_cli_lists_and_writes(spark, sf001, scratch, capsys):
    assert cli.main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(catalog.QUERIES)
    out = os.path.join(scratch, "cli-out")
    assert cli.main(["top_sellers_yearly", sf001, "--out", out]) == 0
    got = spark.read.parquet(out)
    assert normalise([tuple(r) for r in got.collect()]) == normalise(
        [tuple(r) for r in reports.top_sellers_yearly(spark, sf001).collect()])

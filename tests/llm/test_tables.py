"""Tables between steps leave nothing behind."""

from __future__ import annotations

import os
import subprocess
import sys

from distrilytics.llm import tables


def test_a_step_removes_its_tables(spark):
    kept = tables.new_folder(spark)
    with tables.tables_of_a_step():
        inner = tables.shared_table(spark.range(5))
        folder = inner.inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0]
        assert os.path.isdir(folder)
        inner.write.parquet(kept)
    assert not os.path.exists(folder) and spark.read.parquet(kept).count() == 5


def test_nothing_is_left_after_the_session_has_ended(tmp_path):
    program = f"""
from pyspark.sql import SparkSession
from distrilytics.llm.tables import shared_table
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", "{tmp_path}/shared").getOrCreate()
print("rows", shared_table(spark.range(3)).count())
spark.stop()
"""
    root = os.path.dirname(os.path.dirname(tables.__file__.rsplit("/", 1)[0]))
    done = subprocess.run([sys.executable, "-c", program], env={**os.environ, "PYTHONPATH": root}, capture_output=True, text=True, timeout=200)
    assert "rows 3" in done.stdout, done.stderr
    left = os.listdir(tmp_path / "shared")  # Spark makes an empty folder of its own there
    assert not [name for name in left if name.startswith("distrilytics-")]

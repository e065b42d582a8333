"""What stays in the work folder after an application has ended."""

import os
import subprocess
import sys

from basketflow.sources.warehouse import latest_result

APPLICATION = """
import sys
from pyspark.sql import SparkSession
from basketflow.sources.warehouse import materialize, publish
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", sys.argv[1]).getOrCreate()
for n in (3, 5):
    table = materialize(spark.range(n), spark, "numbers")
    publish(table, spark, "/data/shop", "count_up", "numbers")
spark.stop()
"""


def test_results_stay_and_scratch_tables_go(spark, tmp_path, monkeypatch):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", APPLICATION, str(tmp_path)], check=True, timeout=300,
                   env={**os.environ, "PYTHONPATH": root})
    assert not any(files for _, _, files in os.walk(tmp_path / "basketflow" / "scratch"))
    monkeypatch.setattr("basketflow.sources.warehouse.work_root", lambda _: f"{tmp_path}/basketflow")
    assert latest_result(spark, "/data/shop", "count_up", "numbers").count() == 5
    assert latest_result(spark, "/data/shop", "count_up", "letters") is None
    assert latest_result(spark, "/data/other", "count_up", "numbers") is None

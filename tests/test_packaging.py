"""The package imports without a Spark session, and the command line runs a job."""

from __future__ import annotations

import os
import subprocess
import sys

from panelspark.__main__ import available_jobs, main

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_modules_import_without_a_session():
    code = (
        "import panelspark.plans.panel, panelspark.plans.market, panelspark.plans.membership, "
        "panelspark.plans.fundamentals, panelspark.plans.repo, panelspark.plans.studies, panelspark.streaming.jobs, "
        "panelspark.operators.sketch, panelspark.sources.sql, panelspark.operators.columns"
    )
    subprocess.run([sys.executable, "-c", code], cwd=ROOT, check=True)


def test_command_line_lists_and_runs(spark, sf0001, tmp_path, capsys):
    assert "value_weighted_index" in available_jobs()
    assert main(["--list"]) == 0
    assert "member_market_cap" in capsys.readouterr().out
    target = str(tmp_path / "out")
    assert main(["equal_weighted_index", sf0001, "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0

"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import curbcast
from curbcast.cli import JOBS, main
from tests.support import hour, rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_input_file_period_and_table_are_configurable(awkward_data, warehouse):
    options = (
        "--trips trips_feb.parquet 2019-02-01 2019-02-02 --table first_day".split()
    )
    main(
        [
            "build_hourly_demand",
            "--data",
            awkward_data,
            "--out",
            warehouse.root,
            *options,
        ]
    )
    hours = rows(warehouse.read("first_day"), "pickup_hour")
    assert {ds.date() for (ds,) in hours} == {hour(744).date()}


def test_query_only_job_result_is_written_to_warehouse(awkward_data, warehouse):
    options = "--treated Brooklyn --control manhattan --cutoff 2019-01-02".split()
    main(
        [
            "intervention_trend",
            "--data",
            awkward_data,
            "--out",
            warehouse.root,
            *options,
        ]
    )
    cutoff_df = warehouse.read("intervention_trend").filter(
        "is_cutoff AND interaction = 1"
    )
    assert rows(cutoff_df, "ride_date", "borough") == [(hour(24), "Brooklyn")]


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["top_series", "--data", str(tmp_path)])
    assert "demand_series.parquet" in capsys.readouterr().err


def test_jobs_run_without_package_installed_on_executors(awkward_data, tmp_path):
    """Run jobs with the package importable only on the driver."""
    root = str(Path(curbcast.__file__).parents[1])
    jobs = "arima_order_report recursive_forecast zero_shot_forecast multi_model_forecast".split()
    script = (
        f"import sys; sys.path.insert(0, {root!r}); from curbcast.cli import main\n"
        f"for job in {jobs!r}: main([job, '--data', {awkward_data!r}])"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.ui.enabled=false "
        "--conf spark.sql.shuffle.partitions=2 pyspark-shell"
    )
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, timeout=300
    )
    assert result.returncode == 0, result.stderr.decode()

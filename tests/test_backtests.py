"""Tests for the top-zone backtests and the full study pipeline built on them."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from curbcast import Study
from curbcast.plans import drills
from curbcast.plans.backtests import stages, top_zones
from curbcast.plans.backtests.sql import (
    GAP_FILL_SENSITIVITY_SQL,
    TOP_ZONE_PANEL_SQL,
    UNFILLED_BASELINE_SQL,
)
from curbcast.plans.causal.effect import causal_report
from curbcast.plans.full_study import StudyRun, full_study_run
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import (
    BASELINE_RESULTS,
    FINAL_RESULTS,
    model_columns,
    read_results,
)
from curbcast.sources.schemas import InputError
from curbcast.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    hour,
    rows,
    fetch_sql_rows,
)

SMALL_ENSEMBLE_STUDY = Study(trees=3)


def test_baseline_backtest_writes_sorted_results_and_report(spark, data_dir, warehouse):
    results_df = top_zones.baseline_backtest(spark, data_dir, warehouse.root)
    assert_matches_sql(results_df.drop("auto_arima"), data_dir, UNFILLED_BASELINE_SQL)
    assert results_df.filter("auto_arima IS NULL").isEmpty()

    keys = []
    for file in sorted(Path(warehouse.path(BASELINE_RESULTS)).glob("part-*")):
        header, *lines = file.read_text().splitlines()
        assert header == "unique_id,ds,seasonal_naive,auto_arima,y"
        keys += [line.split(",")[:2] for line in lines]
    assert keys == sorted(keys)

    report = warehouse.read_report("baseline_backtest")
    assert report["auto_arima_wape"] <= 2 * report["seasonal_naive_wape"]
    n_too_short = report["n_series"] - len(keys) / 168
    assert (
        report["series_too_short"]
        == warehouse.read("series_too_short").count()
        == n_too_short
    )


def test_zero_shot_preserves_baseline_rows_and_stays_within_hourly_range(
    spark, data_dir
):
    results_df = top_zones.zero_shot_backtest(spark, data_dir)
    assert_matches_sql(results_df.drop("zero_shot"), data_dir, UNFILLED_BASELINE_SQL)
    ranges_sql = f"""
        SELECT unique_id, ds, min(y) FILTER (NOT is_test) OVER w, max(y) FILTER (NOT is_test) OVER w
        FROM ({TOP_ZONE_PANEL_SQL})
        WINDOW w AS (PARTITION BY unique_id, hour(ds)) QUALIFY is_test"""
    ranges = {
        (name, ds): bounds for name, ds, *bounds in fetch_sql_rows(data_dir, ranges_sql)
    }
    for name, ds, median in rows(results_df, "unique_id", "ds", "zero_shot"):
        bounds = ranges.get((name, ds))
        assert bounds[0] <= median <= bounds[1] if bounds else median is None


def test_four_model_benchmark_shares_holdout_without_leakage(
    spark, awkward_data, tmp_path
):
    def run_benchmark(data_dir, name):
        warehouse = Warehouse(spark, str(tmp_path / name))
        metrics_df = top_zones.four_model_benchmark(
            spark, data_dir, warehouse.root, SMALL_ENSEMBLE_STUDY
        )
        return {row[0]: row[1:] for row in rows(metrics_df)}, warehouse.read(
            "benchmark_results"
        )

    metrics, results_df = run_benchmark(awkward_data, "plain")
    filled_sql = f"SELECT n_scored, sum_actual, wape, 0 FROM ({GAP_FILL_SENSITIVITY_SQL}) WHERE filled"
    assert_same_rows(
        [metrics["seasonal_naive"]], fetch_sql_rows(awkward_data, filled_sql)
    )
    assert len(metrics) == 4 and len({scores[:2] for scores in metrics.values()}) == 1

    extra_trips = [(hour(h), 9, 5.0, 1.0) for h in range(576, 744)] * 5
    perturbed_dir = write_tables(
        tmp_path / "in",
        {"trips_jan": make_edge_case_tables()["trips_jan"] + extra_trips},
    )
    perturbed_metrics, perturbed_df = run_benchmark(perturbed_dir, "busier")
    assert perturbed_metrics["boosted"][1] == metrics["boosted"][1] + len(extra_trips)
    assert_same_rows(rows(perturbed_df.drop("y")), rows(results_df.drop("y")))


class TestFullStudy:
    @pytest.fixture(scope="class")
    @staticmethod
    def finished(spark, awkward_data, tmp_path_factory):
        out_dir = str(tmp_path_factory.mktemp("study"))
        return (
            out_dir,
            full_study_run(spark, awkward_data, out_dir, SMALL_ENSEMBLE_STUDY).first(),
        )

    @pytest.fixture
    def run(self, spark, awkward_data, finished, warehouse):
        shutil.copytree(finished[0], warehouse.root)
        return StudyRun(Inputs(spark, awkward_data, SMALL_ENSEMBLE_STUDY), warehouse)

    def test_summary_matches_stored_results(self, spark, awkward_data, finished):
        out_dir, summary = finished
        final_df = read_results(spark, f"{out_dir}/{FINAL_RESULTS}")
        assert model_columns(final_df) == [
            "seasonal_naive",
            "auto_arima",
            "boosted",
            "zero_shot",
        ]
        assert (summary.daily_rows, summary.result_rows) == (118, final_df.count())
        (wape,) = final_df.selectExpr("100 * sum(abs(y - zero_shot)) / sum(y)").first()
        effects = dict(
            rows(causal_report(spark, awkward_data), "term", "percent_effect")
        )
        assert summary.zero_shot_wape == pytest.approx(wape)
        assert summary.percent_effect == pytest.approx(effects["interaction"])

    def test_resumed_run_matches_uninterrupted_run(self, spark, awkward_data, finished):
        resumed_df = drills.study_recovery_drill(
            spark, awkward_data, study=SMALL_ENSEMBLE_STUDY
        )
        assert_same_rows(rows(resumed_df), [tuple(finished[1])])

    def test_reruns_only_incomplete_stages(self, run, monkeypatch):
        def interrupt_stage(*args):
            raise InterruptedError

        assert run.advance() == []
        Path(run.warehouse.path("causal_coefficients"), "_SUCCESS").unlink()
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(stages, "zero_shot_stage", interrupt_stage)
            run.advance()
        assert run.advance() == ["zero_shot"]

    def test_config_change_restarts_pipeline(self, run):
        reconfigured_run = StudyRun(
            replace(run.inputs, study=Study(top_k=2)), run.warehouse
        )
        assert reconfigured_run.advance(through="hourly_demand") == ["hourly_demand"]

    def test_fails_fast_and_lists_missing_inputs(self, spark, tmp_path, warehouse):
        data_dir = write_tables(tmp_path / "in", {"trips_jan": []})
        with pytest.raises(InputError, match="trips_feb.*taxi_zones"):
            full_study_run(spark, data_dir, warehouse.root)
        assert not Path(warehouse.root).exists()

    def test_empty_input_returns_zeros_and_null_effect(self, spark, empty_data):
        assert rows(full_study_run(spark, empty_data)) == [(0, 0, 0, 0, 0, 0, 0, None)]

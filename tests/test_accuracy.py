"""Tests for accuracy metrics, sample quantiles and published results."""

import re
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from curbcast import session
from curbcast.models.baselines import seasonal_naive
from curbcast.operators import accuracy, histories, panel, samples
from curbcast.plans.backtests.stages import build_filled_holdout
from curbcast.plans.results import publish, scoring
from curbcast.plans.results.sql import (
    MERGED_RESULTS_SQL,
    MODEL_ERRORS_SQL,
    SAMPLE_QUANTILES_SQL,
)
from curbcast.session import create_small_dataframe
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import FINAL_RESULTS
from curbcast.sources.schemas import SAMPLE_COLUMNS, to_ddl
from curbcast.study import DEFAULT_STUDY
from tests.support import (
    PANEL_SCHEMA,
    assert_matches_sql,
    assert_same_rows,
    capture_plan_nodes,
    hour,
    make_panel_df,
    rows,
    fetch_sql_rows,
)

QUANTILES = {"q10": 0.1, "zero_shot": 0.5, "q90": 0.9}


def test_gap_changes_test_set_and_missing_forecast_understates_wape(spark):
    panel_df = make_panel_df(
        spark, {"10": [1, 2, 3, 4, 5, 6, 7, 8], "9": [5, 7, 5, 7, 6, 8, None, 9]}
    )
    filled_df = histories.forecast(
        build_filled_holdout(panel_df, 3, 2), {"filled": seasonal_naive(2)}, 3
    )
    train_df = histories.build_observed_histories(
        panel.mark_holdout(panel_df, 3).filter("NOT is_test")
    )
    unfilled_df = histories.forecast(train_df, {"unfilled": seasonal_naive(2)}, 3)
    merged_df = accuracy.merge_forecast(
        accuracy.attach_actuals(unfilled_df, panel_df), filled_df, "filled"
    )

    assert accuracy.compute_overall_metrics(filled_df, ["filled"])[
        "filled_wape"
    ] == pytest.approx(1700 / 38)
    leaderboard_df = accuracy.leaderboard(
        merged_df, ["filled", "unfilled"], baseline="unfilled"
    )
    assert_same_rows(
        rows(leaderboard_df, "model", "wape", "paired_wape", "change_pct", "ranking"),
        [
            ("filled", 900 / 35, 900 / 29, -10.0, 1),
            ("unfilled", 1000 / 35, 1000 / 35, 0.0, 2),
        ],
    )


def test_wape_is_zero_when_demand_is_zero(spark):
    results_df = create_small_dataframe(
        spark, [(0.0, 3.0), (float("nan"), 1.0)], "y double, model_a double"
    )
    assert (
        accuracy.compute_overall_metrics(results_df, ["model_a"])["model_a_wape"] == 0
    )


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    errors_sql = f"""
        SELECT model, list(abs(miss)) FROM ({MODEL_ERRORS_SQL}) WHERE miss NOTNULL GROUP BY 1"""
    errors_by_model = {
        model: np.array(values)
        for model, values in fetch_sql_rows(data_dir, errors_sql)
    }
    result = rows(scoring.approx_error_quantiles(spark, data_dir))
    assert {row[:3] for row in result} == {
        (m, len(e), e.max()) for m, e in errors_by_model.items()
    }
    for model, _, _, *quantiles in result:
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in errors_by_model[model]
            assert np.mean(errors_by_model[model] < value) - 0.002 <= q
            assert np.mean(errors_by_model[model] <= value) + 0.002 >= q


def test_distributed_quantiles_handle_edge_case_sample_paths(spark, awkward_data):
    quantiles_df = samples.pooled_quantiles(
        Inputs(spark, awkward_data).sample_paths(), QUANTILES, 12
    )
    assert_matches_sql(quantiles_df, awkward_data, SAMPLE_QUANTILES_SQL)


@pytest.mark.parametrize("broadcast_bytes", [session.MAX_BROADCAST_BYTES, 0])
def test_quantiles_are_exact_for_series_with_many_samples(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(session, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, n = np.random.default_rng(3), 20_000
    long_tailed = rng.lognormal(size=n)
    ties = rng.poisson(2, n)
    near_constant = 5 + rng.random(n) / 1e6
    bimodal = np.repeat([-1000.0, 1000.0], n // 2) + rng.random(n)
    series = {
        "crowded": np.column_stack([long_tailed, ties, near_constant, bimodal]),
        "calm": np.eye(4),
    }
    records = [
        (series_id, hour(0), path)
        for series_id, paths in series.items()
        for path in paths.tolist()
    ]
    result_df = samples.pooled_quantiles(
        create_small_dataframe(spark, records, to_ddl(SAMPLE_COLUMNS)), QUANTILES
    )
    actual = {
        (series_id, ds.hour): values for series_id, ds, *values in rows(result_df)
    }
    assert len(actual) == 8
    for (series_id, step), (n_samples, *values) in actual.items():
        step_samples = series[series_id][:, step - 1]
        assert n_samples == len(step_samples)
        assert values == pytest.approx(
            np.quantile(step_samples, [0.1, 0.5, 0.9]), rel=1e-14, abs=1e-12
        )


class TestBandCoverage:
    """Each series has prediction interval [1, 9]; actuals cycle below, inside and above it."""

    @staticmethod
    def shuffles(spark, n_paths, n_actuals):
        """Score a series of the given size and a small one; return shuffle keys and partition counts."""
        sizes = {"small": (2, 3), "other": (n_paths, n_actuals)}
        paths, actuals = [], []
        for series_id, (path_count, actual_count) in sizes.items():
            paths += [
                (series_id, hour(0), path)
                for path in [[0.0], [10.0], *[[None]] * (path_count - 2)]
            ]
            actuals += [
                (series_id, hour(1), 5.0 * (n % 3)) for n in range(actual_count)
            ]
        input_dfs = create_small_dataframe(
            spark, actuals, PANEL_SCHEMA
        ), create_small_dataframe(spark, paths, to_ddl(SAMPLE_COLUMNS))

        def assert_coverage():
            assert_same_rows(
                rows(samples.band_coverage(*input_dfs)),
                [
                    (series_id, n, n // 3, n // 3, 1 / 3, 8.0)
                    for series_id, (_, n) in sizes.items()
                ],
            )

        plan_text = re.sub(
            r"#\d+", "", "\n".join(capture_plan_nodes(spark, assert_coverage))
        )
        exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan_text)
        return {(keys, int(n_partitions)) for keys, n_partitions in exchanges}

    def test_small_series_are_shuffled_by_id_only(self, spark):
        assert self.shuffles(spark, 2, 6) == {("unique_id", 4)}
        assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"

    @pytest.mark.parametrize(
        ("n_paths", "n_actuals"), [(1001, 6), (2, 100_002), (1001, 100_002)]
    )
    def test_large_series_is_split_across_partitions(self, spark, n_paths, n_actuals):
        assert ("unique_id, ds", 4) in self.shuffles(spark, n_paths, n_actuals)

    def test_partition_count_scales_with_results_size_despite_few_paths(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(session, "_BYTES_PER_HEAVY_TASK", 1000)
        isolated_spark = spark.newSession()
        isolated_spark.conf.set(session.SHUFFLE_PARTITIONS, 8)
        assert self.shuffles(isolated_spark, 2, 600) == {("unique_id", 8)}

    def test_handles_nulls_duplicates_and_empty_inputs(self, spark):
        def compute_coverage(actuals, paths):
            results_df = create_small_dataframe(spark, actuals, PANEL_SCHEMA)
            return samples.band_coverage(
                results_df, create_small_dataframe(spark, paths, to_ddl(SAMPLE_COLUMNS))
            )

        nan = float("nan")
        values = [[0.0, nan], [10.0, None], [], None]
        paths = [
            (series_id, hour(0), path)
            for series_id in ("a", None, "unseen")
            for path in values
        ]
        paths += [("a", None, [99.0])]
        observations = [
            (hour(1), 10.0),
            (hour(1), 10.0),
            (hour(1), 5.0),
            (hour(1), nan),
            (hour(1), None),
        ]
        observations += [(hour(2), 5.0), (None, 5.0)]
        actuals = [
            (series_id, *actual)
            for series_id in ("a", None, "unsampled")
            for actual in observations
        ]
        assert_same_rows(
            rows(compute_coverage(actuals, paths)), [("a", 3, 0, 2, 1 / 3, 8.0)]
        )
        assert (
            rows(compute_coverage([], paths))
            == rows(compute_coverage(actuals, []))
            == []
        )


def test_repeated_merge_into_published_file_overwrites_forecast_column(
    spark, awkward_data, warehouse
):
    publish.merge_model_forecasts(spark, awkward_data, warehouse.root)
    in_place_study = replace(DEFAULT_STUDY, results_file=warehouse.path(FINAL_RESULTS))
    merged_df = publish.merge_model_forecasts(
        spark, awkward_data, warehouse.root, in_place_study
    )
    assert_matches_sql(merged_df, awkward_data, MERGED_RESULTS_SQL)
    n_unmatched = merged_df.filter("zero_shot IS NULL").count()
    assert warehouse.read_report("merge")["rows_without_forecast"] == n_unmatched


def test_dashboard_serves_one_series_in_time_order(spark, awkward_data, warehouse):
    feed_rows = rows(publish.dashboard_feed(spark, awkward_data, warehouse.root))
    chart_rows = rows(publish.read_series_chart_data(warehouse, "007"))
    assert_same_rows(chart_rows, [row for row in feed_rows if row[0] == "007"])
    assert [row[1] for row in chart_rows] == sorted(row[1] for row in chart_rows)
    assert rows(warehouse.read("dashboard_series")) == sorted(
        {row[:1] for row in feed_rows}
    )


def test_dashboard_reports_no_data_when_results_are_missing(warehouse):
    assert (
        rows(publish.publish_dashboard(warehouse.path(FINAL_RESULTS), warehouse)) == []
    )
    assert warehouse.read_report("dashboard")["status"] == "no data"


def test_series_view_filters_stored_results_by_id(spark, awkward_data, warehouse):
    study = replace(DEFAULT_STUDY, results_file=warehouse.path(FINAL_RESULTS))
    view_series = partial(
        publish.dashboard_series_view, spark, warehouse.root, warehouse.root, study
    )
    assert (
        rows(view_series()) == []
        and warehouse.read_report("series_view")["status"] == "no data"
    )

    merged_df = publish.merge_model_forecasts(
        spark, awkward_data, warehouse.root
    ).dropna(subset="ds")
    all_rows = rows(merged_df, "unique_id", "ds", "y", "boosted", "zero_shot")
    series_rows = rows(view_series("7 "))
    assert_same_rows(series_rows, [row for row in all_rows if row[0] == "7 "])
    assert [row[1] for row in series_rows] == sorted(row[1] for row in series_rows)
    assert rows(view_series("unknown")) == []
    assert rows(warehouse.read("dashboard_series")) == sorted(
        {row[:1] for row in all_rows}
    )


def test_metrics_report_scored_row_count_for_sparse_forecasts(spark):
    results_df = create_small_dataframe(
        spark, [(10, 5, None), (90, None, None)], "y double, a double, b double"
    )
    assert accuracy.compute_overall_metrics(results_df, ["a", "b"]) == {
        **{"a_wape": 5, "a_paired_wape": 50, "a_n_scored": 1},
        **{"b_wape": 0, "b_paired_wape": None, "b_n_scored": 0},
    }

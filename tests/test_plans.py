"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql.functions import array, spark_partition_id

from curbcast.models.arima import auto_arima
from curbcast.models.baselines import seasonal_naive
from curbcast.models.zero_shot import ZeroShot
from curbcast.operators import demand, panel
from curbcast.operators.histories import forecast, split_holdout
from curbcast.plans.backtests.stages import run_unfilled_backtest
from curbcast.plans.causal import effect, robustness
from curbcast.plans.causal.sql import EFFECT_BY_ZONE_SQL
from curbcast.plans.demand.tables import zone_weekly_profile
from curbcast.plans.feed import evaluation, prepare
from curbcast.plans.feed.series import load_feed_histories
from curbcast.plans.results import publish, scoring
from curbcast.sources.inputs import Inputs
from curbcast.study import DEFAULT_STUDY
from tests.support import assert_matches_sql, get_executed_plan, make_panel_df, rows


def test_trip_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_data, capsys
):
    demand.aggregate_hourly_totals(
        Inputs(spark, sample_data).first_month_trips()
    ).explain("formatted")
    plan = capsys.readouterr().out
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    for predicate in (
        "LessThan(tpep_pickup",
        "GreaterThan(fare_amount",
        "GreaterThan(trip_dist",
    ):
        assert predicate in pushed_filters
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        zone_weekly_profile,
        prepare.panel_fill_gaps,
        prepare.training_matrix,
        evaluation.rolling_origin_backtest,
        publish.sample_quantile_forecast,
        scoring.wape_by_horizon,
        effect.did_by_zone,
        robustness.did_control_sensitivity,
        robustness.did_bootstrap_interval,
    ],
)
def test_each_file_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, awkward_data, job
):
    plan = get_executed_plan(job(spark, awkward_data))
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)
    scans = re.findall(
        r"FileScan parquet \[[^\]]*(?:tpep_pickup_datetime|unique_id)", plan
    )
    assert len(scans) == (2 if "tpep_pickup_datetime" in plan else 1)


def test_multi_model_backtest_uses_two_shuffles_and_no_joins(spark, awkward_data):
    training_df = split_holdout(
        load_feed_histories(spark, awkward_data, DEFAULT_STUDY), 168, 24
    )
    models = {
        "naive": seasonal_naive(),
        "arima": auto_arima(),
        "zero_shot": ZeroShot().median,
    }
    plan = get_executed_plan(forecast(training_df, models, 168))
    assert (
        plan.count("Exchange "),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (2, 1, 0)


def test_small_backtest_is_distributed_across_all_cores(spark):
    split_df = panel.mark_holdout(
        make_panel_df(spark, {str(n): range(25) for n in range(40)}), 1
    )
    results_df = run_unfilled_backtest(
        split_df, {"task": lambda horizon: array(spark_partition_id())}, 1
    )
    assert len(set(rows(results_df, "task"))) == spark.sparkContext.defaultParallelism


def test_largest_errors_apply_group_limit_before_shuffle(spark, awkward_data):
    plan = get_executed_plan(scoring.largest_forecast_errors(spark, awkward_data))
    assert re.search(r"WindowGroupLimit .*20, Partial", plan)


def test_lookup_join_returns_same_result_without_broadcast(spark, awkward_data):
    assert "BroadcastHashJoin" in get_executed_plan(
        effect.did_by_zone(spark, awkward_data)
    )
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = effect.did_by_zone(no_broadcast_session, awkward_data)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_matches_sql(result_df, awkward_data, EFFECT_BY_ZONE_SQL)

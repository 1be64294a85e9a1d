"""Check that jobs return the same results after a simulated mid-run executor loss."""

import pytest

from curbcast import Study
from curbcast.models.boosted import BoostedModel
from curbcast.operators import accuracy, demand
from curbcast.plans.backtests import top_zones
from curbcast.plans.demand.incremental import HourlyDemandTable
from curbcast.plans.demand.sql import HOURLY_DEMAND_SQL
from curbcast.sources.inputs import Inputs
from tests.support import assert_matches_sql, assert_same_rows, rows


@pytest.fixture
def lose_executors_before(spark, monkeypatch):
    """Yield a helper that patches a function to first drop all cached blocks and shuffle outputs."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    intercepted_calls = []

    def inject_executor_loss(target, name):
        original = getattr(target, name)

        def wrapper(*args, **kwargs):
            for rdd_id in java_context.getPersistentRDDs().keys():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            intercepted_calls.append(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    yield inject_executor_loss
    assert intercepted_calls


def test_model_benchmark_recovers_from_executor_loss(
    spark, awkward_data, lose_executors_before
):
    def run_benchmark():
        return rows(
            top_zones.four_model_benchmark(spark, awkward_data, study=Study(trees=2))
        )

    expected = run_benchmark()
    lose_executors_before(BoostedModel, "fit")
    lose_executors_before(BoostedModel, "save")
    lose_executors_before(accuracy, "leaderboard")
    assert_same_rows(run_benchmark(), expected)


def test_merge_recomputes_lost_cached_changes(
    spark, awkward_data, warehouse, lose_executors_before
):
    table = HourlyDemandTable(warehouse)
    lose_executors_before(demand, "add_totals")
    table.add_late_trips(Inputs(spark, awkward_data).trip_files[0])
    assert_matches_sql(table.read(), awkward_data, HOURLY_DEMAND_SQL)

"""Tests for the global GBT model. Most use a small ensemble to cover the same code faster."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql.functions import array

from curbcast import Study
from curbcast.models.baselines import seasonal_naive
from curbcast.models.boosted import MODEL_FOLDER, BoostedModel, TreeArrays
from curbcast.models.recursive import recursive
from curbcast.operators.accuracy import compute_overall_metrics
from curbcast.operators.features import (
    build_feature_matrix,
    feature_names,
    build_lag_features,
)
from curbcast.operators.histories import forecast, split_holdout
from curbcast.plans.backtests import all_zones, top_zones
from curbcast.plans.backtests.sql import TOP_ZONE_PANEL_SQL
from curbcast.plans.feed import evaluation
from curbcast.plans.sql import (
    PAID_TRIPS_WITH_DISTANCE,
    FEED_PANEL,
    SEASONAL_NAIVE_BACKTEST,
    filled,
)
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_histories_df,
    hour,
    rows,
    fetch_sql_rows,
)

SMALL_ENSEMBLE_STUDY = Study(trees=6)


def sum_squared_errors(records):
    return sum((y - prediction) ** 2 for *_, y, prediction in records)


@pytest.fixture(scope="module")
def weekly_pattern(spark):
    i = np.arange(744)
    seasonality = 3 * np.minimum(i % 24, 24 - i % 24) + 40 * (i // 24 % 7 >= 5)
    series = {
        str(k): 20 + 2 * k + seasonality + (7 * i * i + 3 * i + 11 * k) % 5
        for k in range(8)
    }
    return split_holdout(make_histories_df(spark, series), 168, 169)


@pytest.fixture(scope="module")
def saved_model(spark, weekly_pattern, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    BoostedModel.fit(build_feature_matrix(weekly_pattern), Study(trees=10)).save(
        spark, path
    )
    return path


@pytest.fixture
def rising_feed(tmp_path):
    """Write a single synthetic series whose value equals its hour index."""
    return write_tables(
        tmp_path, {"demand_series": [("a", hour(h), float(h)) for h in range(240)]}
    )


def test_tree_arrays_predictions_match_mllib(spark, weekly_pattern, saved_model):
    scored_df = BoostedModel.load(spark, saved_model).predict(
        build_feature_matrix(weekly_pattern)
    )
    scored_rows = np.array(rows(scored_df, *feature_names(), "prediction"))
    predictions = TreeArrays.load(spark, saved_model).predict(scored_rows[:, :-1])
    assert predictions == pytest.approx(scored_rows[:, -1], rel=1e-12)


@pytest.mark.parametrize("depth", [4, 7])
def test_batch_scoring_matches_mllib_row_scoring(
    spark, weekly_pattern, depth, monkeypatch
):
    model = BoostedModel.fit(
        build_feature_matrix(weekly_pattern), Study(trees=3, tree_depth=depth)
    )
    # Synthetic counts include non-finite values and half-integers equal to the split thresholds.
    values = np.random.default_rng(1).choice(
        [np.nan, np.inf, -np.inf, *np.arange(240) / 2], 2000
    )
    features_df = build_feature_matrix(make_histories_df(spark, {"a": values}))
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*feature_names()))
    )
    expected = dict(rows(model.trees.transform(vectors_df), "ds", "prediction"))
    monkeypatch.setattr(GBTRegressionModel, "transform", None)
    scored_df = model.predict(features_df, "score")
    assert scored_df.columns == [*features_df.columns, "score"]
    assert dict(rows(scored_df, "ds", "score")) == pytest.approx(expected, rel=1e-12)


def test_predict_rejects_null_lag_features(spark, weekly_pattern, saved_model):
    with pytest.raises(
        Exception, match="cannot predict from a null in lag_1, lag_24, lag_168"
    ):
        BoostedModel.load(spark, saved_model).predict(
            build_lag_features(weekly_pattern)
        ).collect()


def test_scoring_trains_on_history_without_per_row_timestamps(
    spark, rising_feed, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(BoostedModel, "fit", lambda df, _: captured_dfs.append(df))
    evaluation.boosted_model_scoring(spark, rising_feed, study=Study(horizon=6))
    train_df = captured_dfs[0].select("y", *feature_names())
    expected = [
        (h, h - 1, h - 24, h - 168, h % 24, hour(h).weekday()) for h in range(168, 234)
    ]
    assert sorted(rows(train_df)) == expected
    post_explode_plan, _ = get_executed_plan(train_df).split("Generate")
    assert "last_ds" not in post_explode_plan


def test_scoring_fails_if_reloaded_model_differs(
    spark, rising_feed, saved_model, monkeypatch
):
    other_model = BoostedModel.load(spark, saved_model)
    monkeypatch.setattr(BoostedModel, "load", lambda *_: other_model)
    with pytest.raises(Exception, match="predicts differently"):
        evaluation.boosted_model_scoring(
            spark, rising_feed, study=Study(horizon=6, trees=2)
        )


def test_trees_beat_seasonal_naive_on_weekly_seasonality(
    spark, weekly_pattern, saved_model
):
    models = {
        "naive": seasonal_naive(),
        "trees": recursive(TreeArrays.load(spark, saved_model)),
    }
    metrics = compute_overall_metrics(
        forecast(weekly_pattern, models, 168), list(models)
    )
    assert metrics["trees_wape"] < metrics["naive_wape"] / 2


def test_fit_deduplicates_rows_into_weights_and_preserves_lags(spark, monkeypatch):
    train_rows = []

    def capture_fit(estimator, train_df):
        train_rows.extend(rows(train_df, vector_to_array("features"), "y", "weight"))

    monkeypatch.setattr(GBTRegressor, "fit", capture_fit)
    series = {str(k): k + np.arange(180) / 256 for k in range(2000)}
    features_df = build_feature_matrix(
        make_histories_df(spark, series | {"copy": series["0"]})
    )
    BoostedModel.fit(features_df)
    weights = {(*features, y): weight for features, y, weight in train_rows}
    assert len(train_rows) == 2000 * 12 and weights == Counter(
        rows(features_df, *feature_names(), "y")
    )


def test_training_input_plan_has_no_shuffle_or_sort(weekly_pattern, monkeypatch):
    plans = []
    monkeypatch.setattr(
        GBTRegressor, "fit", lambda _, df: plans.append(get_executed_plan(df))
    )
    BoostedModel.fit(build_feature_matrix(weekly_pattern))
    (plan,) = plans
    assert "Exchange" not in plan and "Sort" not in plan


def test_full_size_model_beats_seasonal_naive_on_top_zones(
    spark, sample_data, warehouse
):
    results_df = top_zones.boosted_backtest(spark, sample_data, warehouse.root)
    result = rows(results_df, "unique_id", "ds", "y", "boosted")
    filled_ctes = filled(f"SELECT unique_id, ds, y FROM ({TOP_ZONE_PANEL_SQL})")
    baseline = fetch_sql_rows(
        sample_data, f"WITH {filled_ctes} SELECT * FROM {SEASONAL_NAIVE_BACKTEST}"
    )
    assert_same_rows([row[:3] for row in result], [row[:3] for row in baseline])
    assert sum_squared_errors(result) < sum_squared_errors(baseline)
    assert len(TreeArrays.load(spark, warehouse.path(MODEL_FOLDER)).roots) == 100
    report = warehouse.read_report("boosted_backtest")
    assert (report["train_rows"], report["test_rows"]) == (20 * 576, 20 * 168)


def test_recursive_backtest_beats_seasonal_naive(spark, sample_data):
    result = rows(
        evaluation.boosted_all_series_backtest(
            spark, sample_data, study=SMALL_ENSEMBLE_STUDY
        )
    )
    baseline = fetch_sql_rows(
        sample_data,
        f"WITH {filled(FEED_PANEL)} SELECT * FROM {SEASONAL_NAIVE_BACKTEST}",
    )
    assert_same_rows([row[:3] for row in result], [row[:3] for row in baseline])
    assert sum_squared_errors(result) < sum_squared_errors(baseline)


def test_one_step_predictions_beat_seasonal_naive_and_ignore_series_id(
    spark, sample_data
):
    result = sorted(
        rows(
            evaluation.boosted_model_scoring(
                spark, sample_data, study=SMALL_ENSEMBLE_STUDY
            )
        )
    )
    lags_sql = f"""
        WITH {filled(FEED_PANEL)}
        SELECT unique_id, ds, lag(y) OVER w, lag(y, 168) OVER w, y, lag(y, 24) OVER w
        FROM grid WINDOW w AS (PARTITION BY unique_id ORDER BY ds) QUALIFY age < 168"""
    baseline = sorted(fetch_sql_rows(sample_data, lags_sql))
    assert sum_squared_errors(result) < sum_squared_errors(baseline)
    predictions = {}
    for (_, ds, lag_1, lag_168, _, lag_24), scored in zip(
        baseline, result, strict=True
    ):
        assert (
            predictions.setdefault((ds, lag_1, lag_24, lag_168), scored[-1])
            == scored[-1]
        )


def test_next_month_forecast_beats_seasonal_naive(spark, sample_data):
    result = rows(
        all_zones.boosted_next_month_backtest(
            spark, sample_data, study=SMALL_ENSEMBLE_STUDY
        )
    )
    hourly_sql = f"SELECT pulocationid::VARCHAR, pickup_hour, count(*) FROM {PAID_TRIPS_WITH_DISTANCE} GROUP BY ALL"
    counts = {(zone, ds): n for zone, ds, n in fetch_sql_rows(sample_data, hourly_sql)}
    baseline = [
        (
            zone,
            hour(h),
            counts.get((zone, hour(h)), 0),
            counts.get((zone, hour(720 + h % 24)), 0),
        )
        for zone in {zone for zone, ds in counts if zone and ds < hour(744)}
        for h in range(744, 912)
    ]
    assert_same_rows([row[:3] for row in result], [row[:3] for row in baseline])
    assert sum_squared_errors(result) < sum_squared_errors(baseline)


@pytest.mark.parametrize(
    "job",
    [
        top_zones.boosted_backtest,
        top_zones.four_model_benchmark,
        all_zones.boosted_next_month_backtest,
        evaluation.boosted_all_series_backtest,
        evaluation.boosted_model_scoring,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert rows(job(spark, empty_data)) == []


def test_fits_on_single_training_row(spark):
    features_df = build_feature_matrix(make_histories_df(spark, {"a": [1] * 168 + [7]}))
    model = BoostedModel.fit(features_df, Study(trees=2))
    assert rows(model.predict(features_df), "prediction") == [(7,)]


def test_unbalanced_trees_score_large_batch_with_bounded_memory():
    """Each tree predicts 1 if feature 0 is at most 0.5, otherwise 2 or 3 based on feature 1."""
    roots = 5 * np.arange(100)
    trees = TreeArrays(
        lags=(1,),
        roots=roots,
        feature=np.tile([0, 0, 1, 0, 0], 100),
        threshold=np.tile([0.5, np.nan, 0.25, np.nan, np.nan], 100),
        children=(roots[:, None] + [1, 2, 1, 1, 3, 4, 3, 3, 4, 4]).ravel(),
        value=np.tile([0.0, 1.0, 0.0, 2.0, 3.0], 100),
    )
    features = np.random.default_rng(1).integers(0, 5, (10_001, 3)) / 4
    tracemalloc.start()
    try:
        predictions = trees.predict(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.select(
        [features[:, 0] <= 0.5, features[:, 1] <= 0.25], [100, 200], 300
    )
    assert np.array_equal(predictions, expected)
    assert peak_bytes < 2 * 2**20


@pytest.mark.parametrize("depth", [0, 1, 4, 6, 7])
def test_shallow_trees_are_scored_without_traversal(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    nodes = np.arange(2 ** (depth + 1) - 1)[:, None]
    roots = len(nodes) * np.arange(5)
    child_pairs = np.where(nodes < len(nodes) // 2, 2 * nodes + [1, 2], nodes)
    feature, threshold, value = rng.integers(0, [3, 6, 1000], (5 * len(nodes), 3)).T
    children = (roots[:, None, None] + child_pairs).ravel()
    trees = TreeArrays((1,), roots, feature, threshold / 2, children, value / 8)

    def traverse_tree(row, node):
        for _ in range(depth):
            node = children[2 * node + (row[feature[node]] > threshold[node] / 2)]
        return value[node] / 8

    if depth <= 6:
        monkeypatch.delattr(TreeArrays, "_descend")
    features = rng.choice([np.nan, -np.inf, np.inf, *np.arange(-1, 12) / 4], (300, 3))
    expected = [sum(traverse_tree(row, root) for root in roots) for row in features]
    assert trees.predict(features).tolist() == expected

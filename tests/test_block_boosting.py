"""Tests for block-based gradient boosting on synthetic series, with MLlib as the reference."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from curbcast import Period, Study
from curbcast.models import block_boosting, boosted
from curbcast.models.boosted import BoostedModel
from curbcast.operators.features import build_feature_matrix
from curbcast.plans.feed import evaluation, tuning
from tests.awkward import write_tables
from tests.support import make_histories_df, hour, rows


@pytest.fixture
def only_blocks(monkeypatch):
    """Return a callable that forces block training and disables MLlib's object-caching trainer."""

    def force_block_training():
        monkeypatch.setattr(boosted, "_MIN_ROWS_FOR_BLOCKS", 1)
        monkeypatch.setattr(block_boosting, "_MIN_ROWS_PER_TASK", 30_000)
        monkeypatch.setattr(GBTRegressor, "fit", None)

    return force_block_training


@pytest.fixture
def repeating_feed(tmp_path):
    records = [("a", hour(h), y) for h, y in enumerate([1.0, 2.0, 6.0] * 80)]
    return write_tables(tmp_path, {"demand_series": records})


@pytest.mark.parametrize(
    "n_series", [3, 150], ids=["all_thresholds", "sampled_thresholds"]
)
def test_block_training_matches_mllib(spark, only_blocks, n_series):
    rng = np.random.default_rng(1)
    seasonality = 2 + np.sin(np.arange(744) * np.pi / 12)
    series = {str(k): rng.poisson((10 + k) * seasonality) - 12 for k in range(n_series)}
    series |= {"copy": series["0"], "silent": np.zeros(744)}
    features_df = build_feature_matrix(make_histories_df(spark, series))
    study = Study(trees=7)
    expected = BoostedModel.fit(features_df, study)
    only_blocks()
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    actual = BoostedModel.fit(features_df, study)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    scored_df = actual.predict(expected.predict(features_df, "expected"))
    assert np.allclose(
        *np.transpose(rows(scored_df, "prediction", "expected")), rtol=0, atol=1e-9
    )
    assert np.allclose(
        *(model.trees.featureImportances.toArray() for model in (actual, expected))
    )


def test_hyperparameter_search_fits_large_matrices_in_blocks(
    spark, only_blocks, repeating_feed
):
    only_blocks()
    study = Study(feed_period=Period(hour(0), hour(240)), horizon=6, trees=2)
    results_df = tuning.forecast_settings_search(
        spark, repeating_feed, None, study, [2], [[3], [1]]
    )
    assert sorted(rows(results_df.filter("model = 'boosted'"))) == [
        ("boosted", "1", 18, 0, False, None),
        ("boosted", "3", 18, 0, True, 0),
    ]


def test_block_trained_model_is_saved_reloaded_and_scored(
    spark, only_blocks, repeating_feed, warehouse
):
    only_blocks()
    study = Study(horizon=6, trees=2)
    scored_df = evaluation.boosted_model_scoring(
        spark, repeating_feed, warehouse.root, study
    )
    assert (
        rows(scored_df.orderBy("ds"), "y", "prediction") == [(1, 1), (2, 2), (6, 6)] * 2
    )
    loaded_model = BoostedModel.load(spark, warehouse.path(boosted.MODEL_FOLDER))
    assert (loaded_model.lags, loaded_model.trees.treeWeights) == (
        study.lags,
        [1, 0.05],
    )

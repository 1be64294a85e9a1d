"""Tests for the season and lag settings and their hyperparameter search."""

from dataclasses import replace

import pytest

from curbcast import Period, Study
from curbcast.cli import main
from curbcast.models.boosted import MODEL_FOLDER, TreeArrays
from curbcast.plans.backtests import top_zones
from curbcast.plans.feed import tuning
from curbcast.sources.warehouse import Warehouse
from tests.awkward import write_tables
from tests.support import hour, rows


@pytest.mark.parametrize("settings", [{"season": 1}, {"lags": (0,)}, {"lags": (2, 2)}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Study(**settings)


def test_search_selects_on_validation_set_and_backtests_use_selected_settings(
    spark, tmp_path
):
    """Use a series with a three-hour period that switches to a two-hour period in the test set."""
    values = [1.0, 2.0, 6.0] * 78 + [2.0, 6.0] * 3
    tables = {
        "demand_series": [("a", hour(h), y) for h, y in enumerate(values)],
        "trips_jan": [
            (hour(h), 4, 5.0, 1.0) for h in range(30) for _ in range(1 + h % 3)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    study = Study(feed_period=Period(hour(0), hour(240)), horizon=6, trees=2)
    search_results_df = tuning.forecast_settings_search(
        spark, data_dir, warehouse.root, study, [2, 3, 6], [[2, 3], [1]]
    )
    assert sorted(rows(search_results_df)) == [
        ("boosted", "1", 18, 0, False, None),
        ("boosted", "2,3", 18, 0, True, pytest.approx(100 * 14 / 24)),
        ("seasonal_naive", "2", 18, pytest.approx(100 * 14 / 18), False, None),
        ("seasonal_naive", "3", 18, 0, True, pytest.approx(100 * 14 / 24)),
        ("seasonal_naive", "6", 18, 0, False, None),
    ]
    assert warehouse.read("test_forecasts").columns[-3:] == [
        "seasonal_naive_3",
        "boosted_2_3",
        "y",
    ]

    tuned_study = tuning.with_chosen_settings(spark, warehouse.root, study)
    assert tuned_study == replace(study, season=3, lags=(2, 3))
    baselines_df = top_zones.baseline_backtest(spark, data_dir, study=tuned_study)
    assert (
        rows(baselines_df, "seasonal_naive")
        == rows(baselines_df, "y")
        == [(1,), (2,), (3,)] * 2
    )
    cli_args = ["--out", warehouse.root, "--settings-from", warehouse.root]
    main(
        [
            "boosted_backtest",
            "--data",
            data_dir,
            "--horizon",
            "6",
            "--trees",
            "2",
            *cli_args,
        ]
    )
    assert TreeArrays.load(spark, warehouse.path(MODEL_FOLDER)).lags == (2, 3)


def test_search_returns_no_rows_for_empty_input(spark, empty_data):
    assert rows(tuning.forecast_settings_search(spark, empty_data)) == []

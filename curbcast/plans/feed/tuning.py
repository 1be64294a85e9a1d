"""Hyperparameter search over season length and lags, evaluated by backtesting."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from curbcast.models import boosted
from curbcast.models.baselines import SEASONS, seasonal_naive
from curbcast.operators import accuracy
from curbcast.operators.histories import (
    Forecaster,
    build_dense_histories,
    forecast,
    split_holdout,
)
from curbcast.plans.feed.series import load_feed_reports
from curbcast.session import materialize, create_small_dataframe
from curbcast.sources.results import BASELINE
from curbcast.sources.schemas import InputError
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

LAG_LISTS = ((1, 24), (1, 24, 168), (1, 2, 24, 48, 168))

_REPORT_NAME = "chosen_settings"
_CONCURRENT_FITS = 4
_RESULT_SCHEMA = (
    "model string, setting string, validation_actual double, validation_wape double, "
    "chosen boolean, test_wape double"
)


class _Candidate(NamedTuple):
    """A model and its hyperparameters: a season length or a list of lags, in hours."""

    model: str
    hours: tuple[int, ...]

    @property
    def name(self) -> str:
        return "_".join([self.model, *map(str, self.hours)])


def forecast_settings_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    seasons: Sequence[int] = SEASONS,
    lag_lists: Sequence[Sequence[int]] = LAG_LISTS,
) -> DataFrame:
    """Tune the baseline's season length and the boosted model's lags, then test the best settings.

    The last ``horizon`` hours of the feed period are the test set, and the preceding ``horizon``
    hours are the validation set. For each model, the candidate with the lowest validation WAPE is
    selected, with ties broken by input order. Only the selected candidates are refitted and
    tested, so the test set cannot leak into model selection. Other jobs load the selected settings
    with :func:`with_chosen_settings`.
    """
    if not seasons or not lag_lists:
        raise ValueError(
            "at least one season length and one list of lags must be tried"
        )
    candidates = [_Candidate(BASELINE, (season,)) for season in seasons]
    candidates += [_Candidate("boosted", tuple(lags)) for lags in lag_lists]
    candidates = list(dict.fromkeys(candidates))
    lookback = max(max(candidate.hours) for candidate in candidates)
    if study.feed_period.hours <= 2 * study.horizon + lookback:
        raise InputError(
            f"the feed period must be longer than two horizons and {lookback} hours"
        )

    warehouse = Warehouse(spark, out_dir)
    histories = build_dense_histories(
        load_feed_reports(spark, data_dir, study), study.feed_period
    )
    test_split = materialize(split_holdout(histories, study.horizon, lookback))
    if test_split.isEmpty():
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    validation_split = split_holdout(test_split, study.horizon, lookback)

    validation_scores = _backtest(
        validation_split, candidates, "validation", warehouse, study
    )
    ranked = sorted(candidates, key=lambda candidate: validation_scores[candidate].wape)
    best_baseline, best_boosted = (
        next(c for c in ranked if c.model == model) for model in (BASELINE, "boosted")
    )
    warehouse.report(
        _REPORT_NAME, season=best_baseline.hours[0], lags=best_boosted.hours
    )
    test_scores = _backtest(
        test_split, [best_baseline, best_boosted], "test", warehouse, study
    )

    def build_row(candidate: _Candidate) -> tuple:
        setting = ",".join(map(str, candidate.hours))
        scores = validation_scores[candidate]
        outcome = (
            (True, test_scores[candidate].wape)
            if candidate in test_scores
            else (False, None)
        )
        return candidate.model, setting, scores.sum_actual, scores.wape, *outcome

    results = create_small_dataframe(
        spark, [build_row(candidate) for candidate in candidates], _RESULT_SCHEMA
    )
    return warehouse.replace("settings_search", results)


def with_chosen_settings(
    spark: SparkSession, search_dir: str, study: Study = DEFAULT_STUDY
) -> Study:
    """Return a copy of ``study`` with the tuned season length and lags saved in ``search_dir``."""
    settings = Warehouse(spark, search_dir).read_report(_REPORT_NAME)
    if settings is None:
        raise InputError(f"no search has stored its settings in {search_dir}")
    return replace(study, season=settings["season"], lags=tuple(settings["lags"]))


def _backtest(
    training: DataFrame,
    candidates: list[_Candidate],
    split_name: str,
    warehouse: Warehouse,
    study: Study,
) -> dict[_Candidate, Row]:
    """Fit each candidate, write its holdout forecasts with the actuals, and return its scores."""

    def fit(candidate: _Candidate) -> Forecaster:
        if candidate.model == BASELINE:
            return seasonal_naive(*candidate.hours)
        settings = replace(study, lags=candidate.hours)
        return boosted.train_forecaster(
            training, warehouse, settings, f"{split_name}_{candidate.name}"
        )

    # Fit concurrently: each fit runs small sequential jobs, leaving the cluster idle between them.
    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        forecasters = pool.map(
            inheritable_thread_target(warehouse.spark)(fit), candidates
        )
        models = {
            candidate.name: model for candidate, model in zip(candidates, forecasters)
        }
    results = warehouse.replace(
        f"{split_name}_forecasts", forecast(training, models, study.horizon)
    )
    scores = {row.model: row for row in accuracy.score(results, list(models)).collect()}
    return {candidate: scores[candidate.name] for candidate in candidates}

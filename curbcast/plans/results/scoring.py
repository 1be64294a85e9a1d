"""Accuracy reports for every model column of a results file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, percentile_approx

from curbcast.operators import accuracy, samples
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import BASELINE, model_columns
from curbcast.study import DEFAULT_STUDY, Study

_ERROR_QUANTILES = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def model_leaderboard(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Rank the models by pooled WAPE and compare each with the seasonal baseline.

    ``wape`` divides by all actuals, which favours a model with missing forecasts;
    ``paired_wape`` divides only by the actuals for which the model has a forecast.
    """
    results = Inputs(spark, data_dir, study).results()
    scores = accuracy.leaderboard(results, model_columns(results), BASELINE)
    return scores.drop("n_rows", "net_error", "scored_actual")


def wape_by_series(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Score each model per series to expose poor or missing forecasts hidden by pooled metrics."""
    results = Inputs(spark, data_dir, study).results()
    scores = accuracy.score(results, model_columns(results), by=["unique_id"])
    return scores.drop("net_error", "scored_actual")


def wape_by_horizon(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each model's WAPE and bias at each step of the forecast horizon."""
    results = Inputs(spark, data_dir, study).results()
    return accuracy.score_by_step(results, model_columns(results))


def largest_forecast_errors(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each model's top-k errors across all series and hours, to guide chart review."""
    results = Inputs(spark, data_dir, study).results()
    return accuracy.largest_errors(results, model_columns(results), study.top_k)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate each model's absolute error quantiles to expose tail errors that WAPE hides."""
    results = Inputs(spark, data_dir, study).results()
    quantiles = percentile_approx(
        "abs_error", list(_ERROR_QUANTILES.values()), _SKETCH_ACCURACY
    )
    return (
        accuracy.absolute_errors(results, model_columns(results))
        .groupBy("model")
        .agg(
            count("*").alias("n_scored"),
            F.max("abs_error").alias("max_error"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_ERROR_QUANTILES)
            ),
        )
    )


def sample_band_coverage(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the share of actuals inside the sample paths' 80% prediction interval, per series.

    A ``coverage`` well below 0.8 means that the model is overconfident.
    """
    inputs = Inputs(spark, data_dir, study)
    return samples.band_coverage(inputs.results(), inputs.sample_paths())


def sample_quantile_loss(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute quantile loss per decile to evaluate the full distribution of the sample paths."""
    inputs = Inputs(spark, data_dir, study)
    return samples.quantile_loss(inputs.results(), inputs.sample_paths())


def dashboard_headline(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the dashboard's headline metrics: each model's WAPE and change from the baseline.

    Includes the zero-shot median. Only hours forecast by every model are scored, so no model
    benefits from omitting difficult hours.
    """
    inputs = Inputs(spark, data_dir, study)
    merged = samples.with_median(inputs.results(), inputs.sample_paths()).dropna()
    scores = accuracy.leaderboard(merged, model_columns(merged), BASELINE)
    return scores.select("model", "n_scored", "wape", "change_pct", "ranking")

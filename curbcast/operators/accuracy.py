"""Join forecasts to actuals and compute accuracy metrics.

The main metric is WAPE: 100 times the total absolute error divided by the sum of the actuals.
Unlike MAPE, it handles hours with zero demand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    get,
    inline_outer,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from curbcast.functions.numeric import (
    finite_or_null,
    percent_change,
    percent_or_zero,
    sum_or_zero,
)
from curbcast.functions.times import hours_between
from curbcast.operators.panel import KEY


def attach_actuals(forecasts_df: DataFrame, panel_df: DataFrame) -> DataFrame:
    """Left join the panel's ``y`` to every forecast; null where the panel has no matching hour."""
    return forecasts_df.join(panel_df.select(*KEY, "y"), KEY, "left")


def merge_forecast(
    results: DataFrame, forecasts_df: DataFrame, model: str
) -> DataFrame:
    """Add or replace one model's column, keeping exactly the rows of ``results``."""
    return results.drop(model).join(forecasts_df.select(*KEY, model), KEY, "left")


def error_aggregates(forecast: str) -> list[Column]:
    """Return additive aggregates that compare a forecast column with ``y``.

    ``sum_actual`` includes actuals that have no forecast; ``scored_actual`` does not.
    """
    actual = finite_or_null(col("y"))
    error = finite_or_null(col(forecast)) - actual
    return [
        count("*").alias("n_rows"),
        count(error).alias("n_scored"),
        sum_or_zero(F.abs(error)).alias("abs_error"),
        sum_or_zero(error).alias("net_error"),
        sum_or_zero(actual).alias("sum_actual"),
        sum_or_zero(when(error.isNotNull(), actual)).alias("scored_actual"),
    ]


def wape(actuals: str = "sum_actual") -> Column:
    """Compute WAPE from :func:`error_aggregates`; 0 when the actuals sum to 0."""
    return percent_or_zero(col("abs_error"), col(actuals))


def score(
    results: DataFrame, models: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`error_aggregates` and ``wape`` for each ``model`` and group in one pass."""
    model_aggs = (
        struct(lit(name).alias("model"), *error_aggregates(name)) for name in models
    )
    return (
        results.groupBy(*by)
        .agg(array(*model_aggs).alias("models"))
        .select(*by, inline_outer("models"))
        .withColumn("wape", wape())
    )


def compute_overall_metrics(
    results: DataFrame, models: Sequence[str]
) -> dict[str, float]:
    """Return ``<model>_wape``, ``_paired_wape`` and ``_n_scored`` over all rows for a job report.

    An actual without a forecast counts as zero error in WAPE. Paired WAPE excludes such rows,
    and is ``None`` if no rows remain.
    """
    paired_wape = when(col("n_scored") > 0, wape("scored_actual"))
    scores = score(results, models).withColumn("paired_wape", paired_wape).collect()
    metrics = ("wape", "paired_wape", "n_scored")
    return {
        f"{row.model}_{metric}": row[metric] for row in scores for metric in metrics
    }


def leaderboard(results: DataFrame, models: Sequence[str], baseline: str) -> DataFrame:
    """Return pooled scores with each model's rank and percent change from ``baseline``.

    Missing forecasts understate ``wape``, so ``paired_wape`` counts only the scored rows' actuals.
    The unpartitioned windows process only one row per model.
    """
    baseline_wape = F.max(when(col("model") == baseline, col("wape")))
    return score(results, models).withColumns(
        {
            "paired_wape": wape("scored_actual"),
            "change_pct": percent_change(
                col("wape"), baseline_wape.over(Window.partitionBy())
            ),
            "ranking": row_number().over(Window.orderBy("wape", "model")),
        }
    )


def score_by_step(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute paired WAPE and bias by hours ahead, counted from each series' first forecast time.

    Rows are pre-aggregated by series and time, so duplicates cannot inflate a window partition.
    """
    model_aggs = (
        struct(lit(name).alias("model"), *error_aggregates(name)) for name in models
    )
    aggregated_df = results.groupBy(*KEY).agg(array(*model_aggs).alias("models"))
    first_time = F.min("ds").over(Window.partitionBy("unique_id"))
    return (
        aggregated_df.withColumn("step", hours_between(first_time, col("ds")) + 1)
        .select("step", inline_outer("models"))
        .filter(col("step").isNotNull() & (col("n_scored") > 0))
        .groupBy("model", "step")
        .agg(
            F.sum("n_scored").alias("n_scored"),
            F.sum("scored_actual").alias("sum_actual"),
            percent_or_zero(F.sum("abs_error"), F.sum("scored_actual")).alias("wape"),
            (F.sum("net_error") / F.sum("n_scored")).alias("bias"),
        )
    )


def absolute_error(forecast: str) -> Column:
    return F.abs(finite_or_null(col("y")) - finite_or_null(col(forecast)))


def absolute_errors(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return ``model`` and ``abs_error`` for every row and model with a forecast and an actual."""
    errors_df = results.select(*(absolute_error(name).alias(name) for name in models))
    return errors_df.unpivot([], list(models), "model", "abs_error").dropna()


def largest_errors(results: DataFrame, models: Sequence[str], k: int) -> DataFrame:
    """Rank each model's top ``k`` series-hours by error, breaking ties by ascending id, then time.

    Spark applies the rank limit within each task, so each emits at most ``k`` rows per model.
    """
    has_timestamp = col("ds").isNotNull()
    rank_window = Window.partitionBy("model").orderBy(desc("abs_error"), *KEY)
    return (
        results.groupBy(*KEY)
        .agg(
            *(
                F.max(when(has_timestamp, absolute_error(name))).alias(name)
                for name in models
            )
        )
        .unpivot(KEY, list(models), "model", "abs_error")
        .filter(col("abs_error").isNotNull())
        .select(
            "model", row_number().over(rank_window).alias("ranking"), *KEY, "abs_error"
        )
        .filter(col("ranking") <= k)
    )


def rolling_seasonal_backtest(
    dense_df: DataFrame, origins: Sequence[int], seasons: Sequence[int], horizon: int
) -> DataFrame:
    """Return pooled scores for a rolling-origin seasonal naive backtest on gap-free histories.

    Rows exploded by origin, season and step stream straight into a partial aggregate, so each
    task shuffles one row per ``origin`` and ``season_length``.
    """
    origin = col("origin")
    season = col("season_length")
    offset = col("ahead")
    forecasts_df = (
        dense_df.withColumn("origin", explode(lit(list(origins)).cast("array<int>")))
        .withColumn("season_length", explode(lit(list(seasons))))
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
        .select(
            origin,
            season,
            get("history", origin + offset).alias("y"),
            get("history", origin - season + offset % season).alias("forecast"),
        )
    )
    return score(forecasts_df, ["forecast"], by=["origin", "season_length"])

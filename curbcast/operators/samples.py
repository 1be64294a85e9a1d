"""Exact quantiles across the sample paths of a probabilistic forecast.

A *pool* contains all finite sample values for one series and hour. Quantiles are linearly
interpolated between a pool's sorted values, so the median of 1, 2, 3, 10 is 2.5.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from curbcast.functions.numeric import is_finite, percent_or_zero
from curbcast.functions.times import add_hours
from curbcast.functions.vectors import sorted_quantile
from curbcast.operators.accuracy import merge_forecast
from curbcast.operators.panel import KEY
from curbcast.session import (
    broadcast_if_small,
    joins_in_place,
    materialize,
    repartition_for_compute,
)
from curbcast.sources.schemas import SAMPLE_COLUMNS

MEDIAN = {"zero_shot": 0.5}
BAND = {"q10": 0.1, "q90": 0.9}
DECILES = {f"q{decile}0": decile / 10 for decile in range(1, 10)}

BAND_TOLERANCE = 1e-6

# Per-series row limits for a single task. Larger series are treated as skewed.
MAX_PATHS_PER_TASK = 1000
MAX_RESULTS_PER_TASK = 100_000


def pooled_quantiles(
    paths: DataFrame,
    quantiles: Mapping[str, float],
    max_paths_per_task: int = MAX_PATHS_PER_TASK,
    is_gathered: bool = False,
) -> DataFrame:
    """Compute ``n_samples`` and one column per named quantile for every non-empty pool.

    A series with up to ``max_paths_per_task`` paths is sorted in one task. Larger series use an
    exact distributed algorithm and are never collected into one task. Set ``is_gathered`` if the
    caller has already excluded those skewed series and partitioned the rest by series.
    """
    if is_gathered:
        return _compute_partition_local_quantiles(paths, quantiles)
    skewed_series = _find_skewed_series(paths, max_paths_per_task)
    max_path_count = skewed_series.agg(F.max("count")).first()[0]
    if max_path_count is None:
        return _compute_partition_local_quantiles(
            repartition_for_compute(paths, "unique_id"), quantiles
        )
    [regular_paths], [skewed_paths] = _split_by_series(skewed_series, paths)
    local_quantiles = _compute_partition_local_quantiles(
        repartition_for_compute(regular_paths, "unique_id"), quantiles
    )
    return local_quantiles.unionByName(
        _compute_distributed_quantiles(skewed_paths, quantiles, max_path_count)
    )


def with_median(results: DataFrame, paths: DataFrame) -> DataFrame:
    """Add each pool's median to ``results`` as the ``zero_shot`` forecast."""
    return merge_forecast(
        results, _prepare_quantiles_for_join(paths, MEDIAN), "zero_shot"
    )


def quantile_loss(results: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute each decile's weighted pinball loss and the fraction of actuals at or below it.

    The loss is scaled to equal WAPE at the median. For well-calibrated paths, the fraction
    is close to ``level``.
    """
    levels = (
        struct(lit(q).alias("level"), col(name).alias("value"))
        for name, q in DECILES.items()
    )
    y, level = col("y"), col("level")
    residual = y - col("value")
    pinball_loss = greatest(level * residual, (level - 1) * residual)
    return (
        _join_actuals_with_quantiles(results, paths, DECILES)
        .select(y, inline(array(*levels)))
        .groupBy(level)
        .agg(
            count("*").alias("n_scored"),
            percent_or_zero(2 * F.sum(pinball_loss), F.sum(y)).alias("weighted_loss"),
            (count_if(residual <= BAND_TOLERANCE) / count("*")).alias(
                "share_at_or_below"
            ),
        )
    )


def band_coverage(results: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute the fraction of actual ``y`` values within the 80% prediction interval per series.

    Each series is scored in the task that aggregates its paths to avoid shuffling the intervals.
    Series with too many paths or results for a single task are partitioned by hour.
    """
    skewed_series = _find_skewed_series(paths, MAX_PATHS_PER_TASK).unionByName(
        _find_skewed_series(results, MAX_RESULTS_PER_TASK)
    )
    if skewed_series.isEmpty():
        return _compute_copartitioned_coverage(results, paths)
    regular_dfs, skewed_dfs = _split_by_series(skewed_series, results, paths)
    return _compute_copartitioned_coverage(*regular_dfs).unionByName(
        _compute_coverage_by_hour(*skewed_dfs)
    )


def _compute_copartitioned_coverage(results: DataFrame, paths: DataFrame) -> DataFrame:
    """Compute coverage eagerly, since Spark reads the join config only at execution time."""
    joined_df = _join_actuals_with_quantiles(results, paths, BAND, gather=True)
    with joins_in_place(results.sparkSession):
        return materialize(_aggregate_coverage(joined_df))


def _compute_coverage_by_hour(results: DataFrame, paths: DataFrame) -> DataFrame:
    return _aggregate_coverage(_join_actuals_with_quantiles(results, paths, BAND))


def _aggregate_coverage(joined_df: DataFrame) -> DataFrame:
    y = col("y")
    lower = col("q10")
    upper = col("q90")
    is_below = lower - y > BAND_TOLERANCE
    is_above = y - upper > BAND_TOLERANCE
    return joined_df.groupBy("unique_id").agg(
        count("*").alias("n_scored"),
        count_if(is_below).alias("n_below"),
        count_if(is_above).alias("n_above"),
        (count_if(~is_below & ~is_above) / count("*")).alias("coverage"),
        avg(upper - lower).alias("mean_width"),
    )


def _find_skewed_series(df: DataFrame, max_rows: int) -> DataFrame:
    return df.groupBy("unique_id").count().filter(col("count") > max_rows)


def _split_by_series(series: DataFrame, *dfs: DataFrame) -> list[list[DataFrame]]:
    """Return two lists: ``dfs`` excluding the given ``series``, and ``dfs`` restricted to them."""
    # Wrap the join key so no downstream step relies on its partitioning and Spark can split skewed partitions.
    join_key = array("unique_id")
    series_keys = broadcast_if_small(series.select(join_key.alias("id")))
    return [
        [df.join(series_keys, join_key == col("id"), how) for df in dfs]
        for how in ("anti", "semi")
    ]


def _join_actuals_with_quantiles(
    results: DataFrame,
    paths: DataFrame,
    quantiles: Mapping[str, float],
    gather: bool = False,
) -> DataFrame:
    """Join finite actuals to their quantiles. Set ``gather`` only if each series fits in one task."""
    actuals = results.filter(is_finite(col("y"))).select(*KEY, "y")
    if not gather:
        return actuals.join(_prepare_quantiles_for_join(paths, quantiles), KEY)
    # Repartition the union so that the task count scales with the size of either table.
    combined_df = paths.select(*SAMPLE_COLUMNS).unionByName(
        actuals, allowMissingColumns=True
    )
    partitioned_paths = repartition_for_compute(combined_df, "unique_id").filter(
        col("sample_path").isNotNull()
    )
    # This join order lets a task finish aggregating before it allocates memory to sort the actuals.
    return _prepare_quantiles_for_join(
        partitioned_paths, quantiles, is_gathered=True
    ).join(actuals, KEY)


def _prepare_quantiles_for_join(
    paths: DataFrame, quantiles: Mapping[str, float], is_gathered: bool = False
) -> DataFrame:
    """Compute quantiles with a sort-merge join hint to prevent a broadcast.

    Their size grows with the number of series, and Spark underestimates it.
    """
    return pooled_quantiles(paths, quantiles, is_gathered=is_gathered).hint("merge")


def _explode_sample_paths(paths: DataFrame) -> DataFrame:
    ds = add_hours(col("context_end"), col("position") + 1).alias("ds")
    samples = paths.select("*", posexplode("sample_path").alias("position", "value"))
    return samples.filter(is_finite(col("value"))).select("unique_id", ds, "value")


def _compute_partition_local_quantiles(
    paths: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles without a shuffle for paths that are already partitioned by series."""
    return (
        _explode_sample_paths(paths)
        .groupBy(*KEY)
        .agg(sort_array(collect_list("value")).alias("pool"))
        .select(
            *KEY,
            size("pool").cast("long").alias("n_samples"),
            *(
                sorted_quantile(col("pool"), q).alias(name)
                for name, q in quantiles.items()
            ),
        )
    )


def _compute_distributed_quantiles(
    paths: DataFrame, quantiles: Mapping[str, float], max_pool_size: int
) -> DataFrame:
    """Compute exact quantiles in two distributed passes for pools too large for one task.

    The first pass uses a sketch with bounded rank error to narrowly bracket each quantile.
    The second clamps values outside the brackets to a bracket edge. This preserves the order
    statistics inside the brackets and reduces a pool of ``n`` values to ``O(sqrt(n))``
    distinct values, which are counted map-side.
    """
    samples = _explode_sample_paths(repartition_for_compute(paths))
    accuracy = 4 * math.isqrt(max_pool_size)
    margin = 3 / accuracy
    levels = [
        level
        for q in sorted(quantiles.values())
        for level in (max(q - margin, 0.0), min(q + margin, 1.0))
    ]
    brackets = samples.groupBy(*KEY).agg(
        count("*").alias("size"),
        percentile_approx("value", levels, accuracy).alias("edges"),
    )
    value, edges = col("value"), col("edges")
    # Skip clamping for small pools, where a bracket may not span both values needed to interpolate.
    clamped = when(col("size") <= 2 * accuracy, value)
    for lower_index in range(0, len(levels), 2):
        clamped = clamped.when(
            value <= edges[lower_index + 1], greatest(value, edges[lower_index])
        )
    exact_quantiles = percentile(
        value, list(quantiles.values()), frequency=col("count")
    )
    return (
        samples.join(broadcast_if_small(brackets), KEY)
        # Group by a struct rather than the join key so that Spark can split skewed join partitions.
        .groupBy(
            struct(*KEY).alias("pool"),
            clamped.otherwise(array_max(edges)).alias("value"),
        )
        .count()
        .groupBy(*(col("pool")[name].alias(name) for name in KEY))
        .agg(
            F.sum("count").alias("n_samples"),
            *(
                exact_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )

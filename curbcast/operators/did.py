"""Difference-in-differences estimates of a price change's effect on demand versus a control group.

The regression of an outcome on ``treated``, ``post`` and their interaction is saturated, so the
count, mean and variance of its four cells are sufficient statistics. A single ``groupBy`` can
therefore fit any number of these regressions, such as one per zone, hour or cutoff.
"""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    sort_array,
    sqrt,
    stddev,
    struct,
    to_date,
    unix_date,
    var_pop,
    when,
    xxhash64,
)

from curbcast.functions.numeric import percent_effect
from curbcast.functions.times import wall_clock
from curbcast.study import Intervention

TERMS = ("treated", "post", "interaction")

# Maps each cell name to its (treated, post) indicator values.
_CELLS = {
    "control_before": (0, 0),
    "control_after": (0, 1),
    "treated_before": (1, 0),
    "treated_after": (1, 1),
}


def with_indicators(
    df: DataFrame, intervention: Intervention, time_col: str
) -> DataFrame:
    """Add the 0/1 ``TERMS`` columns. Requires ``borough``; the post-period includes the cutoff."""
    treated = (col("borough") == intervention.treated).cast("int")
    post = (col(time_col) >= wall_clock(intervention.cutoff)).cast("int")
    return df.withColumns(dict(zip(TERMS, (treated, post, treated * post))))


def build_design_matrix(daily_df: DataFrame, intervention: Intervention) -> DataFrame:
    """Add the indicators and ``log_trips`` to daily trip counts.

    The log transform expresses effects as relative changes, independent of borough size.
    """
    indicators_df = with_indicators(daily_df, intervention, "ride_date")
    return indicators_df.withColumn("log_trips", log("total_trips"))


def estimate_effect(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the interaction's ``estimate``, ``std_error``, ``percent_effect`` and ``n_obs`` per group.

    Groups are omitted unless they have all four cells and more than four observations.
    """
    return _estimate_from_moments(df.groupBy(*by).agg(*map(_cell_moments, _CELLS)), by)


def estimate_effect_with_shared_group(
    df: DataFrame, by: str, shared: DataFrame, side: str
) -> DataFrame:
    """Compute :func:`estimate_effect` for each group in ``df`` against the same ``shared`` rows.

    ``side`` specifies whether ``shared`` holds the ``"treated"`` or ``"control"`` observations.
    They are aggregated to one row of cell moments rather than replicated for each group.
    """
    shared_cells = [name for name in _CELLS if name.startswith(side)]
    group_cells = [name for name in _CELLS if name not in shared_cells]
    shared_moments = shared.agg(struct(*map(_cell_moments, shared_cells))).scalar()
    moments_df = (
        df.groupBy(by)
        .agg(*map(_cell_moments, group_cells))
        .withColumn("shared", shared_moments)
    )
    return _estimate_from_moments(moments_df.select(by, *group_cells, "shared.*"), [by])


def estimate_placebo_effects(df: DataFrame, cutoffs: Sequence[datetime]) -> DataFrame:
    """Run :func:`estimate_effect` for each placebo ``cutoff``, using only pre-intervention days."""
    placebo_cutoffs = array(*map(wall_clock, cutoffs)).cast("array<timestamp_ntz>")
    pre_period_df = df.filter(col("post") == 0).withColumn(
        "cutoff", explode(placebo_cutoffs)
    )
    post = (col("ride_date") >= col("cutoff")).cast("int")
    return estimate_effect(pre_period_df.withColumn("post", post), ["cutoff"])


def estimate_running_effect(daily_borough_df: DataFrame) -> DataFrame:
    """Estimate the effect through each ``as_of`` date. The global window has two rows per day."""
    expanding_window = Window.orderBy("ride_date")
    moments_df = daily_borough_df.select(
        col("ride_date").alias("as_of"),
        *(_cell_moments(name, expanding_window) for name in _CELLS),
    )
    return _estimate_from_moments(moments_df, ["as_of"]).distinct()


def did_aggregate(outcome: Column) -> Column:
    """Return an aggregate expression for the point estimate on ``outcome``; null if a cell is empty."""
    return _difference_in_differences(
        {name: avg(_cell_outcome(name, outcome)) for name in _CELLS}
    )


def estimate_event_study(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate weekly treated-minus-control differences relative to the week before ``cutoff``."""
    days_since_cutoff = datediff("ride_date", wall_clock(cutoff))
    treated = _group_log_trips(1)
    control = _group_log_trips(0)
    weekly_df = (
        df.groupBy(floor(days_since_cutoff / 7).cast("int").alias("relative_week"))
        .agg(
            count(treated).alias("treated_days"),
            count(control).alias("control_days"),
            (avg(treated) - avg(control)).alias("log_gap"),
        )
        .filter(col("log_gap").isNotNull())
    )
    # The global window is safe because there is only one row per week.
    baseline = F.max(when(col("relative_week") == -1, col("log_gap"))).over(
        Window.partitionBy()
    )
    return weekly_df.withColumn("estimate", col("log_gap") - baseline).withColumn(
        "percent_effect", percent_effect(col("estimate"))
    )


def compute_daily_differences(daily_borough_df: DataFrame) -> DataFrame:
    """Compute treated minus control ``log_trips`` for each day with data for both boroughs."""
    return (
        daily_borough_df.groupBy("ride_date", "post")
        .agg((F.max(_group_log_trips(1)) - F.max(_group_log_trips(0))).alias("gap"))
        .filter(col("gap").isNotNull())
    )


def estimate_newey_west_effect(daily_borough_df: DataFrame, max_lag: int) -> DataFrame:
    """Estimate the effect with a Newey-West standard error for each ``lag_days``.

    Uses :func:`compute_daily_differences`, so the windows process one row per day. Lag 0 treats
    days as independent; higher lags, up to ``max_lag``, allow for longer autocorrelation.
    """
    period_window = Window.partitionBy("post")
    weight = (2 * col("post") - 1) / count("*").over(period_window)
    influence_df = compute_daily_differences(daily_borough_df).select(
        "post",
        unix_date(to_date("ride_date")).alias("day"),
        (weight * col("gap")).alias("share"),
        (weight * (col("gap") - avg("gap").over(period_window))).alias("influence"),
    )
    lags = range(max_lag + 1)
    lagged_influences = (
        F.sum("influence").over(Window.orderBy("day").rangeBetween(-k, -k))
        for k in lags
    )
    products = [coalesce(col("influence") * col("earlier")[k], lit(0.0)) for k in lags]

    def compute_std_error(lag: int) -> Column:
        bartlett_terms = (
            2 * (1 - k / (lag + 1)) * products[k] for k in range(1, lag + 1)
        )
        variance = greatest(F.sum(sum(bartlett_terms, start=products[0])), lit(0.0))
        return struct(lit(lag).alias("lag_days"), sqrt(variance).alias("std_error"))

    return (
        influence_df.withColumn("earlier", array(*lagged_influences))
        .agg(
            F.sum("share").alias("estimate"),
            count("*").alias("n_days"),
            (F.min("post") < F.max("post")).alias("has_both_periods"),
            array(*map(compute_std_error, lags)).alias("errors"),
        )
        .filter("has_both_periods")
        .select("estimate", "n_days", inline_outer("errors"))
    )


def bootstrap_interval(
    daily_borough_df: DataFrame, n_replicates: int, seed: int
) -> DataFrame:
    """Bootstrap a 95% confidence interval, resampling whole days so that common shocks cancel.

    Each period is collected into an array of daily differences. Each draw hashes the seed and
    its position, so sampling is deterministic across task retries and repartitioning.
    """
    periods = (
        compute_daily_differences(daily_borough_df)
        .groupBy("post")
        .agg(sort_array(collect_list("gap")).alias("gaps"), avg("gap").alias("mean"))
    )
    n_days = F.size("gaps")
    sign = 2 * col("post") - 1

    def add_draw(acc: Column, draw_index: Column) -> Column:
        sampled_index = pmod(
            xxhash64(lit(seed), "replicate", "post", draw_index), n_days
        )
        return acc + get("gaps", sampled_index.cast("int"))

    resampled_mean = F.aggregate(sequence(lit(1), n_days), lit(0.0), add_draw) / n_days
    estimates = (
        periods.withColumn("replicate", explode(sequence(lit(1), lit(n_replicates))))
        .groupBy("replicate")
        .agg(
            F.sum(sign * resampled_mean).alias("resampled"),
            F.sum(sign * col("mean")).alias("estimate"),
            F.sum(n_days).alias("n_days"),
            count("*").alias("periods"),
        )
        .filter(col("periods") == 2)
    )
    return estimates.agg(
        F.max("estimate").alias("estimate"),
        F.max("n_days").alias("n_days"),
        stddev("resampled").alias("std_error"),
        percentile("resampled", 0.025).alias("ci_low"),
        percentile("resampled", 0.975).alias("ci_high"),
    ).filter(col("estimate").isNotNull())


def _group_log_trips(treated: int) -> Column:
    return when(col("treated") == treated, col("log_trips"))


def _cell_outcome(name: str, outcome: Column) -> Column:
    treated, post = _CELLS[name]
    return when((col("treated") == treated) & (col("post") == post), outcome)


def _cell_moments(name: str, window: WindowSpec | None = None) -> Column:
    outcome = _cell_outcome(name, col("log_trips"))
    moments = {"n": count(outcome), "mean": avg(outcome), "variance": var_pop(outcome)}
    if window is not None:
        moments = {key: aggregate.over(window) for key, aggregate in moments.items()}
    return struct(*(aggregate.alias(key) for key, aggregate in moments.items())).alias(
        name
    )


def _difference_in_differences(means: dict[str, Column]) -> Column:
    treated_change = means["treated_after"] - means["treated_before"]
    return treated_change - (means["control_after"] - means["control_before"])


def _estimate_from_moments(moments_df: DataFrame, by: Sequence[str]) -> DataFrame:
    sizes = [col(f"{name}.n") for name in _CELLS]
    variances = [col(f"{name}.variance") for name in _CELLS]
    n_obs = reduce(operator.add, sizes)
    residual_ss = reduce(operator.add, map(operator.mul, sizes, variances))
    variance_factor = reduce(operator.add, (1 / size for size in sizes))
    estimate = _difference_in_differences(
        {name: col(f"{name}.mean") for name in _CELLS}
    )
    return moments_df.filter((least(*sizes) > 0) & (n_obs > len(_CELLS))).select(
        *by,
        estimate.alias("estimate"),
        sqrt(residual_ss / (n_obs - len(_CELLS)) * variance_factor).alias("std_error"),
        percent_effect(estimate).alias("percent_effect"),
        n_obs.alias("n_obs"),
    )

"""Validate, profile and preprocess the feed for modelling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    size,
    try_divide,
    when,
    xxhash64,
)

from curbcast.functions.numeric import finite_or_null
from curbcast.functions.times import add_hours, day_start, hour_number
from curbcast.operators import features, panel
from curbcast.operators.changes import with_change_type
from curbcast.operators.histories import split_holdout
from curbcast.operators.panel import KEY
from curbcast.period import DAY_HOURS
from curbcast.plans.feed.series import load_feed_histories, load_feed_reports
from curbcast.session import materialize
from curbcast.sources.inputs import Inputs
from curbcast.sources.versioned import VersionedTable, partition_by_day
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

# HyperLogLog with 2^14 registers estimates distinct counts to about 1% using 16 KB.
_SKETCH_PRECISION = 14


def series_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Check each series for out-of-range timestamps, missing values, duplicates, gaps and length.

    Each raw row is counted exactly once, as out of range, missing, valid or duplicate.
    ``can_backtest`` is true if there are enough valid hours for the holdout plus one day.
    """
    warehouse = Warehouse(spark, out_dir)
    feed = Inputs(spark, data_dir, study).feed()
    results = warehouse.replace(
        "series_validation",
        panel.validate_series(
            feed, study.feed_period, min_hours=study.horizon + DAY_HOURS
        ),
    )
    n_series, first_ds, last_ds = results.agg(
        count("*"), F.min("first_ds"), F.max("last_ds")
    ).first()
    warehouse.report(
        "series_validation", n_series=n_series, first_ds=first_ds, last_ds=last_ds
    )
    return results


def approx_panel_size(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate distinct series, series-hours and cumulative series per day for capacity planning.

    Each task shuffles two HLL sketches per day, regardless of the number of series.
    """

    def build_sketch(*key_cols: Column | str) -> Column:
        return hll_sketch_agg(xxhash64(*key_cols), _SKETCH_PRECISION)

    def estimate_cardinality(sketch: Column) -> Column:
        # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    daily_sketches = (
        load_feed_reports(spark, data_dir, study)
        .groupBy(day_start(col("ds")).alias("report_date"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch("unique_id").alias("series"),
            build_sketch("unique_id", hour_number(col("ds"))).alias("series_hours"),
        )
    )
    cumulative_sketch = hll_union_agg("series").over(Window.orderBy("report_date"))
    return daily_sketches.select(
        "report_date",
        "n_rows",
        estimate_cardinality(col("series")).alias("n_series"),
        estimate_cardinality(col("series_hours")).alias("n_series_hours"),
        estimate_cardinality(cumulative_sketch).alias("series_to_date"),
    )


def top_series(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the ``top_k`` series by demand, with their rank and share of total demand."""
    deduplicated = panel.deduplicate_reports(load_feed_reports(spark, data_dir, study))
    totals = materialize(panel.series_totals(deduplicated, "unique_id", "y"))
    return panel.rank_top_series(totals, "unique_id", study.top_k).select(
        "unique_id",
        "ranking",
        "total",
        "n_hours",
        try_divide("total", totals.agg(F.sum("total")).scalar()).alias("share"),
    )


def panel_fill_gaps(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Align all series to one hourly grid, with 0 for missing hours and null for invalid values."""
    feed = Inputs(spark, data_dir, study).feed()
    reports = feed.filter(study.feed_period.contains(col("ds")))
    deduplicated = panel.deduplicate_reports(
        reports.withColumn("y", finite_or_null(col("y")))
    )
    return panel.fill_gaps(deduplicated, panel.observed_span(reports))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Label each series' last ``horizon`` rows ``test`` and the rest ``train``, without gap filling.

    Series with at most ``horizon`` rows are test-only and are listed in ``series_without_training``.
    """
    warehouse = Warehouse(spark, out_dir)
    deduplicated = panel.deduplicate_reports(load_feed_reports(spark, data_dir, study))
    split_label = when(col("is_test"), "test").otherwise("train")
    split = warehouse.replace(
        "holdout_split",
        panel.mark_holdout(deduplicated, study.horizon)
        .withColumn("split", split_label)
        .drop("is_test"),
    )
    split_sizes = materialize(
        panel.split_sizes(split.withColumn("is_test", col("split") == "test"))
    )
    warehouse.replace(
        "series_without_training", split_sizes.filter(col("train_rows") == 0)
    )
    warehouse.report(
        "holdout_split", **panel.summarize_split_sizes(split_sizes, min_training=1)
    )
    return split


def training_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the target, lag and calendar features for each training hour with complete lags.

    This is the training set for the global models. Holdout hours are excluded entirely.
    """
    histories = load_feed_histories(spark, data_dir, study)
    return features.build_feature_matrix(
        split_holdout(histories, study.horizon, min_training=1), study.lags
    )


def series_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Export each series' full training history as a single array for an external model."""
    training = split_holdout(
        load_feed_histories(spark, data_dir, study), study.horizon, min_training=1
    )
    contexts = training.select(
        "unique_id",
        add_hours(col("last_ds"), 1 - size("history")).alias("context_start"),
        col("last_ds").alias("context_end"),
        size("history").alias("n_values"),
        col("history").alias("context"),
    )
    return Warehouse(spark, out_dir).replace("series_context", contexts)


def lag_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the autocorrelation of each series at each of the study's lags."""
    return features.autocorrelations(
        load_feed_histories(spark, data_dir, study), study.lags
    )


def merge_reports(reports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert valid reports into ``series_panel``, rewriting only the affected daily partitions.

    Conflicts resolve to the larger count, so the upsert is idempotent and order-independent.
    Returns the updated panel with each hour's ``previous_y`` and ``outcome``.
    """
    table = VersionedTable(
        warehouse.spark, warehouse.path("series_panel"), partition_by_day("ds")
    )
    deduplicated = panel.deduplicate_reports(reports)
    table.create_if_missing(deduplicated.schema)
    previous_version = table.version()
    table.merge(
        deduplicated,
        lambda existing, updates: panel.deduplicate_reports(
            existing.unionByName(updates)
        ),
        ready_to_store=True,
    )
    rewritten_days = table.rewritten_since(previous_version)
    unchanged_days = table.partitions() - rewritten_days
    unchanged_rows = table.read(unchanged_days) if unchanged_days else None
    return with_change_type(
        table.read(rewritten_days, as_of=previous_version),
        table.read(rewritten_days),
        KEY,
        "y",
        unchanged_rows,
    )


def panel_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert new and corrected feed counts into the panel and return it with change types."""
    return merge_reports(
        load_feed_reports(spark, data_dir, study), Warehouse(spark, out_dir)
    )

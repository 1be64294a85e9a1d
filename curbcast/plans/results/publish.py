"""Jobs that merge forecasts into the results and publish them as files and dashboard tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from curbcast.operators.panel import KEY
from curbcast.operators.samples import BAND, MEDIAN, pooled_quantiles, with_median
from curbcast.session import create_small_dataframe
from curbcast.sources.files import stored_bytes
from curbcast.sources.inputs import Inputs
from curbcast.sources.results import BASELINE_RESULTS, FINAL_RESULTS, read_results
from curbcast.sources.schemas import to_ddl
from curbcast.sources.versioned import partition_by_day, partition_by_hash
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study

# Result columns plotted on the dashboard, mapped to their display names.
DASHBOARD_LINES = {
    "y": "Actual Demand",
    "boosted": "Boosted Forecast",
    "zero_shot": "Zero-Shot Forecast",
}
_FEED_TABLE = "dashboard_feed"
_FEED_LAYOUT_PATH = f"{_FEED_TABLE}/_layout.json"
_FEED_SCHEMA = "unique_id string, ds timestamp_ntz, line string, demand double"
_VIEW_COLUMN_ALIASES = {
    "y": "actual_demand",
    "boosted": "boosted_forecast",
    "zero_shot": "zero_shot_forecast",
}
# The bucket count scales with the feed, so a single-series lookup scans about this many bytes.
_BYTES_PER_BUCKET = 2**30
_MIN_BUCKETS = 4


def results_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the results as CSV and read them back.

    IDs, timestamps and numbers round-trip exactly; unparseable timestamps and non-finite numbers
    become null.
    """
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace_results(
        BASELINE_RESULTS, Inputs(spark, data_dir, study).results()
    )
    return read_results(spark, warehouse.path(BASELINE_RESULTS))


def sample_quantile_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Aggregate a model's sample paths into an hourly median and 80% prediction interval."""
    quantiles = pooled_quantiles(
        Inputs(spark, data_dir, study).sample_paths(), BAND | MEDIAN
    )
    return quantiles.select(*KEY, "n_samples", "q10", "zero_shot", "q90")


def merge_model_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Add the median of the sample paths as ``zero_shot`` and publish the merged results.

    The input may be the published results file itself, in which case the column is overwritten.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    merged = with_median(inputs.results(), inputs.sample_paths())
    observation = Observation()
    unmatched_count = count_if(col("zero_shot").isNull()).alias("rows_without_forecast")
    merged = merged.observe(observation, count("*").alias("rows"), unmatched_count)
    published = warehouse.replace_results(FINAL_RESULTS, merged)
    warehouse.report("merge", **observation.get)
    return published


def dashboard_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Merge the sample paths into the results, then publish the dashboard feed.

    Each result row with a non-null timestamp is unpivoted into one row per chart line. Null values
    are retained.
    """
    warehouse = Warehouse(spark, out_dir)
    merge_model_forecasts(spark, data_dir, warehouse.root, study)
    return publish_dashboard(warehouse.path(FINAL_RESULTS), warehouse)


def dashboard_series_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    series: str | None = None,
) -> DataFrame:
    """Return one series' actual demand with its boosted and zero-shot forecasts, ordered by time.

    The available IDs are written to ``dashboard_series``, and ``series`` defaults to the smallest.
    An unknown ID returns no rows; so do missing results, which also report "no data". If the
    ``zero_shot`` column is absent, it is computed from the selected series' sample paths only.
    """
    inputs = Inputs(spark, data_dir, study)
    warehouse = Warehouse(spark, out_dir)
    results = inputs.results(missing_ok=True)
    if results is None:
        warehouse.report("series_view", status="no data", results=study.results_file)
        values_ddl = to_ddl(dict.fromkeys(_VIEW_COLUMN_ALIASES.values(), "double"))
        return create_small_dataframe(
            spark, [], f"unique_id string, ds timestamp_ntz, {values_ddl}"
        )

    valid_results = results.filter(col("ds").isNotNull())
    series_ids = _publish_series_list(valid_results, warehouse)
    if series is None:
        series = series_ids.agg(F.min("unique_id")).first()[0]
    warehouse.report("series_view", status="shown", series=series)
    series_filter = col("unique_id") == series
    view = valid_results.filter(series_filter)
    if "zero_shot" not in view.columns:
        view = with_median(view, inputs.sample_paths().filter(series_filter))
    return (
        view.select(*KEY, *_VIEW_COLUMN_ALIASES)
        .withColumnsRenamed(_VIEW_COLUMN_ALIASES)
        .orderBy("ds")
    )


def publish_dashboard(results_path: str, warehouse: Warehouse) -> DataFrame:
    """Write the dashboard's chart data and the list of available series.

    If no results exist yet, report "no data", return no rows and leave all tables unchanged.
    """
    results = read_results(warehouse.spark, results_path, missing_ok=True)
    if results is None:
        warehouse.report("dashboard", status="no data", results=results_path)
        return create_small_dataframe(warehouse.spark, [], _FEED_SCHEMA)
    labels = [
        label for column, label in DASHBOARD_LINES.items() if column in results.columns
    ]
    n_buckets = max(
        _MIN_BUCKETS, stored_bytes(warehouse.spark, results_path) // _BYTES_PER_BUCKET
    )
    partition_cols = {
        "bucket": partition_by_hash(col("unique_id"), n_buckets),
        "day": partition_by_day("ds"),
    }
    chart_data = (
        results.filter(col("ds").isNotNull())
        .withColumns(partition_cols)
        .hint("rebalance", *partition_cols)
        .withColumnsRenamed(DASHBOARD_LINES)
        .unpivot(["bucket", *KEY], labels, "line", "demand")
        .sortWithinPartitions("bucket", *KEY, "line")
    )
    feed = warehouse.replace(_FEED_TABLE, chart_data, partition_by=["bucket"]).drop(
        "bucket"
    )
    warehouse.folder.write_json(_FEED_LAYOUT_PATH, {"buckets": n_buckets})
    _publish_series_list(feed, warehouse)
    warehouse.report("dashboard", status="published", results=results_path)
    return feed


def read_series_chart_data(warehouse: Warehouse, unique_id: str) -> DataFrame:
    """Read one series' chart data in time order, pruning the scan to its bucket partition."""
    feed = warehouse.read(_FEED_TABLE, schema=f"{_FEED_SCHEMA}, bucket string")
    bucket = partition_by_hash(
        lit(unique_id), warehouse.folder.read_json(_FEED_LAYOUT_PATH)["buckets"]
    )
    chart_data = feed.filter(
        (col("bucket") == bucket) & (col("unique_id") == unique_id)
    )
    return chart_data.drop("bucket").orderBy("ds", "line")


def _publish_series_list(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    series_ids = rows.select("unique_id").distinct().orderBy("unique_id")
    return warehouse.replace("dashboard_series", series_ids)

"""Load the feed as a panel or as per-series histories for the jobs in this package."""

from pyspark.sql import DataFrame, SparkSession

from curbcast.operators.histories import build_dense_histories
from curbcast.operators.panel import observed_span, filter_valid_reports
from curbcast.sources.inputs import Inputs
from curbcast.study import Study


def load_feed_reports(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Load the reports that have a finite count and fall within the study's feed period."""
    return filter_valid_reports(
        Inputs(spark, data_dir, study).feed(), study.feed_period
    )


def load_feed_histories(
    spark: SparkSession, data_dir: str, study: Study, lookback_hours: int | None = None
) -> DataFrame:
    """Load gap-filled histories for the feed's observed time range, or its last ``lookback_hours``.

    Set ``lookback_hours`` for models with a bounded lookback to avoid shuffling older data.
    """
    reports = load_feed_reports(spark, data_dir, study)
    span = observed_span(reports)
    return build_dense_histories(
        reports, span if lookback_hours is None else span.last(lookback_hours)
    )

"""Streaming file sources and the query runner shared by all streaming jobs."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.session import SHUFFLE_PARTITIONS
from curbcast.sources.files import require_folder
from curbcast.sources.schemas import PICKUP_TIME, TRIP_COLUMNS, enforce_schema, to_ddl
from curbcast.sources.trips import union_by_name
from curbcast.study import TripFile


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and state settings for a streaming query.

    With an ``interval`` such as ``"1 minute"`` the query runs until stopped; without one it
    processes the available data and exits. ``state_partitions`` is fixed by the query's first run
    and defaults to the session's shuffle partitions.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamSettings()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    settings: StreamSettings,
    schema: str | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` with the declared schema and select ``columns``."""
    require_folder(spark, path)
    reader = spark.readStream.schema(schema or to_ddl(columns))
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    return enforce_schema(reader.parquet(path), columns, path).select(*columns)


def read_trip_stream(
    spark: SparkSession, sources: Iterable[TripFile], settings: StreamSettings
) -> DataFrame:
    """Union trip streams from several directories, each with its own schema and period filter."""
    return union_by_name(
        read_parquet_stream(
            spark, source.path, TRIP_COLUMNS, settings, source.schema
        ).filter(source.period.contains(col(PICKUP_TIME)))
        for source in sources
    )


def run_stream(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame], None],
    table_path: str,
    settings: StreamSettings,
) -> None:
    """Call ``write_batch`` on each micro-batch until the query terminates or is stopped.

    The checkpoint is stored next to the table. A restart may replay the last batch, so
    ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", f"{table_path}.checkpoint")
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    original_partitions = conf.get(SHUFFLE_PARTITIONS)
    # A query copies the session config when it starts, so the setting can be restored right after.
    conf.set(SHUFFLE_PARTITIONS, settings.state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, original_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()

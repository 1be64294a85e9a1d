"""Ingest raw trip files and the zone lookup into warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from curbcast.functions.times import day_start
from curbcast.period import Period
from curbcast.sources.files import list_data_files
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import PICKUP_TIME, PICKUP_ZONE, SURCHARGE, InputError
from curbcast.sources.trips import read_listed_trip_files
from curbcast.sources.versioned import VersionedTable
from curbcast.sources.warehouse import Warehouse
from curbcast.sources.zones import read_zone_csv
from curbcast.study import DEFAULT_STUDY, Study, TripFile


class TripTable:
    """Table of ingested trips with all columns, partitioned by source file period."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._table = VersionedTable(warehouse.spark, warehouse.path("trips"))

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all trips, or only those in ``period``, pruning partitions outside it."""
        if period is None:
            return self._table.read()
        trips = self._table.read(self._overlapping(period))
        return trips.filter(period.contains(col(PICKUP_TIME)))

    def ingest(self, file: TripFile) -> bool:
        """Ingest a file and return True, or return False if it was already ingested.

        Raises ``InputError`` if a new file overlaps an ingested period. The write is atomic, so an
        interrupted call can safely be retried.
        """
        spark, days = self._table.spark, file.period.days
        partition = f"{days[0]}_{days[-1]}"
        overlapping = self._overlapping(file.period)
        data_files = list_data_files(spark, file.path)
        if data_files == {
            name
            for name, partitions in self._table.sources().items()
            if partition in partitions
        }:
            return False
        if overlapping:
            raise InputError(
                f"{file.path} is new but overlaps loaded periods: {', '.join(overlapping)}"
            )
        self._table.put(
            read_listed_trip_files(spark, file, data_files), partition, data_files
        )
        return True

    def _overlapping(self, period: Period) -> list[str]:
        return [
            partition
            for partition in sorted(self._table.partitions())
            if period.overlaps(
                Period.of_days(*map(date.fromisoformat, partition.split("_")))
            )
        ]


def ingest_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Ingest new trip files into the trips table and return a daily summary of the table."""
    warehouse = Warehouse(spark, out_dir)
    table = TripTable(warehouse)
    loaded_files = [
        file.name
        for file in Inputs(spark, data_dir, study).trip_files
        if table.ingest(file)
    ]
    warehouse.report("ingest", loaded=loaded_files)
    return (
        table.read()
        .groupBy(day_start(col(PICKUP_TIME)).alias("ride_date"), "source_table")
        .agg(
            count("*").alias("trips"),
            count_distinct(PICKUP_ZONE).alias("zones"),
            count(SURCHARGE).alias("surcharge_rows"),
            F.min(PICKUP_TIME).alias("first_pickup"),
            F.max(PICKUP_TIME).alias("last_pickup"),
        )
    )


def load_zone_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate the study's zone file (CSV with a header) and write it to ``taxi_zones``."""
    zones = read_zone_csv(spark, Inputs(spark, data_dir, study).locate(study.zone_file))
    return Warehouse(spark, out_dir).replace("taxi_zones", zones)

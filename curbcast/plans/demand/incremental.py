"""Incremental updates to demand tables: monthly loads, late-arriving trips and backfills."""

from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from functools import cache, reduce
from itertools import islice
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.operators import demand
from curbcast.operators.changes import with_change_type
from curbcast.operators.demand import HOURLY_KEY
from curbcast.period import DAY, Period
from curbcast.session import materialize
from curbcast.sources.files import list_data_files
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import PICKUP_TIME
from curbcast.sources.trips import read_listed_trip_files, read_trips, union_by_name
from curbcast.sources.versioned import (
    VersionedTable,
    partition_by_day,
    day_partition_names,
)
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, Study, TripFile


class HourlyDemandTable:
    """Hourly demand stored as exact totals, so that incremental merges match a full rebuild."""

    def __init__(self, warehouse: Warehouse, name: str = "hourly_zone_totals") -> None:
        self._table = VersionedTable(
            warehouse.spark, warehouse.path(name), partition_by_day("pickup_hour")
        )

    def read(self) -> DataFrame:
        return demand.with_means(self._table.read())

    def load_period(self, file: TripFile) -> None:
        """Overwrite only the day partitions in the file's period with its aggregated trips.

        This discards late trips previously merged into those days; they can then be merged again.
        """
        data_files = list_data_files(self._table.spark, file.path)
        trips = read_listed_trip_files(self._table.spark, file, data_files)
        self._table.replace(
            demand.aggregate_hourly_totals(trips),
            day_partition_names(file.period),
            data_files,
        )

    def add_late_trips(self, file: TripFile) -> None:
        """Merge each data file into the period's day partitions that have not ingested it yet."""
        ingested = self._table.sources()
        partitions = frozenset(day_partition_names(file.period))
        pending_files = defaultdict(list)
        for file_id in list_data_files(self._table.spark, file.path):
            if pending_partitions := partitions - ingested.get(file_id, set()):
                pending_files[pending_partitions].append(file_id)
        for pending_partitions, data_files in pending_files.items():
            trips = read_listed_trip_files(self._table.spark, file, data_files)
            self._table.merge(
                demand.aggregate_hourly_totals(trips).filter(
                    partition_by_day("pickup_hour").isin(*pending_partitions)
                ),
                lambda existing, incoming: demand.add_totals(
                    existing.unionByName(incoming), HOURLY_KEY
                ),
                dict.fromkeys(data_files, pending_partitions),
            )

    def changes_since(self, snapshot: DataFrame) -> DataFrame:
        """Return the current rows, each with its ``outcome`` relative to an earlier :meth:`read`."""
        changes = with_change_type(snapshot, self.read(), HOURLY_KEY, "total_trips")
        return changes.drop("previous_total_trips")


def hourly_demand_add_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Load each trip file's month into the hourly table, leaving all other months unchanged."""
    table = HourlyDemandTable(Warehouse(spark, out_dir))
    for file in Inputs(spark, data_dir, study).trip_files:
        table.load_period(file)
    return table.read()


def hourly_demand_add_late_trips(
    spark: SparkSession, data_dir: str, out_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Idempotently merge late-arriving trip files into the hourly table and flag the changed rows.

    A data file is identified by its full URI, size and modification time. A directory can be
    reprocessed whenever new files arrive, including the one the month was first loaded from.
    """
    table = HourlyDemandTable(Warehouse(spark, out_dir))
    snapshot = table.read()
    for file in Inputs(spark, data_dir, study).trip_files:
        table.add_late_trips(file)
    return table.changes_since(snapshot)


def daily_zone_demand_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    days: Period | None = None,
    slice_days: int = 15,
    max_slices: int | None = None,
) -> DataFrame:
    """Backfill daily demand per zone for a range of ``days``, skipping completed days.

    Each slice of days is committed separately, along with the metadata marking its days complete.
    A file is scanned once, when a slice first needs it. ``max_slices`` limits the run so that it
    fits a maintenance window.
    """
    inputs = Inputs(spark, data_dir, study)
    path = Warehouse(spark, out_dir).path("daily_zone_demand")
    table = VersionedTable(spark, path, partition_by_day("ride_date"))
    zones, files = inputs.zones(), inputs.trip_files
    # Days not covered by any file stay pending, so a later run can backfill them once it arrives.
    pending_partitions = {
        name for file in files for name in day_partition_names(file.period)
    } - table.partitions()
    pending_days = [
        day
        for day in (days or study.trip_period).days
        if day.isoformat() in pending_partitions
    ]
    periods = list(
        islice(_split_into_contiguous_periods(pending_days, slice_days), max_slices)
    )

    @cache
    def compute_daily_demand(file: TripFile) -> DataFrame:
        in_periods = reduce(
            or_, (period.contains(col(PICKUP_TIME)) for period in periods)
        )
        totals = demand.aggregate_daily_zone_totals(
            read_trips(spark, [file]).filter(in_periods), zones
        )
        columns = ["ride_date", "zone_id", "borough", "total_trips", "avg_fare"]
        return materialize(demand.with_means(totals).select(columns))

    for period in periods:
        daily = union_by_name(
            compute_daily_demand(file) for file in files if file.period.overlaps(period)
        )
        table.replace(
            daily.filter(period.contains(col("ride_date"))), day_partition_names(period)
        )
    return table.read()


def _split_into_contiguous_periods(days: list[date], max_days: int) -> Iterator[Period]:
    """Split ascending dates into contiguous periods of at most ``max_days`` days."""
    current_days: list[date] = []
    for day in days:
        if current_days and (
            len(current_days) >= max_days or day != current_days[-1] + DAY
        ):
            yield Period.of_days(current_days[0], current_days[-1])
            current_days = []
        current_days.append(day)
    if current_days:
        yield Period.of_days(current_days[0], current_days[-1])

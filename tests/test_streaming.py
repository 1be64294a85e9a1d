"""Streaming results must match batch results regardless of batching, arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from curbcast import Study, TripFile
from curbcast.operators import did
from curbcast.plans.causal.effect import build_borough_design_matrix
from curbcast.plans.demand.sql import DAILY_BOROUGH_DEMAND_SQL, hourly_demand_sql
from curbcast.plans.sql import PAID_TRIPS_WITH_DISTANCE
from curbcast.sources.inputs import Inputs
from curbcast.sources.schemas import InputError
from curbcast.sources.versioned import VersionedTable
from curbcast.streaming import demand, forecasts
from curbcast.streaming.runtime import StreamSettings
from curbcast.study import DEFAULT_STUDY
from tests.awkward import make_edge_case_tables, write_table
from tests.support import assert_matches_sql, assert_same_rows, hour, rows

EDGE_CASE_TABLES = make_edge_case_tables()


class StreamingJobHarness:
    """Write input files to source directories and run streaming jobs against them."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folder = base_dir
        self.numbers = count()
        for table_name in ("trips_jan", "trips_feb", "demand_series"):
            (base_dir / table_name).mkdir()
        write_table(
            base_dir / "taxi_zones.parquet",
            "taxi_zones",
            EDGE_CASE_TABLES["taxi_zones"],
        )

    def deliver(self, table_name, records):
        """Stage a file outside the source directory, then move it in so it appears atomically."""
        staging_path = self.folder / f"{next(self.numbers)}.parquet"
        write_table(staging_path, table_name, records)
        staging_path.rename(self.folder / table_name / staging_path.name)

    def deliver_trips(self, row_slice):
        for table_name in ("trips_jan", "trips_feb"):
            self.deliver(table_name, EDGE_CASE_TABLES[table_name][row_slice])

    def run(self, job, horizon=168, interval=None):
        trip_dirs = tuple(
            TripFile(file.name, file.period) for file in DEFAULT_STUDY.trip_files
        )
        study = Study(trip_files=trip_dirs, feed_file="demand_series", horizon=horizon)
        settings = StreamSettings(interval, files_per_batch=1, state_partitions=2)
        return job(
            self.spark, str(self.folder), str(self.folder / "out"), study, settings
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (demand.stream_hourly_demand, hourly_demand_sql(PAID_TRIPS_WITH_DISTANCE)),
        (demand.stream_daily_borough_demand, DAILY_BOROUGH_DEMAND_SQL),
    ],
    ids=["hourly", "daily"],
)
def test_batch_replay_after_crash_is_idempotent(
    inbox, awkward_data, monkeypatch, job, sql
):
    original_merge = VersionedTable.merge

    def merge_then_crash(*args, **kwargs):
        original_merge(*args, **kwargs)
        raise InterruptedError

    assert rows(inbox.run(job)) == []
    inbox.deliver_trips(slice(0, None, 3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "merge", merge_then_crash)
        inbox.run(job)
    inbox.deliver_trips(slice(2, None, 3))
    inbox.deliver_trips(slice(1, None, 3))
    assert_matches_sql(inbox.run(job), awkward_data, sql)
    assert inbox.spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_late_arriving_trips_update_earlier_estimates(spark, inbox, awkward_data):
    inbox.deliver_trips(slice(0, None, 2))
    initial_estimates = dict(
        rows(inbox.run(demand.stream_did_monitor), "as_of", "estimate")
    )
    inbox.deliver_trips(slice(1, None, 2))
    final_results = {
        as_of: stats for as_of, *stats in rows(inbox.run(demand.stream_did_monitor))
    }
    assert sorted(final_results) == [hour(24 * day) for day in range(32, 59)]

    day = hour(24 * 40)
    design = build_borough_design_matrix(Inputs(spark, awkward_data)).filter(
        f"ride_date <= '{day}'"
    )
    assert_same_rows([final_results[day]], rows(did.estimate_effect(design)))
    assert initial_estimates[day] != final_results[day][0]


def test_forecasts_update_on_new_and_corrected_counts(inbox):
    def ingest_and_forecast(records):
        inbox.deliver("demand_series", records)
        return sorted(rows(inbox.run(forecasts.stream_forecast_refresh, horizon=2)))

    idle_forecasts = [("idle", hour(6), hour(5), 0), ("idle", hour(7), hour(5), 0)]
    initial_records = [
        ("a", hour(h), y) for h, y in [(0, 1.0), (1, 2.0), (2, 3.0), (23, 9.0)]
    ]
    assert ingest_and_forecast([*initial_records, ("idle", hour(5), 4.0)]) == [
        ("a", hour(24), hour(23), 1),
        ("a", hour(25), hour(23), 2),
        *idle_forecasts,
    ]
    updates = [(24.5, 0.0), (1, 7.0), (2, 0.5), (9000, 1.0), (30, None)]
    assert ingest_and_forecast([("a", hour(h), y) for h, y in updates]) == [
        ("a", hour(25), hour(24), 7),
        ("a", hour(26), hour(24), 3),
        *idle_forecasts,
    ]


def test_forecast_refresh_writes_only_changed_series(inbox):
    def count_rows_written():
        files = inbox.folder.glob("out/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    inbox.deliver("demand_series", [(str(n), hour(0), 1.0) for n in range(10_000)])
    inbox.run(forecasts.stream_forecast_refresh, horizon=24)
    inbox.deliver("demand_series", [(str(n), hour(0), 2.0) for n in range(50)])
    refreshed = inbox.run(forecasts.stream_forecast_refresh, horizon=24)
    assert count_rows_written() == 10_050
    assert dict(rows(refreshed.groupBy("seasonal_naive").count())) == {
        0: 230_000,
        1: 9950,
        2: 50,
    }


def test_accuracy_starts_with_zero_actuals_and_keeps_forecast_fixed(inbox):
    def make_trips(*offset_zone_pairs):
        return [(hour(offset), zone, 5.0, 1.0) for offset, zone in offset_zone_pairs]

    def compute_metrics():
        return rows(inbox.run(forecasts.stream_forecast_accuracy, horizon=24))

    inbox.deliver(
        "trips_jan", make_trips((728, 1), (728, 1), (728, 1), (3, 2), (728, None))
    )
    assert compute_metrics() == [(hour(744), 48, 0, 3, 0)]
    inbox.deliver("trips_jan", make_trips((729, 1)))
    inbox.deliver("trips_feb", make_trips((752, 1), (745, 2), (752, 3), (800, 1)))
    assert compute_metrics() == [(hour(744), 48, 2, 3, 150)]
    inbox.deliver("trips_feb", make_trips((752.5, 1), (752.9, 1)))
    assert compute_metrics() == [(hour(744), 48, 4, 1, 25)]


def test_rejects_single_file_as_streaming_source(spark, awkward_data, warehouse):
    with pytest.raises(InputError, match="not a folder"):
        demand.stream_hourly_demand(spark, awkward_data, warehouse.root)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(spark, inbox):
    table = VersionedTable(spark, str(inbox.folder / "out" / "live_hourly_demand"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            inbox.run, demand.stream_hourly_demand, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for expected_trips in (1, 2):
                inbox.deliver("trips_jan", [(hour(0), 4, 5.0, 1.0)])
                # Wait twice: a running micro-batch may have listed files before this one arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert rows(table.read(), "total_trips") == [(expected_trips,)]
        finally:
            query.stop()
        assert rows(future.result(), "total_trips") == [(2,)]

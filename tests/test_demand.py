"""Tests for demand tables: expected values and parity of incremental loads with a full rebuild."""

from bisect import bisect_left, bisect_right
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from curbcast import Period, Study, TripFile
from curbcast.plans.demand import analyst, incremental, ingest, quality, tables
from curbcast.plans.demand.sql import DAILY_ZONE_DEMAND_SQL, hourly_demand_sql
from curbcast.plans.sql import ALL_TRIPS, PAID_TRIPS_WITH_DISTANCE
from curbcast.sources.schemas import InputError
from curbcast.study import DEFAULT_STUDY
from tests.awkward import write_table, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    hour,
    rows,
    fetch_sql_rows,
)

JANUARY, FEBRUARY = (Study(trip_files=(file,)) for file in DEFAULT_STUDY.trip_files)

DIRTY_TRIPS = [
    (datetime(2018, 12, 31, 23, 59, 59), 4, 10.0, 1.0),
    (datetime(2019, 1, 1), 4, 1.0, 1.0),
    (datetime(2019, 1, 1, 0, 59, 59), 4, 1.01, 2.0),
    (datetime(2019, 1, 1, 1), 4, 8.0, 0.0),
    (datetime(2019, 1, 1, 1, 10), 4, -5.0, 1.0),
    (datetime(2019, 1, 1, 1, 20), 4, None, 1.0),
    (datetime(2019, 1, 2, 12), 999, 7.0, 1.0),
    (datetime(2019, 1, 2, 12), 7, 6.0, 1.0),
    (datetime(2019, 1, 31, 23, 59, 59), 17, 20.0, 3.5),
    (datetime(2019, 2, 1), 17, 9.0, 1.0),
]


@pytest.fixture
def dirty_data(tmp_path):
    data_dir = write_tables(
        tmp_path / "in", {"trips_jan": DIRTY_TRIPS, "trips_feb": []}
    )
    Path(data_dir, "zones.csv").write_text(
        "LocationID,Borough\n4,Manhattan\n17,Brooklyn\n7,Queens\n"
    )
    return data_dir


def test_hourly_demand_writes_sorted_table_and_report(spark, dirty_data, warehouse):
    for _ in range(2):
        tables.build_hourly_demand(spark, dirty_data, warehouse.root)
    stored_rows = pq.read_table(warehouse.path("hourly_zone_demand")).to_pylist()
    assert [tuple(row.values()) for row in stored_rows] == [
        (hour(0), 4, 2, 1.01, 1.5),
        (hour(36), 7, 1, 6.0, 1.0),
        (hour(36), 999, 1, 7.0, 1.0),
        (hour(743), 17, 1, 20.0, 3.5),
    ]
    report = warehouse.read_report("hourly_zone_demand")
    assert (report["rows"], report["first_rows"][0]["avg_fare"]) == (4, 1.01)


def test_daily_demand_ignores_distance_and_accepts_csv_lookup(spark, dirty_data):
    daily_df = tables.build_daily_borough_demand(
        spark, dirty_data, study=Study(zone_file="zones.csv")
    )
    assert sorted(rows(daily_df)) == [
        (hour(0), "Manhattan", 3, 3.34),
        (hour(720), "Brooklyn", 1, 20),
    ]


def test_ingest_skips_loaded_files_and_read_prunes_partitions(
    spark, awkward_data, warehouse
):
    ingest.ingest_monthly_trips(spark, awkward_data, warehouse.root, JANUARY)
    summary_df = ingest.ingest_monthly_trips(spark, awkward_data, warehouse.root)
    assert warehouse.read_report("ingest") == {"loaded": ["trips_feb"]}
    daily_sql = f"SELECT ride_date, count(*), count(congestion_surcharge) FROM {ALL_TRIPS} GROUP BY 1"
    counts = rows(summary_df, "ride_date", "trips", "surcharge_rows")
    assert_same_rows(counts, fetch_sql_rows(awkward_data, daily_sql))

    table = ingest.TripTable(warehouse)
    assert all(
        "2019-02-01" in file for file in table.read(FEBRUARY.trip_period).inputFiles()
    )
    overlapping_file = TripFile(
        f"{awkward_data}/trips_jan.parquet", Period(hour(720), hour(768))
    )
    with pytest.raises(InputError, match="overlaps"):
        table.ingest(overlapping_file)


def test_add_month_is_idempotent_and_preserves_existing_files(
    spark, awkward_data, warehouse
):
    january_df = incremental.hourly_demand_add_month(
        spark, awkward_data, warehouse.root, JANUARY
    )
    for _ in range(2):
        full_df = incremental.hourly_demand_add_month(
            spark, awkward_data, warehouse.root, FEBRUARY
        )
    assert set(january_df.inputFiles()) < set(full_df.inputFiles())
    assert_matches_sql(
        full_df, awkward_data, hourly_demand_sql(PAID_TRIPS_WITH_DISTANCE)
    )


def test_late_trip_upsert_is_idempotent_without_original_file(
    spark, dirty_data, warehouse, tmp_path
):
    initial_df = incremental.hourly_demand_add_month(
        spark, dirty_data, warehouse.root, JANUARY
    )
    late_trips = [
        (hour(0.5), 4, 1.0, 3.0),
        (hour(2), None, 5.0, 1.0),
        (hour(-1), 4, 5.0, 1.0),
    ]
    write_table(tmp_path / "late.parquet", "trips_jan", late_trips)
    study = Study(trip_files=(TripFile("late.parquet", JANUARY.trip_period),))
    merged_df, rerun_df = (
        incremental.hourly_demand_add_late_trips(
            spark, str(tmp_path), warehouse.root, study
        )
        for _ in range(2)
    )
    assert_same_rows(
        rows(merged_df.filter("outcome != 'unchanged'")),
        [
            (hour(0), 4, 3, 1.0, 2.0, "updated"),
            (hour(2), None, 1, 5.0, 1.0, "inserted"),
        ],
    )
    assert_same_rows(rows(rerun_df.drop("outcome")), rows(merged_df.drop("outcome")))
    rewritten_files = set(initial_df.inputFiles()) - set(rerun_df.inputFiles())
    assert all("2019-01-01" in file for file in rewritten_files)


def test_late_files_are_deduplicated_across_equivalent_paths(
    spark, warehouse, tmp_path
):
    def run_and_count(job, path):
        study = Study(trip_files=(TripFile(path, JANUARY.trip_period),))
        return job(spark, str(tmp_path), warehouse.root, study).first().total_trips

    load = incremental.hourly_demand_add_month
    merge = incremental.hourly_demand_add_late_trips
    trip = [(hour(0), 4, 5.0, 1.0)]
    (tmp_path / "late trips").mkdir()
    write_table(tmp_path / "month.parquet", "trips_jan", trip)
    assert (
        run_and_count(load, "month.parquet")
        == run_and_count(merge, "month.parquet")
        == 1
    )
    for total in (2, 3):
        write_table(tmp_path / "late trips" / f"{total}.parquet", "trips_jan", trip)
        assert run_and_count(merge, "late trips") == total
    assert run_and_count(merge, f"file://{tmp_path}/./late trips/") == 3
    assert run_and_count(merge, "late trips/2.parquet") == 3
    assert run_and_count(load, "month.parquet") == 1
    assert run_and_count(merge, "late trips") == 3


def test_ingest_rejects_new_file_for_loaded_month(
    spark, awkward_data, dirty_data, warehouse
):
    ingest.ingest_monthly_trips(spark, dirty_data, warehouse.root, JANUARY)
    with pytest.raises(InputError, match="is new but overlaps"):
        ingest.ingest_monthly_trips(spark, awkward_data, warehouse.root, JANUARY)


def test_backfill_skips_completed_days(spark, awkward_data, warehouse):
    backfill = partial(
        incremental.daily_zone_demand_backfill, spark, awkward_data, warehouse.root
    )
    partial_df = backfill(days=Period(hour(720), hour(840)), slice_days=3, max_slices=1)
    assert {day for (day,) in rows(partial_df, "ride_date")} == {
        hour(720),
        hour(744),
        hour(768),
    }
    full_df = backfill(slice_days=40)
    assert (
        set(partial_df.inputFiles())
        < set(full_df.inputFiles())
        == set(backfill().inputFiles())
    )
    assert_matches_sql(full_df, awkward_data, DAILY_ZONE_DEMAND_SQL)


def test_quarantine_preserves_rejected_row_values(spark, dirty_data, warehouse):
    quality.trip_quarantine(spark, dirty_data, warehouse.root)
    columns = ["tpep_pickup_datetime", "pulocationid", "fare_amount", "trip_distance"]
    clean_df, rejected_df = (
        spark.read.parquet(f"{warehouse.path('checked_trips')}/part={part}")
        for part in ("clean", "quarantined")
    )
    bad_distance_df = rejected_df.filter("status = 'bad_distance'")
    assert rows(bad_distance_df, *columns, "source_table") == [
        (*DIRTY_TRIPS[3], "trips_jan")
    ]
    assert_same_rows(rows(rejected_df.union(clean_df), *columns), DIRTY_TRIPS)


def test_quarantine_writes_without_sorting_and_restores_session_config(
    spark, dirty_data, monkeypatch
):
    spark.sql(
        "CREATE TABLE two_parts (id long, part long) USING parquet PARTITIONED BY (part)"
    )
    sorted_while_writing = []
    original_write = DataFrameWriter.parquet

    def write_plan_has_sort():
        plan_df = spark.sql(
            "EXPLAIN INSERT INTO two_parts SELECT id, id % 2 FROM range(9)"
        )
        return "Sort" in plan_df.first()[0]

    def spy_on_write(writer, *args, **kwargs):
        sorted_while_writing.append(write_plan_has_sort())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    try:
        quality.trip_quarantine(spark, dirty_data)
        assert sorted_while_writing == [False] and write_plan_has_sort()
    finally:
        spark.sql("DROP TABLE two_parts")


def test_trip_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values_sql = f"""
        SELECT pulocationid, list_sort(list(fare_amount)), list_sort(list(trip_distance))
        FROM {PAID_TRIPS_WITH_DISTANCE} GROUP BY 1"""
    groups = {
        zone: measures for zone, *measures in fetch_sql_rows(data_dir, values_sql)
    }
    result = rows(quality.approx_trip_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for zone, n_trips, *quantiles in result:
        cases = [(group, q) for group in groups[zone] for q in (0.5, 0.95)]
        for (group, q), value in zip(cases, quantiles):
            assert n_trips == len(group) and value in group
            assert bisect_left(group, value) <= (q + 0.01) * n_trips
            assert bisect_right(group, value) >= (q - 0.01) * n_trips


def test_new_session_queries_stored_tables_by_name(spark, dirty_data, warehouse):
    study = Study(zone_file="zones.csv")
    analyst.demand_tables_sql(spark, dirty_data, warehouse.root, study)
    new_session = spark.newSession()
    sql = "SELECT max(avg_distance) FROM hourly_zone_demand"
    assert rows(analyst.query_demand_tables(new_session, warehouse.root, sql)) == [
        (3.5,)
    ]
    assert new_session.table("daily_borough_demand").count() == 2

    write_tables(Path(dirty_data), {"trips_jan": [(hour(0), 4, 5.0, 9.0)]})
    tables.build_hourly_demand(spark, dirty_data, warehouse.root)
    assert rows(new_session.sql(sql)) == [(9,)]

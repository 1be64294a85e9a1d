"""Tests for input validation, CSV I/O and table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from curbcast import Period, Study, TripFile
from curbcast.functions.times import wall_clock
from curbcast.plans.demand.ingest import load_zone_lookup
from curbcast.session import get_shared_dir, create_small_dataframe
from curbcast.sources.csv import csv_writer
from curbcast.sources.inputs import Inputs
from curbcast.sources.latest import MergeOnReadTable
from curbcast.sources.results import read_results
from curbcast.sources.schemas import InputError
from curbcast.sources.trips import read_trips
from curbcast.sources.versioned import VersionedTable
from curbcast.sources.zones import read_zone_csv
from tests.awkward import SERIES_IDS, ZONES
from tests.support import PANEL_SCHEMA, get_executed_plan, hour, rows

JANUARY = Period.month(2019, 1)
FINITE_NUMBERS = st.floats(allow_nan=False, allow_infinity=False)


def test_read_trips_ignores_column_case_and_widens_types(spark, tmp_path):
    schema = "Trip_Distance float, PULocationID int, fare_amount int, tpep_pickup_datetime timestamp_ntz"
    create_small_dataframe(spark, [(1.5, 4, 7, hour(0))], schema).write.parquet(
        str(tmp_path / "trips")
    )
    trips_df = read_trips(spark, [TripFile(str(tmp_path / "trips"), JANUARY)])
    assert dict(trips_df.dtypes)["pulocationid"] == "bigint"
    assert rows(trips_df, "trip_distance", "fare_amount", "congestion_surcharge") == [
        (1.5, 7, None)
    ]


def test_read_trips_reports_all_schema_errors(spark, tmp_path):
    schema = "tpep_pickup_datetime timestamp, pulocationid string, fare_amount double"
    create_small_dataframe(spark, [], schema).write.parquet(str(tmp_path / "trips"))
    error_pattern = "is timestamp, not timestamp_ntz.*pulocationid is string.*trip_distance is missing"
    with pytest.raises(InputError, match=error_pattern):
        read_trips(spark, [TripFile(str(tmp_path / "trips"), JANUARY)])


# The IDs are synthetic and exercise CSV parsing edge cases.
@given(st.lists(st.tuples(st.text(), FINITE_NUMBERS), min_size=20))
@example(
    [
        (series_id, 0.1 + 0.2)
        for series_id in [*SERIES_IDS, '"', '""', " ", "\r", "\n", '"\0', "null"]
    ]
)
def test_results_csv_round_trip_is_lossless(spark, warehouse, values):
    records = [
        (series_id, hour(index), y) for index, (series_id, y) in enumerate(values)
    ]
    records += [("no values", None, None), (None, hour(0), 1.0)]
    warehouse.replace_results(
        "results.csv", create_small_dataframe(spark, records, PANEL_SCHEMA)
    )
    reloaded = rows(read_results(spark, warehouse.path("results.csv")))
    assert sorted(reloaded, key=repr) == sorted(records, key=repr)


def test_results_columns_are_matched_by_name(spark, tmp_path):
    csv_path = tmp_path / "results.csv"
    csv_path.write_text("y,boosted,ds,unique_id\n3,NaN,2019-01-01 05:00:00,007\n")
    results_df = read_results(spark, str(csv_path))
    assert rows(results_df, "unique_id", "ds", "y", "boosted") == [
        ("007", hour(5), 3.0, None)
    ]


def test_single_line_results_csv_is_splittable(spark, tmp_path):
    lines = (f'"0{n}, ""x""",2019-01-01 05:00:00,{n}\n' for n in range(3000))
    (tmp_path / "r.csv").write_text("unique_id,ds,y\n" + "".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "30k")
    multiline_inputs, single_line_inputs = (
        Inputs(
            session,
            str(tmp_path),
            Study(results_file="r.csv", single_line_results=single_line),
        )
        for single_line in (False, True)
    )
    assert len(set(rows(single_line_inputs.results(), spark_partition_id()))) > 3
    assert sorted(rows(single_line_inputs.results())) == sorted(
        rows(multiline_inputs.results())
    )


def test_merge_on_read_compaction_preserves_latest_rows(spark, tmp_path):
    def make_batch_df(batch_id):
        return create_small_dataframe(
            spark,
            [(batch_id % 3, batch_id), (10 + batch_id, batch_id)],
            "key int, n int",
        )

    table = MergeOnReadTable(
        spark, str(tmp_path), "key", make_batch_df(0).schema, fan_in=2
    )
    for batch_id in range(6):
        table.update(make_batch_df(batch_id))
    assert dict(rows(table.read())) == {0: 3, 1: 4, 2: 5} | {
        10 + n: n for n in range(6)
    }
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {"6"}


def test_merge_on_read_uses_plain_parquet_and_recovers_from_failed_update(
    spark, tmp_path
):
    def open_table():
        return MergeOnReadTable(
            spark, str(tmp_path), "key", initial_df.schema, fan_in=2
        )

    initial_df = create_small_dataframe(spark, [(1, 1), (2, 1)], "key int, n int")
    assert rows(open_table().read()) == []
    open_table().update(initial_df)
    with pytest.raises(Exception, match="stopped"):
        open_table().update(
            initial_df.withColumn("n", raise_error("stopped").cast("int"))
        )
    open_table().update(create_small_dataframe(spark, [(2, 2)], "key int, n int"))
    open_table().update(create_small_dataframe(spark, [(1, 3)], "key int, n int"))
    assert dict(rows(open_table().read())) == {1: 3, 2: 2}
    assert not list(tmp_path.rglob("*.json"))
    assert dict(rows(spark.read.parquet(str(tmp_path / "whole/2")), "key", "n")) == {
        1: 1,
        2: 2,
    }


def test_merge_on_read_rejects_versioned_table_path(spark, tmp_path):
    schema = spark.range(0).schema
    VersionedTable(spark, str(tmp_path)).create_if_missing(schema)
    with pytest.raises(InputError, match="versioned table"):
        MergeOnReadTable(spark, str(tmp_path), "id", schema)


def test_merge_on_read_scans_only_requested_columns(spark, tmp_path):
    def make_batch_df(count):
        return create_small_dataframe(
            spark, [(1, count, "x")], "key long, count long, bulky string"
        )

    table = MergeOnReadTable(spark, str(tmp_path), "key", make_batch_df(0).schema)
    table.update(make_batch_df(5))
    table.update(make_batch_df(3))
    counts_df = table.read(columns=["count"])
    assert rows(counts_df) == [(1, 3)]
    assert "bulky" not in get_executed_plan(counts_df)


def test_missing_results_raise_unless_missing_ok(spark, tmp_path):
    assert read_results(spark, str(tmp_path / "none.csv"), missing_ok=True) is None
    with pytest.raises(InputError):
        read_results(spark, str(tmp_path / "none.csv"))


def test_results_can_overwrite_their_source_file(spark, warehouse):
    initial_df = warehouse.replace_results(
        "r.csv", create_small_dataframe(spark, [("a", hour(0), 1.0)], PANEL_SCHEMA)
    )
    updated_df = warehouse.replace_results(
        "r.csv", initial_df.withColumn("y", col("y") + 1)
    )
    assert rows(updated_df) == [("a", hour(0), 2.0)]


def test_zone_lookup_preserves_string_values(spark, awkward_data, tmp_path):
    csv_writer(Inputs(spark, awkward_data).zones()).save(str(tmp_path / "zones.csv"))
    zones_df = load_zone_lookup(
        spark, str(tmp_path), study=Study(zone_file="zones.csv")
    )
    assert sorted(rows(zones_df)) == [
        tuple(value or None for value in zone) for zone in ZONES
    ]


def test_zone_lookup_infers_numeric_types_except_in_name_columns(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,area\n1,Brooklyn,007,2.5\n"
    )
    assert rows(read_zone_csv(spark, str(tmp_path / "zones.csv"))) == [
        (1, "Brooklyn", "007", 2.5)
    ]


@pytest.mark.parametrize("second_id", ["1", "", "1.5"])
def test_zone_lookup_requires_unique_integer_ids(spark, tmp_path, second_id):
    (tmp_path / "zones.csv").write_text(
        f"locationid,borough\n1,Brooklyn\n{second_id},Manhattan\n"
    )
    with pytest.raises(InputError, match="locationid"):
        read_zone_csv(spark, str(tmp_path / "zones.csv"))


def test_warehouse_replaces_only_its_own_outputs(spark, warehouse):
    notes_path = Path(warehouse.path("table"), "notes.txt")
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("keep me")
    spark.range(5).write.parquet(warehouse.path("foreign"))
    for name in ("table", "foreign"):
        with pytest.raises(FileExistsError):
            warehouse.replace(name, spark.range(1))
    with pytest.raises(ValueError):
        warehouse.replace("..", spark.range(1))
    with pytest.raises(InputError):
        warehouse.read("table")
    assert notes_path.read_text() == "keep me"


@pytest.mark.parametrize("name", ["table", "results.csv"])
def test_mid_write_failure_preserves_existing_rows(spark, warehouse, name):
    replace = warehouse.replace_results if name.endswith(".csv") else warehouse.replace
    replace(name, create_small_dataframe(spark, [("old", hour(0), 1.0)], PANEL_SCHEMA))
    y = when(col("id") < 9000, 2.0).otherwise(raise_error("disk full"))
    failing_df = spark.range(10_000).select(lit("new").alias("unique_id"), y.alias("y"))
    with pytest.raises(PySparkException, match="disk full"):
        replace(name, failing_df.withColumn("ds", wall_clock(hour(0))))
    assert rows(read_results(spark, warehouse.path(name))) == [("old", hour(0), 1.0)]


def test_registered_view_reflects_table_overwrites(spark, warehouse):
    warehouse.replace("registered_numbers", spark.range(1))
    warehouse.register("registered_numbers")
    for row_count in (2, 3):
        warehouse.replace("registered_numbers", spark.range(row_count))
        assert spark.table("registered_numbers").count() == row_count
    spark.sql("DROP VIEW registered_numbers")
    assert warehouse.read("registered_numbers").count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = VersionedTable(spark, str(tmp_path / "table"), col("part"))
        table.replace(self.frame(spark, ("a", 1), ("b", 2)), ["a", "b"])
        return table

    @staticmethod
    def frame(spark, *records):
        return create_small_dataframe(spark, records, "part string, n int")

    def test_partition_overwrite_preserves_other_partitions_and_snapshots(
        self, spark, table
    ):
        snapshot_df = table.read()
        table.replace(self.frame(spark, ("c", 3)), ["b", "c"])
        assert sorted(rows(table.read())) == [("a", 1), ("c", 3)]
        assert sorted(rows(snapshot_df)) == [("a", 1), ("b", 2)]
        assert table.partitions() == {"a", "b", "c"}
        assert [Path(folder).name for folder in table.superseded_folders()] == [
            "partition=b"
        ]

    def test_failed_merge_leaves_data_and_sources_unchanged(self, spark, table):
        def failing_merge(existing_df, changes_df):
            return changes_df.filter(assert_true(col("n") < 0).isNull())

        late_df = self.frame(spark, ("a", 5))
        with pytest.raises(PySparkException):
            table.merge(late_df, failing_merge, {"late": ["a", "b"]})
        assert (sorted(rows(table.read())), table.sources()) == (
            [("a", 1), ("b", 2)],
            {},
        )
        table.merge(
            late_df,
            lambda existing_df, changes_df: existing_df.union(changes_df),
            {"late": ["a", "b"]},
        )
        assert sorted(rows(table.read())) == [("a", 1), ("a", 5), ("b", 2)]
        table.replace(late_df, ["a"], ["reload"])
        assert table.sources() == {"late": {"b"}, "reload": {"a"}}

    def test_merge_fails_on_concurrent_write_conflict(self, spark, table):
        def merge_with_concurrent_write(existing_df, changes_df):
            table.put(self.frame(spark, ("a", 9)), "a")
            return changes_df

        with pytest.raises(FileExistsError):
            table.merge(self.frame(spark, ("a", 5)), merge_with_concurrent_write)
        assert rows(table.read(["a"])) == [("a", 9)]

    def test_rejects_rows_outside_target_partitions_and_type_changes(
        self, spark, table
    ):
        with pytest.raises(ValueError, match="outside"):
            table.replace(self.frame(spark, ("a", 7)), ["b"])
        with pytest.raises(InputError, match="stored as int"):
            table.put(self.frame(spark, ("a", 7)).withColumn("n", lit("seven")), "a")
        assert sorted(rows(table.read())) == [("a", 1), ("b", 2)]

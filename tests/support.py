"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from curbcast.session import create_small_dataframe

SERIES_START = datetime(2019, 1, 1)
PANEL_SCHEMA = "unique_id string, ds timestamp_ntz, y double"
INPUT_TABLES = (
    "trips_jan",
    "trips_feb",
    "taxi_zones",
    "demand_series",
    "forecast_archive",
    "model_samples",
)


def hour(offset: float) -> datetime:
    return SERIES_START + timedelta(hours=offset)


def make_panel_df(
    spark: SparkSession, series: dict[str, Sequence[float | None]]
) -> DataFrame:
    """Build an hourly panel from ``SERIES_START``, omitting hours whose value is ``None``."""
    records = [
        (series_id, hour(offset), float(y))
        for series_id, values in series.items()
        for offset, y in enumerate(values)
        if y is not None
    ]
    return create_small_dataframe(spark, records, PANEL_SCHEMA)


def make_histories_df(
    spark: SparkSession, series: dict[str, Sequence[float]]
) -> DataFrame:
    records = [
        (series_id, hour(len(v) - 1), [float(y) for y in v])
        for series_id, v in series.items()
    ]
    schema = "unique_id string, last_ds timestamp_ntz, history array<double>"
    return create_small_dataframe(spark, records, schema)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input files in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            file = Path(data_dir, f"{table}.parquet")
            if file.exists():
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_sql(data_dir, sql)[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(rows(df), expected)


def fit_reference_ols(
    design: np.ndarray, outcome: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit OLS on the full design matrix and return estimates and classical standard errors."""
    n, k = design.shape
    estimates = np.linalg.lstsq(design, outcome)[0]
    variance = np.square(outcome - design @ estimates).sum() / (n - k)
    return estimates, np.sqrt(variance * np.linalg.inv(design.T @ design).diagonal())


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, omitting initial plans replaced by AQE."""
    df.collect()
    plan_lines, initial_plan_indent = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        indent = len(line) - len(line.lstrip(" :"))
        if initial_plan_indent is None or indent <= initial_plan_indent:
            initial_plan_indent = indent if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


def capture_plan_nodes(spark: SparkSession, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the plan node descriptions of every query it executes."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_list = getattr(spark._jvm, "scala.jdk.javaapi.CollectionConverters").asJava

    def get_execution_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId() for execution in as_list(store.executionsList())
        }

    previous_ids = get_execution_ids()
    action()
    graphs = map(store.planGraph, sorted(get_execution_ids() - previous_ids))
    return [node.desc() for graph in graphs for node in as_list(graph.allNodes())]


def get_scanned_files(df: DataFrame) -> list[str]:
    """Return the input files of ``df``, listed once per scan in its optimized plan."""
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        file
        for n in range(scans.size())
        for file in scans.apply(n).relation().inputFiles()
    ]


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, float | int | list)
    ]
    rounded_values = [
        float(f"{value:.7g}") for value in row if isinstance(value, float | int)
    ]
    return exact_values, rounded_values


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted

"""Forecast results: ``unique_id``, ``ds``, the actual ``y`` and one column per model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.functions.numeric import finite_or_null
from curbcast.functions.times import parse_timestamp
from curbcast.sources.csv import csv_reader, is_csv
from curbcast.sources.files import path_exists, require_paths
from curbcast.sources.schemas import InputError

BASELINE = "seasonal_naive"
BASELINE_RESULTS = "forecast_results.csv"
FINAL_RESULTS = "final_forecasts.csv"

_FIXED_COLUMNS = ("unique_id", "ds", "y")


def model_columns(results: DataFrame) -> list[str]:
    return [name for name in results.columns if name not in _FIXED_COLUMNS]


def read_results(
    spark: SparkSession, path: str, missing_ok: bool = False, single_line: bool = False
) -> DataFrame | None:
    """Load results from CSV or Parquet, matching columns by name and keeping every row.

    With ``missing_ok``, return ``None`` for a missing file instead of raising. Each CSV file is
    read by a single task unless ``single_line`` is set, which requires ids without line breaks.
    """
    if missing_ok and not path_exists(spark, path):
        return None
    require_paths(spark, path)
    read = (
        csv_reader(spark, single_line=single_line).load
        if is_csv(path)
        else spark.read.parquet
    )
    raw_df = read(path)
    missing = [name for name in _FIXED_COLUMNS if name not in raw_df.columns]
    if missing:
        raise InputError(f"{path}: no column named {' or '.join(missing)}")
    return cast_result_columns(raw_df)


def cast_result_columns(df: DataFrame) -> DataFrame:
    """Cast ``unique_id`` to string, ``ds`` to ``timestamp_ntz`` and other columns to double.

    Unparseable and non-finite values become null.
    """
    ds = col("ds")
    ds_is_string = dict(df.dtypes)["ds"] == "string"
    key_columns = {
        "unique_id": col("unique_id").cast("string"),
        "ds": parse_timestamp(ds) if ds_is_string else ds.cast("timestamp_ntz"),
    }
    numeric_columns = {
        name: finite_or_null(col(name).try_cast("double"))
        for name in df.columns
        if name not in key_columns
    }
    return df.withColumns(key_columns | numeric_columns)

"""Readers for monthly trip files, whose schemas vary from month to month."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbcast.sources.files import file_identity
from curbcast.sources.schemas import (
    OPTIONAL_TRIP_COLUMNS,
    PICKUP_TIME,
    TRIP_COLUMNS,
    read_validated_parquet,
)
from curbcast.study import TripFile


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_raw_trips(spark: SparkSession, file: TripFile) -> DataFrame:
    """Read one file unfiltered, validate its schema and add its name as ``source_table``."""
    columns = TRIP_COLUMNS | OPTIONAL_TRIP_COLUMNS
    trips = read_validated_parquet(
        spark, file.path, columns, optional=OPTIONAL_TRIP_COLUMNS
    )
    return trips.withColumn("source_table", lit(file.name))


def read_trips(spark: SparkSession, files: Iterable[TripFile]) -> DataFrame:
    """Read trip files, filter each to its own period and union the results."""
    return union_by_name(
        read_raw_trips(spark, file).filter(file.period.contains(col(PICKUP_TIME)))
        for file in files
    )


def read_listed_trip_files(
    spark: SparkSession, file: TripFile, file_ids: Collection[str]
) -> DataFrame:
    """Read trips from the data files in ``file_ids``, ignoring any others that have arrived."""
    return read_trips(spark, [file]).filter(file_identity().isin(sorted(file_ids)))

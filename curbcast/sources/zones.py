"""The zone lookup table: one row per ``locationid`` with its borough."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StringType, StructField, StructType

from curbcast.sources.csv import csv_reader, is_csv
from curbcast.sources.files import require_paths
from curbcast.sources.schemas import (
    ZONE_COLUMNS,
    InputError,
    enforce_schema,
    read_validated_parquet,
)

# Always read as strings: schema inference would turn a zone named "007" into the number 7.
_STRING_COLUMNS = {"borough", "zone", "zone_name", "service_zone"}


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a manually maintained CSV lookup, or read the Parquet table built from it."""
    if is_csv(path):
        return read_zone_csv(spark, path)
    return read_validated_parquet(spark, path, ZONE_COLUMNS)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a lookup CSV, taking column names from the header and inferring their types.

    Empty strings become null. Ids must be unique integers, since a duplicate join key would
    duplicate the trips joined to it.
    """
    require_paths(spark, path)
    inferred_schema = (
        csv_reader(spark, empty_is_null=True).load(path, inferSchema=True).schema
    )
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in _STRING_COLUMNS
            else field
        )
        for field in inferred_schema
    ]
    zones = csv_reader(spark, empty_is_null=True).load(path, schema=StructType(fields))
    if zones.isEmpty():
        # A header-only file has no values to infer the type from.
        zones = zones.withColumn("locationid", lit(None))
    zones = enforce_schema(zones, ZONE_COLUMNS, path)
    _require_distinct_ids(zones, path)
    return zones


def _require_distinct_ids(zones: DataFrame, path: str) -> None:
    row_count, non_null_count, distinct_count = zones.agg(
        count("*"), count("locationid"), count_distinct("locationid")
    ).first()
    if non_null_count < row_count:
        raise InputError(
            f"{path}: {row_count - non_null_count} rows have no locationid"
        )
    if distinct_count < row_count:
        raise InputError(
            f"{path}: {row_count - distinct_count} rows repeat a locationid"
        )

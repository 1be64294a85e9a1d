"""Expected input schemas and schema validation."""

from collections.abc import Collection, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

PICKUP_TIME = "tpep_pickup_datetime"
PICKUP_ZONE = "pulocationid"
FARE = "fare_amount"
DISTANCE = "trip_distance"
TOTAL_PAID = "total_amount"
SURCHARGE = "congestion_surcharge"

TRIP_COLUMNS = {
    PICKUP_TIME: "timestamp_ntz",
    PICKUP_ZONE: "bigint",
    FARE: "double",
    DISTANCE: "double",
}
# Trip files that predate the surcharge do not have this column.
OPTIONAL_TRIP_COLUMNS = {SURCHARGE: "double"}
ZONE_COLUMNS = {"locationid": "bigint", "borough": "string"}
FEED_COLUMNS = {"unique_id": "string", "ds": "timestamp_ntz", "y": "double"}
SAMPLE_COLUMNS = {
    "unique_id": "string",
    "context_end": "timestamp_ntz",
    "sample_path": "array<double>",
}

_INTEGERS = {"tinyint", "smallint", "int", "bigint"}
# Source types that can be cast to each expected type without changing their meaning.
_ALLOWED_CASTS = {
    "bigint": _INTEGERS,
    "double": _INTEGERS | {"float", "decimal"},
    "string": _INTEGERS,
    "array<double>": {"array<float>"},
}


class InputError(ValueError):
    """Raised when an input is missing or invalid."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def read_validated_parquet(
    spark: SparkSession,
    path: str,
    expected: Mapping[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read a Parquet file or directory and validate it with :func:`enforce_schema`."""
    try:
        raw_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error
    return enforce_schema(raw_df, expected, path, optional)


def enforce_schema(
    df: DataFrame,
    expected: Mapping[str, str],
    source: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Cast ``df`` to the ``expected`` schema, or raise ``InputError`` listing every mismatch.

    Columns are matched by name, case-insensitively. Extra columns pass through, and missing
    ``optional`` columns are filled with null. Timezone-aware timestamps are rejected, since their
    wall-clock value would depend on the session time zone.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    casts, errors = {}, []
    for name, dtype in expected.items():
        actual_type = actual_types.get(name)
        if actual_type is None and name in optional:
            casts[name] = lit(None).cast(dtype)
        elif actual_type is None:
            errors.append(f"column {name} is missing")
        elif actual_type.partition("(")[0] in {
            dtype,
            "void",
            *_ALLOWED_CASTS.get(dtype, ()),
        }:
            casts[name] = col(name).cast(dtype)
        else:
            errors.append(f"column {name} is {actual_type}, not {dtype}")
    if errors:
        raise InputError(f"{source}: {'; '.join(errors)}")
    return df.toDF(*actual_types).withColumns(casts)

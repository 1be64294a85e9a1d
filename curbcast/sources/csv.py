"""Reader and writer for CSV files with a header, configured to round-trip strings exactly.

Spark's defaults trim whitespace, escape quotes with a backslash, split records on quoted line
breaks and read empty strings as null. These options follow RFC 4180 instead.
"""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from curbcast.functions.times import TIMESTAMP_FORMAT

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the file size to limit each read task's input.
_ROWS_PER_FILE = 2_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        timestampNTZFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def csv_reader(
    spark: SparkSession, empty_is_null: bool = False, single_line: bool = False
) -> DataFrameReader:
    """Return a CSV reader that rejects part files with mismatched headers.

    ``single_line`` makes files splittable across tasks. Set it only if no field has a line break.
    """
    # With a null marker that matches no value, unquoted empty fields are read as null and quoted
    # ones as empty strings.
    null_marker = "" if empty_is_null else uuid.uuid4().hex
    return spark.read.format("csv").options(
        **_CSV_OPTIONS,
        multiLine=not single_line,
        enforceSchema=False,
        nullValue=null_marker,
    )


def is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))

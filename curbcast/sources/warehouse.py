"""A job's output directory of named Parquet tables, CSV results and small JSON reports."""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from curbcast.session import new_scratch_path
from curbcast.sources.csv import csv_reader, csv_writer
from curbcast.sources.files import Folder
from curbcast.sources.results import cast_result_columns
from curbcast.sources.schemas import InputError

log = logging.getLogger(__name__)

_OUTPUT_NAME = re.compile(r"\w[\w.-]*")


class Warehouse:
    """Stores outputs under ``root``, which defaults to a new scratch directory on shared storage.

    Writers return a DataFrame backed by the written files, so later steps avoid recomputation.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or new_scratch_path(spark))
        self.folder = Folder(spark, self.root)

    def path(self, name: str) -> str:
        if not _OUTPUT_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain table name")
        return self.folder.path(name)

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a new path to write to, which becomes the output ``name`` if the block succeeds.

        Until then any existing output stays readable, including as the writer's own input. It is
        then archived under ``_replaced`` for retention cleanup. An ownership marker is written
        only for unused names, so a mistyped argument never overwrites unrelated data.
        """
        path = self.path(name)
        marker = f"_claimed/{name}.json"
        if not self.folder.exists(name):
            self.folder.write_json(marker, {})
            yield path
            return
        if not self.folder.exists(marker):
            raise FileExistsError(f"{path} exists and was not written by curbcast")
        version = f"{name}/{uuid.uuid4().hex}"
        yield self.folder.path(f"_drafts/{version}")
        self.folder.move(name, f"_replaced/{version}")
        self.folder.move(f"_drafts/{version}", name)

    def is_complete(self, name: str) -> bool:
        """Return whether ``name`` was committed, based on its ``_SUCCESS`` marker."""
        return self.folder.exists(f"{name}/_SUCCESS")

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        if not self.is_complete(name):
            raise InputError(f"{self.path(name)} is missing or only partly written")
        return self.spark.read.load(self.path(name), "parquet", schema)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as the Parquet table ``name``, replacing any previous run's output."""
        with self.replacing(name) as path:
            df.write.parquet(path, partitionBy=list(partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace_results(self, name: str, results: DataFrame) -> DataFrame:
        """Write results as CSV files with headers. They may derive from the output they replace."""
        with self.replacing(name) as path:
            csv_writer(results).save(path)
        string_schema = StructType(
            [StructField(column, StringType()) for column in results.columns]
        )
        return cast_result_columns(
            csv_reader(self.spark).load(self.path(name), schema=string_schema)
        )

    def register(self, name: str) -> None:
        """Register a stored table as a temporary view with the same name.

        The view lists the directory on every query, so it picks up later replacements.
        """
        self.read(name)
        path = self.path(name).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS FROM parquet.`{path}`"
        )

    def report(self, name: str, **metrics) -> None:
        """Log a job's metrics and write them to ``reports/<name>.json``."""
        log.info("%s: %s", name, json.dumps(metrics, default=str))
        self.folder.write_json(f"reports/{name}.json", metrics)

    def read_report(self, name: str) -> dict | None:
        """Return the metrics saved by :meth:`report`, or ``None`` if missing or truncated."""
        return self.folder.find_json(f"reports/{name}.json")

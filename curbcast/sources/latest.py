"""A merge-on-read table with one current row per key, append-only writes and periodic compaction."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from curbcast.sources.files import Folder
from curbcast.sources.schemas import InputError

_BATCH = "batch"
_CHANGES, _WHOLE = "changes", "whole"


class MergeOnReadTable:
    """Appends updates as numbered Parquet directories and reads the latest row for each key.

    Every ``fan_in``-th update compacts the table into a snapshot, which later reads start from.
    Each directory is staged and renamed once complete, and is never modified or deleted.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: StructType,
        fan_in: int = 8,
    ) -> None:
        self._spark = spark
        self._key = key
        self._fan_in = fan_in
        self._schema = StructType(list(schema)).add(_BATCH, "long").toNullable()
        self._folder = Folder(spark, path)
        if self._folder.exists("versions"):
            raise InputError(f"{path} holds a versioned table; use a new output folder")

    def read(
        self, keys_df: DataFrame | None = None, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row for each key, optionally limited to the keys in ``keys_df``.

        Pass ``columns`` to read only those columns and the key. A later ``select`` cannot prune
        columns from the scan, because deduplication aggregates each row as a single struct.
        """
        df = self._scan()
        if columns:
            df = df.select(self._key, *columns, _BATCH)
        if keys_df is not None:
            df = df.join(keys_df, self._key, "semi")
        return self._newest(df).drop(_BATCH)

    def update(self, df: DataFrame) -> None:
        """Atomically upsert ``df`` by key."""
        batch_id = max(self._numbers(_CHANGES) + self._numbers(_WHOLE), default=0) + 1
        df = df.withColumn(_BATCH, lit(batch_id).cast("long"))
        batch_type = _CHANGES
        if batch_id % self._fan_in == 0:
            df = self._newest(self._scan().unionByName(df))
            batch_type = _WHOLE
        staging_dir = f"drafts/{uuid.uuid4().hex}"
        df.to(self._schema).write.parquet(self._folder.path(staging_dir))
        self._folder.move(staging_dir, f"{batch_type}/{batch_id}")

    def _numbers(self, batch_type: str) -> list[int]:
        return sorted(map(int, self._folder.children(batch_type)))

    def _scan(self) -> DataFrame:
        # List deltas before snapshots, so that a concurrent compaction cannot leave a gap.
        delta_ids = self._numbers(_CHANGES)
        snapshot_id = max(self._numbers(_WHOLE), default=0)
        paths = [f"{_WHOLE}/{snapshot_id}"] if snapshot_id else []
        paths += [
            f"{_CHANGES}/{batch_id}" for batch_id in delta_ids if batch_id > snapshot_id
        ]
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder.path, paths)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct("*"), _BATCH).alias("newest")
        return df.groupBy(self._key).agg(latest_row).select("newest.*")

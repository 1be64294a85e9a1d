"""Versioned Parquet tables with atomic, partition-level updates.

An update writes its partitions to a new directory and then publishes a JSON manifest that lists
the current directory of every partition. Readers use the latest manifest, so an interrupted
update leaves the table intact, and a DataFrame that was read earlier keeps its snapshot. Files
are never modified or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from typing import TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64
from pyspark.sql.types import StructField, StructType

from curbcast.period import Period
from curbcast.sources.files import Folder
from curbcast.sources.schemas import InputError

Merge = Callable[[DataFrame, DataFrame], DataFrame]
Sources = Mapping[str, Collection[str]]

_PARTITION = "partition"
_SINGLE_PARTITION = "all"
# The partition Spark writes to when the partition value is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Version(TypedDict):
    """The manifest of one table version. A loaded but empty partition has no directory.

    ``sources`` maps each input that a writer declared to the partitions it was loaded into.
    """

    number: int
    schema: dict | None
    folders: dict[str, str | None]
    sources: dict[str, list[str]]


_EMPTY_VERSION = Version(number=0, schema=None, folders={}, sources={})


def partition_by_day(column: str) -> Column:
    """Return a daily partition expression with values like ``2019-01-31``."""
    return col(column).cast("date").cast("string")


def partition_by_month(column: str) -> Column:
    """Return a monthly partition expression with values like ``2019-01``."""
    return substring(partition_by_day(column), 1, 7)


def day_partition_names(period: Period) -> list[str]:
    """Return the :func:`partition_by_day` partition names for a period."""
    return [day.isoformat() for day in period.days]


def partition_by_hash(value: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(value), lit(num_buckets)).cast("string")


class VersionedTable:
    """A versioned Parquet table at ``path``.

    ``partition_expr``, if given, maps each row to a short, path-safe partition name.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_expr: Column | None = None
    ) -> None:
        self.spark, self.path = spark, path
        self._folder = Folder(spark, path)
        self._partition = (
            lit(_SINGLE_PARTITION) if partition_expr is None else partition_expr
        )
        self._version: Version | None = None

    def exists(self) -> bool:
        return self._current()["number"] > 0

    def partitions(self) -> set[str]:
        """Return the names of all loaded partitions, including empty ones."""
        return set(self._current()["folders"])

    def sources(self) -> dict[str, set[str]]:
        """Map each declared input to the partitions whose current data includes it."""
        return {
            source: set(names) for source, names in self._current()["sources"].items()
        }

    def version(self) -> Version:
        """Return the current version, a snapshot that remains readable after later updates."""
        return self._current()

    def rewritten_since(self, previous: Version) -> set[str]:
        """Return the partitions whose files have changed since the ``previous`` version."""
        folders = self._current()["folders"]
        return {
            name for name in folders if folders[name] != previous["folders"].get(name)
        }

    def read(
        self, partitions: Collection[str] | None = None, as_of: Version | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the ``as_of`` snapshot returned by :meth:`version`.

        If ``partitions`` is given, only their files are listed and opened.
        """
        version = as_of or self._current()
        if version["schema"] is None:
            raise InputError(f"no table has been stored at {self.path}")
        return self._scan(
            version, version["folders"] if partitions is None else partitions
        )

    def create_if_missing(self, schema: StructType) -> None:
        version = self._current()
        if version["schema"] is None:
            self._publish(version, _merge_schema(version, schema), {}, {})

    def put(
        self,
        df: DataFrame,
        partition: str = _SINGLE_PARTITION,
        sources: Collection[str] = (),
    ) -> None:
        """Overwrite one partition with ``df`` as is, without a shuffle."""
        base = _drop_partitions(self._current(), {partition})
        schema = _merge_schema(base, df.schema)
        folder = f"{_new_data_path()}/{_PARTITION}={partition}"
        df.write.parquet(self._folder.path(folder))
        self._publish(
            base, schema, {partition: folder}, dict.fromkeys(sources, [partition])
        )

    def replace(
        self, df: DataFrame, partitions: Collection[str], sources: Collection[str] = ()
    ) -> None:
        """Overwrite ``partitions`` with ``df`` and record ``sources`` as their inputs."""
        base = _drop_partitions(self._current(), set(partitions))
        self._commit(base, df, partitions, dict.fromkeys(sources, partitions))

    def merge(
        self,
        changes: DataFrame,
        combine: Merge,
        sources: Sources | None = None,
        ready_to_store: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``combine(existing, changes)``.

        ``sources`` are committed atomically with their rows. A caller that skips already recorded
        sources can therefore safely retry a non-idempotent ``combine``.

        Set ``ready_to_store`` only if ``combine`` returns ``changes`` unchanged when there are no
        existing rows. An empty table is then loaded in a single pass over ``changes``.
        """
        self.create_if_missing(changes.schema)
        version = self._current()
        if ready_to_store and not any(version["folders"].values()):
            self._commit(version, changes, None, sources or {})
            return
        changes.persist()
        try:
            affected = [
                name for (name,) in changes.select(self._partition).distinct().collect()
            ]
            if affected:
                merged = combine(self._scan(version, affected), changes)
                self._commit(version, merged, affected, sources or {})
        finally:
            changes.unpersist()

    def superseded_folders(self) -> list[str]:
        """List partition directories not referenced by the current version, for retention cleanup."""
        all_folders = {
            folder
            for write_id in self._folder.children("data")
            for folder in self._partition_folders(f"data/{write_id}").values()
        }
        return sorted(
            map(
                self._folder.path,
                all_folders - set(self._current()["folders"].values()),
            )
        )

    def _current(self) -> Version:
        """Return the latest version, listing manifests once and then probing only for newer ones."""
        if self._version is None:
            files = [
                name
                for name in self._folder.children("versions")
                if name.endswith(".json")
            ]
            self._version = (
                self._folder.read_json(f"versions/{max(files)}")
                if files
                else _EMPTY_VERSION
            )
        while self._folder.exists(
            next_manifest := _version_file(self._version["number"] + 1)
        ):
            self._version = self._folder.read_json(next_manifest)
        return self._version

    def _scan(self, version: Version, partitions: Collection[str]) -> DataFrame:
        folders = filter(None, map(version["folders"].get, partitions))
        reader = self.spark.read.schema(StructType.fromJson(version["schema"]))
        return reader.parquet(*map(self._folder.path, folders))

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        partitions: Collection[str] | None,
        sources: Sources,
    ) -> None:
        """Overwrite ``partitions`` with ``df``; if ``None``, overwrite those present in ``df``."""
        schema = _merge_schema(base, df.schema)
        data_path = _new_data_path()
        # Rebalance to avoid small files while still splitting skewed partitions.
        rebalanced_df = df.withColumn(_PARTITION, self._partition).hint(
            "rebalance", _PARTITION
        )
        rebalanced_df.write.parquet(
            self._folder.path(data_path), partitionBy=_PARTITION
        )
        written = self._partition_folders(data_path)
        if partitions is None:
            if not written:
                return
            partitions = written.keys() - {_NULL_PARTITION}
        if unexpected := sorted(written.keys() - set(partitions)):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {unexpected}"
            )
        self._publish(base, schema, dict.fromkeys(partitions) | written, sources)

    def _partition_folders(self, data_path: str) -> dict[str, str]:
        prefix = f"{_PARTITION}="
        children = [
            child
            for child in self._folder.children(data_path)
            if child.startswith(prefix)
        ]
        return {
            child.removeprefix(prefix): f"{data_path}/{child}" for child in children
        }

    def _publish(
        self, base: Version, schema: StructType, folders: dict, sources: Sources
    ) -> None:
        existing = base["sources"]
        updated = {
            name: sorted({*existing.get(name, ()), *added})
            for name, added in sources.items()
        }
        version = Version(
            number=base["number"] + 1,
            schema=schema.jsonValue(),
            folders=base["folders"] | folders,
            sources=existing | updated,
        )
        self._folder.publish_json(_version_file(version["number"]), version)


def _drop_partitions(version: Version, partitions: set[str]) -> Version:
    """Return a copy of ``version`` with ``partitions`` removed from its folders and sources."""
    folders = {
        name: path
        for name, path in version["folders"].items()
        if name not in partitions
    }
    remaining = {
        source: sorted(set(names) - partitions)
        for source, names in version["sources"].items()
    }
    sources = {source: names for source, names in remaining.items() if names}
    return version | {"folders": folders, "sources": sources}


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"


def _new_data_path() -> str:
    return f"data/{uuid.uuid4().hex}"


def _merge_schema(version: Version, incoming: StructType) -> StructType:
    """Return the existing schema with any new columns appended. Type changes are rejected."""
    existing = (
        StructType.fromJson(version["schema"]) if version["schema"] else StructType()
    )
    dtypes = {field.name: field.dataType for field in existing}
    for field in incoming.toNullable():
        if dtypes.setdefault(field.name, field.dataType) != field.dataType:
            raise InputError(
                f"column {field.name} is {field.dataType.simpleString()}, "
                f"but is stored as {dtypes[field.name].simpleString()}"
            )
    return StructType([StructField(name, dtype) for name, dtype in dtypes.items()])

"""Helpers for small metadata files stored alongside the data on any Spark-supported file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import format_string, unix_millis

from curbcast.session import new_scratch_path
from curbcast.sources.schemas import InputError


def resolve_path(base_dir: str, path: str) -> str:
    """Resolve ``path`` against ``base_dir``, leaving absolute paths and URIs unchanged."""
    if path.startswith("/") or urlsplit(path).scheme:
        return path
    return f"{str(base_dir).rstrip('/')}/{path}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._spark = spark
        self._fs = _file_system(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return :meth:`path` as a fully qualified URI, as Spark reports it for input files."""
        return self._fs.makeQualified(self._locate(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """List the entries of subdirectory ``name``, or return an empty list if it is missing."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        ]

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def find_json(self, name: str) -> dict | None:
        """Like :meth:`read_json`, but return ``None`` for a missing, truncated or invalid file."""
        try:
            return self.read_json(name) if self.exists(name) else None
        except json.JSONDecodeError:
            return None

    def write_json(self, name: str, content: dict) -> None:
        stream = self._fs.create(self._locate(name), True)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Write JSON atomically so readers never see a partial file. ``name`` must not exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_name, content)
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. ``new_name`` must not exist."""
        target = self._locate(new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(self._locate(name), target):
            raise FileExistsError(f"another writer has created {self.path(new_name)}")

    def _locate(self, name: str) -> JavaObject:
        return _hadoop_path(self._spark, self.path(name))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in the cluster's shared storage and delete it on exit."""
    path = new_scratch_path(spark)
    fs = _file_system(spark, path)
    hadoop_path = _hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(_hadoop_path(spark, path))


def require_paths(spark: SparkSession, *paths: str) -> None:
    if missing := [path for path in paths if not path_exists(spark, path)]:
        raise InputError(f"missing input: {', '.join(missing)}")


def require_folder(spark: SparkSession, path: str) -> None:
    if not _file_system(spark, path).isDirectory(_hadoop_path(spark, path)):
        raise InputError(f"{path} is not a folder")


def stored_bytes(spark: SparkSession, path: str) -> int:
    return (
        _file_system(spark, path)
        .getContentSummary(_hadoop_path(spark, path))
        .getLength()
    )


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size and modification time of an input, for cheap change detection."""
    status = _file_system(spark, path).getFileStatus(_hadoop_path(spark, path))
    return stored_bytes(spark, path), status.getModificationTime()


def file_identity() -> Column:
    """Return a column identifying a row's source file by qualified URI, size and modification time.

    The value does not depend on how the input path was specified. Spark pushes filters on it down
    to the file listing, so non-matching files are not read.
    """
    modified_ms = unix_millis("_metadata.file_modification_time")
    return format_string(
        "%s %d %d", "_metadata.file_path", "_metadata.file_size", modified_ms
    )


def list_data_files(spark: SparkSession, path: str) -> set[str]:
    """Return the :func:`file_identity` of a file, or of every data file under a directory."""
    require_paths(spark, path)
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return {identity for (identity,) in listing.select(file_identity()).collect()}


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _file_system(spark: SparkSession, path: str) -> JavaObject:
    return _hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())

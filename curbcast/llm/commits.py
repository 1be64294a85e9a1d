"""A manifest-based commit protocol for files written directly by tasks.

Each task attempt writes to unique staging paths, so retries and speculative execution cannot
collide. Spark keeps the output of one attempt per task. Only those files are renamed to their final
paths, and then the manifest is written. Readers use the manifest, so a run is published atomically.

Tasks access the folder through PyArrow, which supports ``file``, ``hdfs``, ``s3`` and ``gs`` URIs.
"""

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, SubTreeFileSystem
from pyspark.sql import DataFrame, SparkSession

from curbcast.llm.batches import Batches
from curbcast.llm.staging import scratch
from curbcast.sources.files import Folder
from curbcast.sources.schemas import InputError

STAGED_FILE_COLUMNS = "draft string, file string, file_bytes long, sha256 string"

_DRAFTS, _MANIFEST = "_drafts", "manifest"


class StagedFile:
    """A file being written under a temporary name."""

    def __init__(self, uri: str, name: str) -> None:
        self.size = 0
        self._names = {"draft": f"{_DRAFTS}/{name}.{uuid.uuid4().hex}", "file": name}
        self._digest = hashlib.sha256()
        folder = open_folder(uri)
        folder.create_dir(_DRAFTS)
        self._stream = folder.open_output_stream(self._names["draft"], compression=None)

    def write(self, data: bytes) -> None:
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)

    def close(self, **metrics: int) -> pa.RecordBatch:
        """Close the file and return its :func:`commit` row: ``STAGED_FILE_COLUMNS``, then ``metrics``."""
        self._stream.close()
        entry = self._names | {
            "file_bytes": self.size,
            "sha256": self._digest.hexdigest(),
        }
        return pa.RecordBatch.from_pylist([entry | metrics])


def open_folder(uri: str) -> FileSystem:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, file_system)


def folder_uri(spark: SparkSession, path: str) -> str:
    return Folder(spark, path).uri("")


def unused_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the folder's URI, raising if it contains anything but staged files from a failed run."""
    if set(Folder(spark, path).children("")) - {_DRAFTS}:
        raise FileExistsError(f"{path} is not empty")
    return folder_uri(spark, path)


def commit(staged_files: DataFrame, path: str) -> DataFrame:
    """Run the job that writes ``staged_files``, publish them, and return the manifest."""
    spark = staged_files.sparkSession
    with scratch(spark) as store:
        accepted_files = store(staged_files)
        rename = partial(_rename_staged_files, uri=folder_uri(spark, path))
        manifest = accepted_files.mapInArrow(rename, accepted_files.schema).drop(
            "draft"
        )
        manifest.write.parquet(Folder(spark, path).path(_MANIFEST))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed file, with its name, size, SHA-256 and writer metrics."""
    folder = Folder(spark, path)
    if not folder.exists(f"{_MANIFEST}/_SUCCESS"):
        raise InputError(f"{path} holds no committed files")
    return spark.read.parquet(folder.path(_MANIFEST))


def _rename_staged_files(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    folder = open_folder(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            # An earlier attempt of this task may have already renamed the file.
            if folder.get_file_info(entry["file"]).type == FileType.NotFound:
                folder.move(entry["draft"], entry["file"])
            if folder.get_file_info(entry["file"]).size != entry["file_bytes"]:
                raise FileExistsError(
                    f"another writer has created {entry['file']} in {uri}"
                )
        yield batch

"""Tests for cleanup of intermediate tables and shuffle files."""

import time
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from curbcast.llm import staging


def test_context_exit_deletes_scratch_tables_and_keeps_stored_tables(spark):
    with staging.scratch(spark) as materialize:
        scratch_df = materialize(spark.range(10))
        stored_df = staging.stored(scratch_df)
    assert not any(
        Path(urlsplit(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert stored_df.count() == 10


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).rglob("shuffle_*")
        }

    initial_files = list_shuffle_files()
    with staging.short_lived_shuffles(spark):
        result = staging.stored(spark.range(100).repartition(3))
    # Poll because Spark deletes shuffle files asynchronously.
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= initial_files
    assert result.count() == 100


def test_restores_shuffle_cleanup_config_after_failure(spark):
    with pytest.raises(ZeroDivisionError), staging.short_lived_shuffles(spark):
        raise ZeroDivisionError
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_KEY) == "false"

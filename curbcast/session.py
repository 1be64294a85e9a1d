"""Spark execution helpers for shared scratch space, checkpoints, broadcasts and partitioning."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_HEAVY_TASK = 4 * 2**20
_MAX_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
_REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which all executors share and which survives executor loss.

    ``spark.checkpoint.dir`` is required on a cluster. A local session falls back to a temporary
    directory if it is unset.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="curbcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/curbcast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it can be reused without recomputation, even after executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a join's lookup side and broadcast it if its measured size is within the limit.

    Use this when Spark's size estimate is unreliable, such as after an explode. Larger inputs use
    a sort-merge join, where adaptive query execution (AQE) splits skewed partitions.
    """
    checkpointed = materialize(df)
    size_bytes = (
        checkpointed.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(checkpointed)
        if size_bytes <= MAX_BROADCAST_BYTES
        else checkpointed.hint("merge")
    )


def repartition_for_compute(df: DataFrame, *key: str) -> DataFrame:
    """Repartition before a compute-heavy stage, by ``key`` if given and otherwise round-robin.

    AQE coalesces partitions by size, so it would pack small but expensive rows, such as series
    awaiting a model fit, into only a few tasks.
    """
    return df.repartition(estimate_partition_count(df, _BYTES_PER_HEAVY_TASK), *key)


def estimate_partition_count(df: DataFrame, bytes_per_task: int) -> int:
    """Derive a partition count from the optimizer's size estimate.

    The count is capped at the session's shuffle partitions, but is never below the default
    parallelism, so every core gets a task.
    """
    spark = df.sparkSession
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_partitions = min(
        estimated_bytes // bytes_per_task, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to up to ``folders`` partition directories concurrently.

    By default, Spark keeps one file open and first sorts all of the task's rows in memory.
    """
    previous_value = spark.conf.get(_MAX_CONCURRENT_WRITERS)
    # Add one because Spark falls back to sorting as soon as the writer limit is reached.
    spark.conf.set(_MAX_CONCURRENT_WRITERS, max(int(previous_value), folders + 1))
    try:
        yield
    finally:
        spark.conf.set(_MAX_CONCURRENT_WRITERS, previous_value)


@contextmanager
def joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip the shuffle for a join side already partitioned by some of the join keys.

    By default, Spark reshuffles on all join keys to avoid data skew. The caller must ensure that
    the data is not skewed, and the join must execute inside the block.
    """
    previous_value = spark.conf.get(_REQUIRE_ALL_CLUSTER_KEYS)
    spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS, False)
    try:
        yield
    finally:
        spark.conf.set(_REQUIRE_ALL_CLUSTER_KEYS, previous_value)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""Staging tables in the cluster's shared storage, and related helpers.

Unlike cached blocks, staging tables survive executor loss. Unlike checkpoints, they support column
pruning and give Spark accurate size statistics for join planning.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate, count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from curbcast.session import new_scratch_path, materialize, create_small_dataframe
from curbcast.sources.files import temporary_folder

MAX_BROADCAST_IDS = 1_000_000

# Keep row groups small: a row can hold an entire document, and readers buffer a full row group.
_ROW_GROUP_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def stored(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` to a staging table that is kept while downstream results may read it."""
    return _written(frame, new_scratch_path(frame.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark) as folder:
        yield lambda frame: _written(frame, f"{folder}/{next(table_ids)}")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    Use this for steps whose results are materialized, since their shuffle output is never reused.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Count a numeric table and broadcast it if small, to avoid shuffling the texts in a join."""
    return (
        broadcast(ids) if ids.count() * len(ids.columns) <= MAX_BROADCAST_IDS else ids
    )


def with_offsets(
    frame: DataFrame, order: Sequence[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight_col`` over rows sorted by ``order``.

    Rows are range-partitioned and summed within each partition. Only one total per partition is
    collected to the driver.
    """
    partitioned = frame.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_totals = dict(
        sorted(partitioned.groupBy("_range").agg(F.sum(weight_col)).collect())
    )
    partition_offsets = list(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )
    partition_offsets = create_small_dataframe(
        frame.sparkSession, partition_offsets, "_range int, _start long"
    )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("_start") + F.sum(weight_col).over(running_window) - col(weight_col)
    joined = partitioned.join(broadcast(partition_offsets), "_range")
    return joined.withColumn(output_col, offset).drop("_range", "_start")


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

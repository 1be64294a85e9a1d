"""Upserts and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching on ``key`` with null-safe equality."""
    unmatched_df = stored.alias("old").join(
        changes.alias("new"), _null_safe_join_conditions(key), "left_anti"
    )
    return unmatched_df.unionByName(changes)


def with_change_type(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    value_col: str,
    unchanged_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous_<value_col>`` and ``outcome`` (inserted/updated/unchanged) to ``after_df``.

    Rows common to both inputs can instead be passed once, as ``unchanged_df``, to skip the join.
    """
    previous_col = f"previous_{value_col}"
    joined_df = (
        after_df.alias("new")
        .join(before_df.alias("old"), _null_safe_join_conditions(key), "left")
        .select("new.*", col(f"old.{value_col}").alias(previous_col))
    )
    if unchanged_df is not None:
        joined_df = joined_df.unionByName(
            unchanged_df.withColumn(previous_col, col(value_col))
        )
    change_type = (
        when(col(previous_col).isNull(), "inserted")
        .when(col(previous_col) == col(value_col), "unchanged")
        .otherwise("updated")
    )
    return joined_df.select("*", change_type.alias("outcome"))


def _null_safe_join_conditions(key: Sequence[str]) -> list[Column]:
    return [col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key]

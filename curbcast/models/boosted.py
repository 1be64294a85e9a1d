"""A global gradient-boosted tree model shared by all series, stored as an MLlib model."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, get, greatest, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from curbcast.models.block_boosting import MAX_DEPTH, fit_in_blocks
from curbcast.models.recursive import recursive
from curbcast.operators.features import build_feature_matrix, feature_names
from curbcast.operators.histories import Forecaster
from curbcast.session import materialize
from curbcast.sources.files import Folder
from curbcast.sources.warehouse import Warehouse
from curbcast.study import DEFAULT_STUDY, LAGS, Study

MODEL_FOLDER = "boosted_model"

_BINS = 255
_MIN_ROWS_PER_LEAF = 20
# Boosting makes hundreds of passes, so tasks must be large enough to amortize scheduling overhead.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000
_TREES_PER_CHECKPOINT = 25
# At this size, per-row cost exceeds job overhead, so block training fits the same trees faster.
_MIN_ROWS_FOR_BLOCKS = 250_000
# Rows are scored in blocks whose working arrays fit in the CPU cache.
_NODES_PER_BLOCK = 40_000
_MAX_LEAF_BITS = 64


@dataclass(frozen=True)
class BoostedModel:
    """Trees that predict ``y`` from ``feature_names(lags)``. The series id is not a feature."""

    trees: GBTRegressionModel
    lags: Sequence[int] = LAGS

    @classmethod
    def fit(
        cls, features_df: DataFrame, study: Study = DEFAULT_STUDY
    ) -> BoostedModel | None:
        """Train on the full feature matrix for the study's lags; return ``None`` if it is empty."""
        lags = study.lags
        feature_cols = feature_names(lags)
        weighted_df = merge_duplicate_rows(features_df, lags)
        n_distinct, n_rows = weighted_df.agg(count("*"), F.sum("weight")).first()
        if not n_distinct:
            return None
        # MLlib pairs cached rows with their residuals by position, so row order must be
        # deterministic if a partition is recomputed after executor loss. Materialize because MLlib
        # also reads its input several times before caching, which would rerun the shuffle and sort.
        n_tasks = _estimate_training_tasks(features_df.sparkSession, n_distinct)
        train_df = materialize(
            weighted_df.repartition(n_tasks, *feature_cols).sortWithinPartitions(
                *feature_cols
            )
        )
        estimator = GBTRegressor(
            labelCol="y",
            weightCol="weight",
            maxIter=study.trees,
            maxDepth=study.tree_depth,
            maxBins=_BINS,
            # MLlib fits each tree to twice the residual, so this is a learning rate of 0.1.
            stepSize=0.05,
            minWeightFractionPerNode=min(_MIN_ROWS_PER_LEAF / n_rows, 0.25),
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=study.seed,
        )
        if n_distinct >= _MIN_ROWS_FOR_BLOCKS and study.tree_depth <= MAX_DEPTH:
            return cls(
                fit_in_blocks(estimator, train_df, feature_cols, n_distinct, n_rows),
                tuple(lags),
            )
        return cls(
            estimator.fit(train_df.select(_feature_vector(lags), "y", "weight")),
            tuple(lags),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        lags = Folder(spark, path).read_json("features.json")["lags"]
        return cls(GBTRegressionModel.load(f"{path}/trees"), tuple(lags))

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.save(f"{path}/trees")
        metadata = {
            "features": feature_names(self.lags),
            "lags": list(self.lags),
            "tree_weights": self.trees.treeWeights,
        }
        Folder(spark, path).write_json("features.json", metadata)

    def predict(
        self, features_df: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add the one-step prediction for each row of a feature matrix.

        Predictions match MLlib's up to rounding. Tasks use a vectorized leaf lookup per batch,
        which is much cheaper than building a vector and traversing every tree for each row.
        """
        trees = TreeArrays.of(self)
        feature_cols = feature_names(self.lags)

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if null_cols := [
                    name for name in feature_cols if batch[name].null_count
                ]:
                    raise ValueError(
                        f"cannot predict from a null in {', '.join(null_cols)}"
                    )
                # MLlib routes NaN to the right child at every split.
                features = np.fmin(
                    np.column_stack([batch[name] for name in feature_cols]), np.inf
                )
                yield batch.append_column(output_col, pa.array(trees.predict(features)))

        schema = StructType(
            [*features_df.schema, StructField(output_col, DoubleType())]
        )
        return features_df.mapInArrow(predict_batches, schema)


@dataclass(frozen=True)
class TreeArrays:
    """Tree nodes stored as flat arrays for vectorized, multi-step prediction within a task.

    Each leaf is its own child, so all trees can be traversed together to the maximum depth.
    Shallow trees skip traversal: one bitmask lookup per feature identifies the matching leaf.
    """

    lags: Sequence[int]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, model: BoostedModel) -> TreeArrays:
        """Parse an in-memory model's nodes from MLlib's debug string, which has full precision."""
        weights = model.trees.treeWeights
        roots = []
        nodes = []
        children = []
        pending_splits = []
        for line in model.trees.toDebugString.splitlines()[1:]:
            node = len(nodes)
            match line.rstrip(")").split():
                case ["Tree", *_]:
                    roots.append(node)
                case ["If", "(feature", feature, "<=", threshold]:
                    nodes.append((int(feature), float(threshold), math.nan))
                    children.append([node + 1])
                    pending_splits.append(node)
                case ["Else", *_]:
                    children[pending_splits.pop()].append(node)
                case ["Predict:", value]:
                    nodes.append((0, math.nan, float(value) * weights[len(roots) - 1]))
                    children.append([node, node])
                case _:
                    raise ValueError(
                        f"neither a leaf nor a split at a threshold: {line.strip()}"
                    )
        feature, threshold, value = map(np.array, zip(*nodes))
        return cls(
            model.lags, np.array(roots), feature, threshold, np.ravel(children), value
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeArrays:
        """Load the nodes of a saved :class:`BoostedModel`; tree depth bounds the node count."""
        metadata = Folder(spark, path).read_json("features.json")
        nodes = (
            spark.read.parquet(f"{path}/trees/data")
            .select("treeID", "nodeData.*")
            .select(
                col("treeID").alias("tree"),
                "id",
                "prediction",
                greatest("split.featureIndex", lit(0)).alias("feature"),
                get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
                greatest("leftChild", "id").alias("left"),
                greatest("rightChild", "id").alias("right"),
            )
            .toArrow()
            .to_pandas()
            .sort_values(["tree", "id"])
        )
        tree_ids = nodes["tree"].to_numpy()
        roots = np.flatnonzero(nodes["id"] == 0)
        return cls(
            lags=tuple(metadata["lags"]),
            roots=roots,
            feature=nodes["feature"].to_numpy(dtype=np.intp),
            threshold=nodes["threshold"].to_numpy(dtype=float),
            children=(
                nodes[["left", "right"]].to_numpy() + roots[tree_ids, None]
            ).ravel(),
            value=nodes["prediction"].to_numpy()
            * np.array(metadata["tree_weights"])[tree_ids],
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        n_blocks = max(1, math.ceil(len(features) * len(self.roots) / _NODES_PER_BLOCK))
        predict_fn = (
            self._look_up if 2**self._depth <= _MAX_LEAF_BITS else self._descend
        )
        return np.concatenate(
            [predict_fn(block) for block in np.array_split(features, n_blocks)]
        )

    @cached_property
    def _depth(self) -> int:
        child_pairs = self.children.reshape(-1, 2)
        level = self.roots
        depth = 0
        while len(split_nodes := level[child_pairs[level, 0] != level]):
            level = child_pairs[split_nodes].ravel()
            depth = depth + 1
        return depth

    @cached_property
    def _leaf_tables(self) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Leaf values indexed by tree and leaf, plus each feature's thresholds and bitmask table.

        Each table has one row per bin between thresholds, holding each tree's reachable leaves.
        """
        child_pairs = self.children.reshape(-1, 2)
        n_trees = len(self.roots)
        n_leaves = 2**self._depth
        is_split = child_pairs[:, 0] != np.arange(len(child_pairs))
        full_mask = 2**n_leaves - 1
        values, tables = np.zeros((n_trees, n_leaves)), []
        for feature in range(self.feature.max() + 1):
            thresholds = np.unique(self.threshold[is_split & (self.feature == feature)])
            shape = len(thresholds) + 1, n_trees
            tables.append(
                (thresholds, np.full(shape, full_mask, np.min_scalar_type(full_mask)))
            )
        stack = [(tree, root, 0, n_leaves) for tree, root in enumerate(self.roots)]
        while stack:
            tree, node, offset, width = stack.pop()
            (thresholds, table), (left, right) = (
                tables[self.feature[node]],
                child_pairs[node],
            )
            if is_split[node]:
                first_right_bin = thresholds.searchsorted(self.threshold[node]) + 1
                half = width // 2
                left_mask = (2**half - 1) << offset
                table[first_right_bin:, tree] &= full_mask - left_mask
                table[:first_right_bin, tree] &= full_mask - (left_mask << half)
                stack += [
                    (tree, left, offset, half),
                    (tree, right, offset + half, half),
                ]
            else:
                # A leaf shallower than the maximum depth keeps only the first bit of its range.
                table[:, tree] &= full_mask - ((2**width - 2) << offset)
                values[tree, offset] = self.value[node]
        return values, tables

    def _look_up(self, features: np.ndarray) -> np.ndarray:
        values, tables = self._leaf_tables
        # Map NaN to -inf: it exceeds no threshold, but searchsorted would place it last.
        columns = np.fmax(features.T, -np.inf)
        leaf_masks = (
            table.take(thresholds.searchsorted(column), axis=0)
            for column, (thresholds, table) in zip(columns, tables)
        )
        leaf = np.bitwise_count(reduce(np.bitwise_and, leaf_masks) - 1)
        return values.take(leaf + np.arange(0, values.size, values.shape[1])).sum(
            axis=1
        )

    def _descend(self, features: np.ndarray) -> np.ndarray:
        row_offsets = features.shape[1] * np.arange(len(features))[:, None]
        node = self.roots
        for _ in range(max(1, self._depth)):
            feature_values = features.take(row_offsets + self.feature.take(node))
            node = self.children.take(
                2 * node + (feature_values > self.threshold.take(node))
            )
        return self.value.take(node).sum(axis=1)


def train_forecaster(
    dense_df: DataFrame, warehouse: Warehouse, study: Study, name: str = MODEL_FOLDER
) -> Forecaster:
    """Fit on gap-free histories, save the model, and return its recursive forecaster.

    If there are no training rows, no model is saved and the forecaster returns nulls.
    """
    spark = dense_df.sparkSession
    model = BoostedModel.fit(build_feature_matrix(dense_df, study.lags), study)
    if model is None:
        return lambda horizon: lit(None).cast("array<double>")
    with warehouse.replacing(name) as path:
        model.save(spark, path)
    return recursive(TreeArrays.load(spark, warehouse.path(name)))


def merge_duplicate_rows(
    features_df: DataFrame, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Merge rows with identical features into one with their mean ``y`` and count as ``weight``.

    Merging does not change how squared loss ranks splits. Count features repeat often, so each of
    the hundreds of training passes reads far fewer rows than the full feature matrix.
    """
    grouped = features_df.groupBy(*feature_names(lags))
    return materialize(grouped.agg(avg("y").alias("y"), count("*").alias("weight")))


def _feature_vector(lags: Sequence[int]) -> Column:
    return array_to_vector(array(*feature_names(lags))).alias("features")


def _estimate_training_tasks(spark: SparkSession, rows: int) -> int:
    concurrent_tasks = min(
        math.ceil(rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(concurrent_tasks, math.ceil(rows / _MAX_ROWS_PER_TASK))

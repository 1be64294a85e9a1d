"""Block-based training of MLlib's ``GBTRegressor`` for large feature matrices.

Boosting scans every row once per tree level. MLlib caches several JVM objects per row, which are
slow to scan and quickly exceed executor memory. This module caches blocks of arrays with one byte
per feature value instead. Each level is still one job: tasks aggregate their rows into histograms,
whose size is independent of the row count, and splits are chosen from the merged histograms.

Thresholds, gains and leaf values follow MLlib's rules, so the model is the same up to rounding.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from curbcast.session import get_shared_dir, create_small_dataframe
from curbcast.sources.files import temporary_folder

# Bin indices and leaf IDs must each fit in one byte.
MAX_DEPTH = 8
_BYTE_VALUES = 256

_BATCHES_PER_BLOCK = 8
_MIN_ROWS_PER_TASK = 750_000
_MAX_ROWS_PER_TASK = 10_000_000
_HISTOGRAMS_PER_MERGE = 100
# Reapplying a few recent trees on every pass is cheaper than caching residuals after each tree.
_TREES_PER_CACHE = 5

_NODE_COLUMNS = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class _Node:
    """A tree node with its total weight, weighted target sum and optional split.

    Rows in bins up to and including ``last_bin`` go to the ``left`` child and keep their ``leaf`` ID.
    """

    leaf: int
    weight: float
    total: float
    feature: int = -1
    last_bin: int = -1
    gain: float = -1.0
    left: int = -1
    right: int = -1

    @property
    def mean(self) -> float:
        return self.total / self.weight


@dataclass
class _Tree:
    """A regression tree with ensemble weight ``factor``, storing parents before children."""

    factor: float
    nodes: list[_Node] = field(default_factory=list)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(bins.shape[1], np.uint8)
        for node in self.nodes:
            if node.feature >= 0:
                goes_right = (leaf_ids == node.leaf) & (
                    bins[node.feature] > node.last_bin
                )
                leaf_ids += goes_right.view(np.uint8) * (
                    self.nodes[node.right].leaf - node.leaf
                )
        return leaf_ids

    def predict(self, bins: np.ndarray) -> np.ndarray:
        leaf_values = np.zeros(_BYTE_VALUES)
        for node in self.nodes:
            leaf_values[node.leaf] = self.factor * node.mean
        return leaf_values.take(self.leaves(bins), mode="wrap")

    def split(
        self, node: _Node, histogram: np.ndarray, min_weight: float
    ) -> list[_Node]:
        """Apply the split with the largest variance reduction, if any, and return the children.

        Ties go to the first candidate split.
        """
        # Histogram subtraction can leave rounding errors in empty bins.
        left = np.where(histogram[0] > 0, histogram, 0).cumsum(axis=-1)
        right = left[..., -1:] - left
        with np.errstate(all="ignore"):
            mean_diff = left[1] / left[0] - right[1] / right[0]
            gains = left[0] * right[0] * np.square(mean_diff / node.weight)
        gains[np.minimum(left[0], right[0]) < max(min_weight, 1)] = 0
        feature, last_bin = divmod(int(gains.argmax()), _BYTE_VALUES)
        if not gains[feature, last_bin] > 0:
            return []
        node.feature, node.last_bin, node.gain = (
            feature,
            last_bin,
            float(gains[feature, last_bin]),
        )
        node.left, node.right = len(self.nodes), len(self.nodes) + 1
        self.nodes.append(_Node(node.leaf, *left[:, feature, last_bin].tolist()))
        self.nodes.append(_Node(node.right // 2, *right[:, feature, last_bin].tolist()))
        return self.nodes[-2:]


class _Block(NamedTuple):
    """A columnar block of training rows; ``bins`` has shape (features, rows)."""

    bins: np.ndarray
    weight: np.ndarray
    residual: np.ndarray

    def after(self, trees: Sequence[_Tree]) -> _Block:
        predictions = (tree.predict(self.bins) for tree in trees)
        return self._replace(residual=reduce(operator.sub, predictions, self.residual))

    def weights_by_bin(self) -> np.ndarray:
        return np.array(
            [np.bincount(bins, self.weight, _BYTE_VALUES) for bins in self.bins]
        )

    def residuals_by_bin(self, pending_trees: Sequence[_Tree]) -> np.ndarray:
        weighted_residuals = self.weight * self.after(pending_trees).residual
        return np.array(
            [np.bincount(bins, weighted_residuals, _BYTE_VALUES) for bins in self.bins]
        )

    def histograms(
        self, pending_trees: Sequence[_Tree], tree: _Tree, leaves: list[int]
    ) -> np.ndarray:
        """Sum weights and weighted residuals by feature and bin for each of ``leaves``."""
        leaf_ids = tree.leaves(self.bins)
        leaf_offsets = np.zeros(_BYTE_VALUES, np.intp)
        leaf_offsets[leaves] = _BYTE_VALUES * np.arange(len(leaves))
        rows = np.flatnonzero(
            reduce(operator.or_, (leaf_ids == leaf for leaf in leaves))
        )
        block = _Block(
            *(array.take(rows, axis=-1, mode="wrap") for array in self)
        ).after(pending_trees)
        weight = block.weight.astype(float)
        offsets = leaf_offsets[leaf_ids[rows]]
        weighted_residuals = weight * block.residual
        size = _BYTE_VALUES * len(leaves)
        sums = []
        for bins in block.bins:
            indices = offsets + bins
            sums.append(
                [
                    np.bincount(indices, weight, size),
                    np.bincount(indices, weighted_residuals, size),
                ]
            )
        return np.reshape(sums, (-1, 2, len(leaves), _BYTE_VALUES)).swapaxes(0, 2)


# Cache blocks as plain tuples to avoid deserialising the class with each block on every pass.
_Arrays = tuple[np.ndarray, ...]


def fit_in_blocks(
    learner: GBTRegressor,
    rows: DataFrame,
    features: Sequence[str],
    row_count: int,
    total_weight: int,
) -> GBTRegressionModel:
    """Fit a model with the parameters of ``learner``, using squared loss and no subsampling.

    ``rows`` must have ``row_count`` rows, a column for each of ``features``, and positive integer
    weights that sum to ``total_weight``.
    """
    thresholds = _find_split_thresholds(
        learner, rows, features, row_count, total_weight
    )
    trees = _boost(
        learner, _build_blocks(learner, rows, features, thresholds, row_count)
    )
    return _to_mllib_model(rows.sparkSession, learner, trees, thresholds)


def _find_split_thresholds(
    learner: GBTRegressor,
    rows: DataFrame,
    features: Sequence[str],
    row_count: int,
    total_weight: int,
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from the same sample that MLlib draws.

    Only the JVM's RDD sampler reproduces that sample, which has about ``maxBins`` squared rows.
    """
    spark = rows.sparkSession
    num_bins = min(learner.getMaxBins(), row_count)
    fraction = min(max(num_bins**2, 10_000) / row_count, 1.0)
    if fraction < 1:
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            learner.getSeed()
        ).nextInt()
        sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, seed)
        rows = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
        )
    sample = rows.toArrow()
    weights = sample[learner.getWeightCol()].to_numpy()
    return [
        _weighted_bin_edges(
            sample[name].to_numpy(), weights, fraction * total_weight, num_bins
        )
        for name in features
    ]


def _weighted_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split ``values`` into equal-weight bins.

    The value 0 is weighted as ``expected_weight`` minus the total weight of the nonzero values.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    distinct, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    edges, target = [], expected_weight / num_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target) < abs(next_weight - target):
            edges.append(midpoint)
            target += expected_weight / num_bins
    return np.array(edges)


def _build_blocks(
    learner: GBTRegressor,
    rows: DataFrame,
    features: Sequence[str],
    thresholds: list[np.ndarray],
    row_count: int,
) -> RDD[_Arrays]:
    """Bin rows into blocks, in balanced partitions large enough to amortise task scheduling."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, weight, y = (
                np.asarray_chkfinite(column, float) for column in batch.columns
            )
            bins = np.array([*map(np.searchsorted, thresholds, values)], np.uint8)
            yield pa.record_batch(
                [[array.tobytes()] for array in (bins, weight, y)], _Block._fields
            )

    def unpack_blocks(packed_rows: Iterator[Row]) -> Iterator[_Arrays]:
        while batches := list(islice(packed_rows, _BATCHES_PER_BLOCK)):
            bins, *float_columns = zip(*batches)
            bins = [
                np.frombuffer(buffer, np.uint8).reshape(len(features), -1)
                for buffer in bins
            ]
            weight, y = (np.frombuffer(b"".join(buffers)) for buffers in float_columns)
            yield np.hstack(bins), weight.astype(
                np.min_scalar_type(int(weight.max()))
            ), y

    spark = rows.sparkSession
    get_shared_dir(spark)
    cores = spark.sparkContext.defaultParallelism
    max_partitions = cores * math.ceil(row_count / (cores * _MAX_ROWS_PER_TASK))
    return (
        rows.select(*features, learner.getWeightCol(), learner.getLabelCol())
        .mapInArrow(
            pack_batches, ", ".join(f"{name} binary" for name in _Block._fields)
        )
        .repartition(min(math.ceil(row_count / _MIN_ROWS_PER_TASK), max_partitions))
        .rdd.mapPartitions(unpack_blocks)
    )


def _boost(learner: GBTRegressor, blocks: RDD[_Arrays]) -> list[_Tree]:
    trees = []
    pending_trees = []
    cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    try:
        weights = _aggregate_blocks(blocks, _Block.weights_by_bin)
        for iteration in range(learner.getMaxIter()):
            if len(pending_trees) == _TREES_PER_CACHE:
                blocks, pending_trees = _apply_trees(blocks, pending_trees), []
                cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                if iteration % learner.getCheckpointInterval() < _TREES_PER_CACHE:
                    blocks.checkpoint()
            trees.append(
                _grow_tree(learner, blocks, weights, pending_trees, is_first=not trees)
            )
            pending_trees.append(trees[-1])
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _grow_tree(
    learner: GBTRegressor,
    blocks: RDD[_Arrays],
    weights: np.ndarray,
    pending_trees: list[_Tree],
    is_first: bool,
) -> _Tree:
    """Fit a tree to the residuals in ``blocks`` after applying ``pending_trees``.

    Uses histogram subtraction: only the child with the smaller weight is aggregated, and its
    histogram is subtracted from the parent's to get the sibling's.
    """
    # The first tree fits y; later trees fit the negative loss gradient, which is twice the residual.
    tree = _Tree(1.0 if is_first else learner.getStepSize())
    scale = np.reshape([1, 1 if is_first else 2], (2, 1, 1))
    root_hist = scale * [
        weights,
        _aggregate_blocks(blocks, _Block.residuals_by_bin, pending_trees),
    ]
    root = _Node(0, *root_hist[:, 0].sum(axis=-1).tolist())
    tree.nodes.append(root)
    level, min_weight = [
        (root, root_hist)
    ], learner.getMinWeightFractionPerNode() * root.weight
    for remaining_levels in reversed(range(learner.getMaxDepth())):
        splits = [
            (*sorted(children, key=lambda child: child.weight), histogram)
            for node, histogram in level
            if (children := tree.split(node, histogram, min_weight))
        ]
        if not splits or not remaining_levels:
            break
        level, leaves = [], [smaller_child.leaf for smaller_child, *_ in splits]
        child_hists = scale * _aggregate_blocks(
            blocks, _Block.histograms, pending_trees, tree, leaves
        )
        for (smaller_child, larger_child, parent_hist), child_hist in zip(
            splits, child_hists
        ):
            level += [
                (smaller_child, child_hist),
                (larger_child, parent_hist - child_hist),
            ]
    return tree


def _apply_trees(blocks: RDD[_Arrays], trees: list[_Tree]) -> RDD[_Arrays]:
    return blocks.map(lambda arrays: tuple(_Block(*arrays).after(trees)))


def _aggregate_blocks(
    blocks: RDD[_Arrays], aggregate_fn: Callable[..., np.ndarray], *args
) -> np.ndarray:
    reduce_depth = 1 + int(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE))
    partial_sums = blocks.map(lambda arrays: aggregate_fn(_Block(*arrays), *args))
    return partial_sums.treeReduce(operator.add, reduce_depth)


def _to_mllib_model(
    spark: SparkSession,
    learner: GBTRegressor,
    trees: list[_Tree],
    thresholds: list[np.ndarray],
) -> GBTRegressionModel:
    """Write the trees in MLlib's saved model format and load them as a model.

    Impurities are set to NaN because prediction does not use them.
    """

    def build_metadata(model_type: str, **extra_fields: int) -> str:
        param_map = {
            param.name: value for param, value in learner.extractParamMap().items()
        }
        metadata = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": learner.uid,
            "paramMap": param_map if model_type == "GBT" else {},
            "defaultParamMap": {},
        }
        return json.dumps(metadata | extra_fields)

    def build_node_record(node_id: int, node: _Node) -> tuple:
        threshold = (
            [thresholds[node.feature][node.last_bin]] if node.feature >= 0 else []
        )
        stats = (
            node.mean,
            math.nan,
            [node.weight, node.total, math.nan],
            int(node.weight),
        )
        return (
            node_id,
            *stats,
            node.gain,
            node.left,
            node.right,
            (node.feature, threshold, -1),
        )

    nodes = [
        (k, build_node_record(*node))
        for k, tree in enumerate(trees)
        for node in enumerate(tree.nodes)
    ]
    trees_metadata = [
        (k, build_metadata("DecisionTree"), tree.factor) for k, tree in enumerate(trees)
    ]
    model_metadata = build_metadata(
        "GBT", numFeatures=len(thresholds), numTrees=len(trees)
    )
    with temporary_folder(spark) as path:
        for name, records, schema, file_format in (
            ("data", nodes, _NODE_COLUMNS, "parquet"),
            (
                "treesMetadata",
                trees_metadata,
                "_1 int, _2 string, _3 double",
                "parquet",
            ),
            ("metadata", [(model_metadata,)], "value string", "text"),
        ):
            create_small_dataframe(spark, records, schema).coalesce(1).write.save(
                f"{path}/{name}", file_format
            )
        return GBTRegressionModel.load(path)

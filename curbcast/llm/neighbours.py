"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Based on Liao, Lopez and Leutenegger (2001), *High Dimensional Similarity Search with Space Filling
Curves*. For each curve, the vectors are projected to a few dimensions, shifted and sorted by
Hilbert key. A query's candidates are the rows within a window around its position on any curve.
They are reranked by exact score and merged.

The distance between true neighbours on a curve depends on the data, so the window is estimated
empirically. It is narrow for vectors of low intrinsic dimension, and covers a large fraction of the
rows for isotropic noise.

Each curve needs its own shuffled copy of the vectors. Curves are therefore searched in small
batches, so that disk usage does not grow with the number of curves.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    hypot,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from curbcast.llm.batches import Batches, group_batches_by_key, to_binary
from curbcast.llm.hilbert import hilbert_keys, squash_to_unit_interval
from curbcast.llm.staging import scratch, short_lived_shuffles, stored, with_offsets
from curbcast.session import create_small_dataframe

log = logging.getLogger(__name__)

_PROJECTION_DIMS = 12
_MAX_SHIFT = 0.25
_QUERY_BATCH_SIZE = 32
_MIN_BLOCK_ROWS = 2048
_MAX_BLOCK_VALUES = 2**22
_SCORES_SCHEMA = "query_id long, vec_id long, score double"
_RANKS_SCHEMA = "query_id long, rank int, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    n_curves: int = 8,
    recall: float = 0.95,
    window: int | None = None,
    sample_rows: int = 4096,
    sample_queries: int = 256,
    block_rows: int | None = None,
    curves_at_once: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Every row is indexed; only the grid scale is
    fitted on a sample of ``sample_rows``. If ``window`` (rows on either side) is omitted, it is set
    to the smallest value that achieves ``recall`` against a brute-force search for
    ``sample_queries`` queries. ``block_rows`` (rows held in memory at a time) and
    ``curves_at_once`` never change the result.

    Scores are double-precision inner products, ties go to the smaller id, and a query never matches
    its own id. Rows are excluded if their id is null or their vector is null, zero or contains a
    null or non-finite value. Short vectors are zero-padded. Rows are deduplicated by id, keeping
    the minimum vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    top_k = create_small_dataframe(spark, [], _RANKS_SCHEMA)
    with scratch(spark) as store, short_lived_shuffles(spark):
        queries = store(_clean_vectors(queries))
        # Deduplicate queries by vector, since identical vectors would probe the same blocks.
        unique_queries = store(
            queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
        )
        with scratch(spark) as temp_store:
            rows = temp_store(_clean_vectors(vectors))
            if rows.isEmpty() or unique_queries.isEmpty():
                return top_k
            curves = _CurveProjections(rows, n_curves, sample_rows, seed)
            keys = temp_store(
                curves.keys(rows, is_row=1).union(curves.keys(unique_queries, is_row=0))
            )
            positions = temp_store(_keys_to_positions(keys, curves.n_rows))
            if window is None:
                sample = _sample_vectors(unique_queries, sample_queries, seed)
                window = _estimate_window_for_recall(
                    recall,
                    _find_exact_neighbours(rows, sample, k, curves.size),
                    positions,
                )
                log.info(
                    "a window of %d in %d rows has recall %.2f",
                    window,
                    curves.n_rows,
                    recall,
                )
            index = store(_build_index(rows, unique_queries, positions))

        window = max(window, k + 1)
        block_rows = block_rows or _rows_per_block(window, curves.size)
        search = partial(_search_blocks, k=k + 1, size=curves.size)
        for start in range(0, n_curves, curves_at_once):
            curve_batch = range(n_curves)[start : start + curves_at_once]
            blocks = _build_blocks(
                index, curve_batch, window, block_rows, curves.n_rows
            )
            scores = blocks.mapInArrow(search, _SCORES_SCHEMA).union(top_k.drop("rank"))
            top_k = store(_rank_top_k(scores, k + 1))

        query_mapping = queries.toDF("query_id", "vector").join(
            unique_queries.toDF("vector", "asker"), "vector"
        )
        results = query_mapping.join(
            top_k.withColumnRenamed("query_id", "asker"), "asker"
        )
        return stored(_rank_top_k(results.filter("query_id != vec_id"), k))


class _CurveProjections:
    """Random projections and grid shifts, one of each per curve."""

    def __init__(
        self, rows: DataFrame, n_curves: int, sample_rows: int, seed: int
    ) -> None:
        norm = aggregate("vector", lit(0.0), lambda acc, value: hypot(acc, value))
        stats = rows.agg(count("*"), F.max(F.size("vector")), F.max(norm))
        self.n_rows, self.size, self.max_norm = stats.first()

        rng = np.random.default_rng(seed)
        self.directions = np.linalg.qr(
            rng.standard_normal((n_curves, self.size + 1, _PROJECTION_DIMS))
        ).Q
        sample = _to_padded_matrix(
            _sample_vectors(rows, sample_rows, seed)["vector"], self.size
        )
        projected = self._on_sphere(sample, is_row=1) @ self.directions
        self.centres = projected.mean(axis=1, keepdims=True)
        self.scales = projected.std(axis=1, keepdims=True) + 1e-12
        self.shifts = rng.uniform(0, _MAX_SHIFT, self.centres.shape)

    def keys(self, vectors: DataFrame, is_row: int) -> DataFrame:
        def compute_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = self._on_sphere(
                    _to_padded_matrix(batch["vector"], self.size), is_row
                )
                points = squash_to_unit_interval(
                    (points @ self.directions - self.centres) / self.scales
                )
                for curve, shifted in enumerate(
                    (points + self.shifts) / (1 + _MAX_SHIFT)
                ):
                    columns = [
                        batch["vec_id"],
                        np.full(len(batch), curve),
                        hilbert_keys(shifted),
                    ]
                    yield pa.record_batch(columns, ["vec_id", "curve", "key"])

        keys = vectors.mapInArrow(compute_keys, "vec_id long, curve long, key long")
        return keys.withColumn("is_row", lit(is_row))

    def _on_sphere(self, vectors: np.ndarray, is_row: int) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them and adding one dimension.

        This reduces maximum inner product search to nearest neighbour search.
        """
        if is_row:
            vectors = vectors / self.max_norm
        else:
            vectors = vectors / np.hypot.reduce(
                vectors, axis=1, keepdims=True, initial=1e-300
            )
        extra_dim = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0))
        return np.column_stack([vectors, extra_dim])


class _Block:
    """Consecutive rows on a curve, scored against the queries whose windows overlap them."""

    def __init__(self, rows: pa.RecordBatch, size: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.places = rows["first"].to_numpy()
        self.vectors = _to_padded_matrix(rows["vector"], size)
        self.rough = (self.vectors / np.abs(self.vectors).max()).astype(np.float32)
        # Score duplicate vectors only once, so that rounding error cannot break their tie.
        vector_bytes = to_binary(self.vectors.ravel(), size * np.arange(len(rows) + 1))
        self.first_copy = pc.index_in(vector_bytes, vector_bytes).to_numpy()

    def best(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            query_vecs = _to_padded_matrix(batch["vector"], self.vectors.shape[1])
            first = batch["first"].to_numpy()
            last = batch["last"].to_numpy()
            starts, stops = np.searchsorted(self.places, [first, last + 1])
            candidates = self._contenders(query_vecs, starts, stops, k)
            in_window = (candidates >= starts[:, None]) & (candidates < stops[:, None])
            distinct, inverse = np.unique(
                self.first_copy[candidates], return_inverse=True
            )
            scores = np.where(
                in_window, (query_vecs @ self.vectors[distinct].T)[:, inverse], -np.inf
            )

            query_idx, candidate_idx = np.nonzero(
                _top_k_mask(scores, min(k, len(candidates))) & in_window
            )
            # Sum sequentially so that a pair gets the same score in every block it appears in.
            exact_scores = (
                query_vecs[query_idx] * self.vectors[candidates[candidate_idx]]
            ).cumsum(axis=1)[:, -1]
            columns = [
                batch["vec_id"].take(query_idx),
                self.ids[candidates[candidate_idx]],
                exact_scores,
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _contenders(
        self, queries: np.ndarray, starts: np.ndarray, stops: np.ndarray, k: int
    ) -> np.ndarray:
        """Return indices of rows that may be in the top ``k`` of any query's window, sorted by id.

        Other rows are pruned using single-precision scores. The margin covers the rounding error,
        so no top-``k`` row is dropped.
        """
        queries = queries / np.abs(queries).max(axis=1, keepdims=True, initial=1e-300)
        margins = (
            (queries.shape[1] + 4)
            * np.finfo(np.float32).eps
            * (np.abs(queries).sum(axis=1) + 1)
        )
        offset = starts.min()
        products = queries.astype(np.float32) @ self.rough[offset : stops.max()].T
        is_candidate = np.zeros(products.shape[1], bool)
        for scores, start, stop, margin in zip(
            products, starts - offset, stops - offset, margins
        ):
            kth_score = (
                np.partition(scores[start:stop], -k)[-k]
                if stop - start > k
                else -np.inf
            )
            is_candidate[start:stop] |= scores[start:stop] >= np.float32(
                kth_score - margin
            )
        rows = offset + np.flatnonzero(is_candidate)
        return rows[np.argsort(self.ids[rows])]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("vector"))


def _sample_vectors(vectors: DataFrame, n_rows: int, seed: int) -> pa.RecordBatch:
    sample = vectors.orderBy(xxhash64("vec_id", lit(seed))).limit(n_rows)
    return pa.concat_batches(_with_zero_window_bounds(sample).toArrow().to_batches())


def _with_zero_window_bounds(vectors: DataFrame) -> DataFrame:
    return vectors.withColumns({"first": lit(0), "last": lit(0)})


def _keys_to_positions(keys: DataFrame, n_rows: int) -> DataFrame:
    """Replace each ``key`` with its position: the number of indexed rows before it on its curve."""
    positions = with_offsets(
        keys, ["curve", "key", "is_row", "vec_id"], "is_row", "place"
    )
    return positions.withColumn("place", col("place") - col("curve") * n_rows).drop(
        "key"
    )


def _find_exact_neighbours(
    rows: DataFrame, queries: pa.RecordBatch, k: int, size: int
) -> DataFrame:
    """Find the exact neighbours of a few queries with one brute-force scan of all rows."""

    def search(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Block(batch, size).best(queries, k + 1)

    return _rank_top_k(
        _with_zero_window_bounds(rows)
        .mapInArrow(search, _SCORES_SCHEMA)
        .filter("query_id != vec_id"),
        k,
    )


def _estimate_window_for_recall(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest window that achieves ``recall`` on the sampled ground truth.

    A true neighbour counts as retrieved if it falls within the window on at least one curve.
    """
    query_positions = positions.filter("is_row = 0").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    pairs = query_positions.join(broadcast(ground_truth), "query_id")
    pairs = positions.filter("is_row = 1").join(broadcast(pairs), ["vec_id", "curve"])
    min_distance = F.min(F.abs(col("place") - col("origin"))).alias("distance")
    distances = (
        pairs.groupBy("query_id", "vec_id").agg(min_distance).toArrow()["distance"]
    )
    return int(np.quantile(distances, recall, method="higher")) if len(distances) else 0


def _build_index(
    rows: DataFrame, queries: DataFrame, positions: DataFrame
) -> DataFrame:
    """Build one entry per row and per query, with its positions on all curves in ``places``."""
    by_curve = sort_array(collect_list(struct("curve", "place")))
    positions = positions.groupBy("vec_id", "is_row").agg(
        by_curve["place"].alias("places")
    )
    entries = rows.withColumn("is_row", lit(1)).unionByName(
        queries.withColumn("is_row", lit(0))
    )
    return entries.join(positions, ["vec_id", "is_row"])


def _rows_per_block(window: int, size: int) -> int:
    """Size blocks to a full window, memory permitting, so a query probes two blocks per curve."""
    return min(max(2 * window, _MIN_BLOCK_ROWS), _MAX_BLOCK_VALUES // size + 1)


def _build_blocks(
    index: DataFrame, curves: range, window: int, block_rows: int, n_rows: int
) -> DataFrame:
    """Partition curves into blocks of rows, each followed by queries whose windows overlap it."""
    curve_positions = posexplode(F.slice("places", curves.start + 1, len(curves)))
    entries = index.select(
        "vec_id", "vector", "is_row", curve_positions.alias("curve", "place")
    )
    position = col("place")
    radius = when(col("is_row") == 0, window).otherwise(0)
    entries = entries.withColumn("first", greatest(position - radius, lit(0)))
    entries = entries.withColumn("last", least(position + radius, lit(n_rows - 1)))

    blocks_per_curve = -(-n_rows // block_rows)
    block_indices = explode(
        expr(f"sequence(first div {block_rows}, last div {block_rows})")
    )
    block_id = (col("curve") * blocks_per_curve + col("stretch")).cast("int")
    entries = entries.withColumn("stretch", block_indices).withColumn("block", block_id)
    entries = entries.drop("curve", "place", "stretch")
    n_partitions = len(curves) * min(blocks_per_curve, n_rows // _MIN_BLOCK_ROWS + 1)
    entries = entries.repartitionById(n_partitions, "block")
    return entries.sortWithinPartitions("block", desc("is_row"), "first")


def _search_blocks(batches: Batches, k: int, size: int) -> Iterator[pa.RecordBatch]:
    for (_, is_row), entries in group_batches_by_key(batches, "block", "is_row"):
        if is_row:
            block = _Block(pa.concat_batches(list(entries)), size)
        else:
            for queries in entries:
                yield from block.best(queries, k)


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates for each query, deduplicating repeated pairs."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest scores in each row, breaking ties by lowest index."""
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


def _to_padded_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``size`` values."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=size)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :size]

"""Connected components of an edge table.

Each iteration links every node to its smallest neighbour and halves the paths to the roots, as in
Liu and Tarjan (2019), *Simple Concurrent Labeling Algorithms for Connected Components*. The number
of edges never grows. High-degree nodes are not a bottleneck: minima are aggregated before the
shuffle, and joins read materialised tables, so adaptive execution can split skewed partitions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from curbcast.llm.batches import Batches
from curbcast.llm.staging import scratch, stored


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Compute the connected components of a two-column edge table.

    Returns ``node`` and ``component``, the smallest node reachable from it. The smallest node of
    each component has no row of its own. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored.
    """
    with scratch(edges.sparkSession) as store:
        current_edges = store(
            edges.select(*_orient_edge(*edges.columns)).filter("node != smaller")
        )
        n_partitions = 1 + current_edges.count() // edges_per_task
        contract = partial(_contract_edges, max_edges=edges_per_task)
        while True:
            current_edges = store(
                current_edges.coalesce(n_partitions).mapInArrow(
                    contract, current_edges.schema
                )
            )
            parents = store(
                current_edges.groupBy("node").agg(F.min("smaller").alias("parent"))
            )
            joined = current_edges.join(parents, "node")
            joined = store(
                joined.join(parents.toDF("smaller", "beyond"), "smaller", "left")
            )
            if joined.filter("smaller != parent OR beyond IS NOT NULL").isEmpty():
                return stored(parents.toDF("node", "component"))

            is_parent_edge = col("smaller") == col("parent")
            src = when(is_parent_edge, col("node")).otherwise(col("parent"))
            current_edges = joined.select(
                *_orient_edge(src, coalesce("beyond", "smaller"))
            )


def _orient_edge(src: Column | str, dst: Column | str) -> list[Column]:
    return [greatest(src, dst).alias("node"), least(src, dst).alias("smaller")]


def _contract_edges(batches: Batches, max_edges: int) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges into star graphs to reduce global iterations."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_edges:
            yield _to_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.concat_batches(buffer))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.asarray(pa.concat_arrays(edges.columns)), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[roots[is_leaf]]], schema=edges.schema)

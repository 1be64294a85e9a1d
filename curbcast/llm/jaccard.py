"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

1. Deduplicate identical shingle sets by fingerprint.
2. Assign the distinct sets to blocks (see ``blocking``) and split those into tiles of bounded size.
3. Index each tile as an R-tree, self-join it and verify the candidate pairs.
4. In multi-tile blocks, probe the other tiles' trees with each member.

When only clusters are needed, pairs already known to be connected are skipped. In step 3 a few
sampled members (``scouts``) probe every tile of their block, which connects nearly all of a large
group of near-duplicates. Only members outside the block's largest cluster are probes in step 4, so
the work for such a group is linear. No edge that would merge two clusters is missed.

A null text or one without words has an empty shingle set and matches nothing. Rows with a null id
are excluded. Rows that share an id count as one document, with the edges of all its texts. Other
columns are ignored, and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from curbcast.llm import blocking
from curbcast.llm.batches import (
    Batches,
    from_binary,
    group_batches_by_key,
    split_batches,
    to_binary,
)
from curbcast.llm.components import connected_components
from curbcast.llm.count_tree import CountTree, is_similar
from curbcast.llm.shingles import shingle_sets
from curbcast.llm.staging import Store, broadcast_if_small, scratch, stored
from curbcast.llm.texts import sanitise_text
from curbcast.session import repartition_for_compute

_VERIFY_BATCH_SIZE = 64
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two documents match if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``.

    The other settings bound memory and work, and never change the result. ``tile_shingles`` and
    ``tile_documents`` limit the average tile size, ``scouts`` is the expected number of members per
    block sampled to probe every tile, and ``max_common`` caps the number of common shingles that
    are collected and broadcast.
    """

    width: int = 5
    threshold: Fraction = Fraction(3, 4)
    tile_shingles: int = 2**20
    tile_documents: int = 2048
    scouts: int = 16
    max_common: int = 2**19

    def __post_init__(self) -> None:
        if self.width < 1 or not (
            isinstance(self.threshold, Fraction) and 0 < self.threshold <= 1
        ):
            raise ValueError(
                "the width must be positive and the threshold a Fraction in (0, 1]"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents into the connected components of their similarity graph.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's smallest id).
    """
    with scratch(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, settings, store)
        edges = join.within_tiles(spanning=True).drop("similarity")
        clusters = connected_components(edges.union(join.copies()))
        if not join.split_members().isEmpty():
            cross_cluster_edges = join.between_classes(clusters).drop("similarity")
            clusters = connected_components(cross_cluster_edges.union(clusters))
        clustered = join.summaries.join(
            clusters.toDF("doc_id", "component"), "doc_id", "left"
        )
        component = coalesce("component", "doc_id").alias("component_id")
        return stored(clustered.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's representative.

    Each set is represented by the smallest id that has it. The first DataFrame pairs these
    representatives as ``doc_id``, a larger ``other_id`` and ``similarity``. The second maps each
    ``doc_id`` to its ``representative``. A group of near-duplicates has quadratically many pairs;
    :func:`cluster_near_duplicates` avoids enumerating them.
    """
    with scratch(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, settings, store)
        edges = join.within_tiles(spanning=False).union(join.between_tiles())
        pairs = edges.select(
            least("one", "other").alias("doc_id"),
            greatest("one", "other").alias("other_id"),
            "similarity",
        )
        return stored(pairs.distinct()), stored(join.copies())


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one full row for the smallest id in each cluster, plus all rows with a null id."""
    clusters = (
        cluster_near_duplicates(docs, settings)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = col("doc_id") == col("component_id")
    duplicates = stored(clusters.filter(~is_canonical | (col("count") > 1)))
    deduped = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if not (repeated_ids := duplicates.filter(is_canonical).select("doc_id")).isEmpty():
        versions = docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        max_text_row = max_by(struct("*"), sanitise_text("text")).alias("row")
        deduped = deduped.union(
            versions.groupBy("doc_id").agg(max_text_row).select("row.*")
        )
    return deduped.to(docs.schema.toNullable())


class _SimilarityJoin:
    """Intermediate tables for one similarity join, up to and including tile assignment."""

    def __init__(self, docs: DataFrame, settings: JoinSettings, store: Store) -> None:
        self.threshold = settings.threshold
        self.store = store
        texts = docs.select(col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        self.summaries = store(blocking.summarise_shingle_sets(texts, settings.width))
        by_fingerprint = self.summaries.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        self.firsts = store(by_fingerprint.agg(F.min("doc_id").alias("doc_id")))

        common_shingles = blocking.find_common_shingles(
            self.summaries, settings.max_common, store
        )
        members = blocking.assign_blocks(
            texts, common_shingles, settings.width, settings.threshold
        )
        members = store(members.join(self.firsts.drop("fingerprint"), "doc_id"))
        tiles_needed = greatest(
            F.sum("n_shingles") / settings.tile_shingles,
            count("*") / settings.tile_documents,
        )
        blocks = members.groupBy("block").agg(ceil(tiles_needed), count("*"))
        members = members.join(
            store(blocks.toDF("block", "n_tiles", "n").filter("n > 1")), "block"
        )
        assignment_cols = {
            "tile": pmod(xxhash64("block", "doc_id"), "n_tiles"),
            "is_scout": pmod(xxhash64("doc_id"), "n") < settings.scouts,
        }
        members = broadcast_if_small(
            store(members.withColumns(assignment_cols).drop("n"))
        )

        # Storage is columnar, so reads that prune the shingle set column stay cheap.
        add_sets = partial(_add_shingle_sets, width=settings.width)
        members = members.join(texts, "doc_id")
        schema = members.drop("text").withColumn("set", lit(b"")).schema.toNullable()
        members = store(members.mapInArrow(add_sets, schema))
        self.members = members.withColumn("label", col("doc_id"))

    def copies(self) -> DataFrame:
        representatives = self.firsts.select(
            "fingerprint", col("doc_id").alias("first")
        )
        joined = self.summaries.join(representatives, "fingerprint", "left")
        return joined.select(
            "doc_id", coalesce("first", "doc_id").alias("representative")
        )

    def split_members(self) -> DataFrame:
        return self.members.filter("n_tiles > 1").drop("set")

    def within_tiles(self, spanning: bool) -> DataFrame:
        all_tiles = sequence(lit(0), col("n_tiles") - 1)
        tiles = when(col("is_scout") & lit(spanning), all_tiles).otherwise(
            array("home")
        )
        members = self.members.withColumnRenamed("tile", "home")
        entries = members.withColumn("tile", explode(tiles))
        entries = entries.withColumn("visits", (col("tile") != col("home")).cast("int"))
        return self._links(entries, spanning, within=True)

    def between_tiles(self) -> DataFrame:
        members = self.split_members()
        return self._visit(members, members, col("home") < col("tile"), spanning=False)

    def between_classes(self, clusters: DataFrame) -> DataFrame:
        """Find cross-tile edges that merge clusters.

        Every such edge has an endpoint outside its block's largest cluster, so only those members
        need to probe the other tiles.
        """
        members = self.split_members().join(
            clusters.toDF("doc_id", "component"), "doc_id", "left"
        )
        members = self.store(
            members.withColumn("label", coalesce("component", "doc_id"))
        )
        sizes = members.groupBy("block", "label").count()
        largest = self.store(
            sizes.groupBy("block").agg(max_by("label", "count").alias("label"))
        )
        probes = members.join(largest, ["block", "label"], "anti")
        return self._visit(members, probes, col("home") != col("tile"), spanning=True)

    def _visit(
        self,
        members: DataFrame,
        probes: DataFrame,
        should_probe: Column,
        spanning: bool,
    ) -> DataFrame:
        tile_stats = members.groupBy("block", "tile").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("max_overlap").alias("tile_overlap"),
        )
        upper_bound = least("max_overlap", "tile_overlap")
        may_match = is_similar(
            upper_bound, col("n_shingles"), col("smallest"), self.threshold
        )
        probes = probes.withColumnRenamed("tile", "home").join(
            self.store(tile_stats), "block"
        )
        probes = self.store(
            probes.filter(should_probe & may_match).select(members.columns)
        )
        build_side = members.join(
            probes.select("block", "tile").distinct(), ["block", "tile"]
        )
        entries = build_side.withColumn("visits", lit(0))
        entries = entries.unionByName(probes.withColumn("visits", lit(1)))
        sets = self.members.filter("n_tiles > 1").select("block", "doc_id", "set")
        return self._links(
            entries.join(sets, ["block", "doc_id"]), spanning, within=False
        )

    def _links(self, entries: DataFrame, spanning: bool, within: bool) -> DataFrame:
        entries = entries.select(
            "block", "tile", "visits", "label", "max_overlap", "set"
        )
        tiles = repartition_for_compute(entries, "block", "tile").sortWithinPartitions(
            "block", "tile", "visits"
        )
        search = partial(
            _search_tiles, threshold=self.threshold, spanning=spanning, within=within
        )
        return tiles.mapInArrow(search, "one long, other long, similarity double")


class _Tile:
    """R-tree index of a tile. Members sharing a label are already connected and not compared."""

    def __init__(
        self, members: pa.RecordBatch, threshold: Fraction, spanning: bool
    ) -> None:
        sets = from_binary(members["set"], np.int64)
        self.tree = CountTree(sets, members["max_overlap"].to_numpy(), threshold)
        self.labels = np.array(members["label"])
        self.spanning = spanning

    def links(
        self, probes: pa.RecordBatch, are_members: bool
    ) -> Iterator[tuple[int, int, float]]:
        tokens, bounds = from_binary(probes["set"], np.int64)
        labels = self.labels if are_members else probes["label"].to_numpy()
        max_overlaps = probes["max_overlap"].to_numpy()
        for row, (start, stop) in enumerate(pairwise(bounds)):
            eligible = self.labels != labels[row]
            if are_members:
                eligible[:row] = False
            if eligible.any():
                candidates = self.tree.candidates(
                    tokens[start:stop], max_overlaps[row], eligible
                )
                yield from self._verify(labels[row], tokens[start:stop], candidates)

    def _verify(
        self, label: int, tokens: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple]:
        while len(candidates):
            matched_rows, similarities = self.tree.verified(
                tokens, candidates[:_VERIFY_BATCH_SIZE]
            )
            candidates = candidates[_VERIFY_BATCH_SIZE:]
            matches = dict(
                zip(self.labels[matched_rows].tolist(), similarities.tolist())
            )
            yield from ((int(label), *match) for match in matches.items())
            if self.spanning and matches:
                self.labels[np.isin(self.labels, list(matches))] = label
                candidates = candidates[self.labels[candidates] != label]


def _add_shingle_sets(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = to_binary(*shingle_sets(batch["text"], width))
        yield batch.drop_columns("text").append_column("set", sets)


def _search_tiles(
    batches: Batches, threshold: Fraction, spanning: bool, within: bool
) -> Iterator[pa.RecordBatch]:
    def generate_edges() -> Iterator[tuple[int, int, float]]:
        indexed_key = None
        for (*key, is_probe), entries in group_batches_by_key(
            batches, "block", "tile", "visits"
        ):
            if not is_probe:
                members = pa.concat_batches(list(entries))
                indexed_key = key
                tile = _Tile(members, threshold, spanning)
                if within:
                    yield from tile.links(members, are_members=True)
            # Sets larger than the tile size can leave some tiles empty; skip probes of those tiles.
            elif key == indexed_key:
                for probes in entries:
                    yield from tile.links(probes, are_members=False)

    edges = generate_edges()
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            dict(zip(("one", "other", "similarity"), zip(*edge_batch)))
        )

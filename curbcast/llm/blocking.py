"""Assign documents to blocks so that every similar pair shares at least one block.

Blocking uses prefix filtering: if all shingle sets are sorted in the same global order, two sets
with enough overlap must share a shingle in their prefixes. Any order gives exact results; sorting
common shingles last stops boilerplate from grouping unrelated documents.

One block per shingle would generate the same candidate pair hundreds of times. Instead, the block
key is the smallest id among documents with that shingle in their prefix, which merges most blocks.

Most documents share an incidental sentence with another document. Prefixes are slightly longer
than necessary so that a similar pair shares several prefix shingles, which lets each document
safely skip the blocks where it has the fewest.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, inline, log2, when

from curbcast.llm.batches import Batches, concat_ranges, split_batches, to_lists
from curbcast.llm.count_tree import is_similar
from curbcast.llm.shingles import shingle_sets
from curbcast.llm.staging import Store

_SUMMARY_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, "
    "repeated array<struct<shingle: long, n_docs: long>>"
)


def summarise_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Compute the size and 128-bit fingerprint of each document's shingle set.

    ``repeated`` holds document counts for shingles found in three or more rows of a batch. Each
    count is reported on the first row that contains the shingle.
    """
    return texts.mapInArrow(partial(_summarise_batches, width=width), _SUMMARY_SCHEMA)


def find_common_shingles(summaries: DataFrame, limit: int, store: Store) -> pa.Table:
    """Return up to ``limit`` of the most frequent shingles, each with its block key."""
    counts = summaries.select("doc_id", inline("repeated")).groupBy("shingle")
    frequency = floor(4 * log2(F.sum("n_docs"))).cast("short").alias("frequency")
    counts = store(counts.agg(frequency, F.min("doc_id").alias("block")))

    running_total, cutoff = 0, 0
    for bucket, n_shingles in sorted(
        counts.groupBy("frequency").count().collect(), reverse=True
    ):
        if (running_total := running_total + n_shingles) > limit:
            cutoff = bucket
            break
    return counts.filter(col("frequency") > cutoff).toArrow()


def assign_blocks(
    texts: DataFrame, common: pa.Table, width: int, threshold: Fraction
) -> DataFrame:
    """Return block assignments as rows of ``block``, ``doc_id`` and ``max_overlap``.

    ``max_overlap`` is an upper bound on the number of shingles shared with any similar document.
    """
    extract_prefixes = partial(
        _extract_prefix_shingles, common=common, width=width, threshold=threshold
    )
    prefixes = texts.mapInArrow(
        extract_prefixes, "doc_id long, key long, block long, size long, remaining long"
    )
    key_window = Window.partitionBy("key")
    min_id = F.min("doc_id").over(key_window)
    max_id = F.max("doc_id").over(key_window)
    assignments = (
        prefixes.withColumn("block", coalesce("block", when(min_id < max_id, min_id)))
        .filter(col("block").isNotNull())
        .groupBy("block", "doc_id", "size")
        .agg(count("*").alias("strength"), F.max("remaining").alias("remaining"))
    )

    doc_window = Window.partitionBy("doc_id", "size")
    cumulative_window = doc_window.orderBy("strength", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    assignments = assignments.withColumn(
        "forgone", F.sum("strength").over(cumulative_window)
    )
    # A similar pair's first shared shingle is in both prefixes, so earlier shingles add no overlap.
    assignments = assignments.withColumn(
        "max_overlap", F.max("remaining").over(doc_window)
    )
    skippable = _skippable_fraction(threshold)
    size = col("size")
    overlap = col("max_overlap")
    is_required = col("forgone") * skippable.denominator > size * skippable.numerator
    can_match = is_similar(overlap, size, overlap, threshold)
    return assignments.filter(is_required & can_match).select(
        "block", "doc_id", "max_overlap"
    )


def _skippable_fraction(threshold: Fraction) -> Fraction:
    """Return the maximum fraction of a document's shingles that may be in skipped blocks."""
    return threshold / 24


def _prefix_fraction(threshold: Fraction) -> Fraction:
    """Return the fraction of a set's size that its prefix length must exceed.

    This ensures that two similar sets share more prefix shingles than they can skip in total.
    The bound is tightest when one set is ``threshold`` times the size of the other.
    """
    return 1 - threshold + _skippable_fraction(threshold) * (1 + threshold)


def _summarise_batches(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        sorted_shingles = np.sort(shingles)
        frequent_shingles = pa.array(
            sorted_shingles[2:][sorted_shingles[2:] == sorted_shingles[:-2]]
        )
        positions = np.flatnonzero(pc.is_in(shingles, frequent_shingles))
        _, first_indices, n_docs = np.unique(
            shingles[positions], return_index=True, return_counts=True
        )
        positions = positions[np.sort(first_indices)]
        n_docs = n_docs[np.argsort(first_indices)]
        repeated = pa.record_batch({"shingle": shingles[positions], "n_docs": n_docs})
        row_indices = np.searchsorted(bounds, positions, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "fingerprint": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds)
                ],
                "repeated": to_lists(
                    repeated.to_struct_array(), row_indices, len(batch)
                ),
            }
        )


def _extract_prefix_shingles(
    batches: Batches, common: pa.Table, width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    # Append a sentinel entry (index -1) for shingles that are not in the common table.
    frequencies = np.append(common["frequency"], np.int16(0))
    blocks = np.append(common["block"], 0)
    prefix_fraction = _prefix_fraction(threshold)
    for batch in split_batches(batches, "text"):
        shingles, bounds = shingle_sets(batch["text"], width)
        common_indices = (
            pc.index_in(shingles, common["shingle"]).fill_null(-1).to_numpy()
        )
        frequency, sizes = frequencies[common_indices], np.diff(bounds)
        prefix_lengths = np.minimum(
            sizes * prefix_fraction.numerator // prefix_fraction.denominator + 1, sizes
        )
        positions = np.concatenate(
            [
                start + np.argsort(frequency[start:stop], kind="stable")[:length]
                for (start, stop), length in zip(pairwise(bounds), prefix_lengths)
            ]
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), prefix_lengths)
        is_rare = common_indices[positions] < 0
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                # Common shingles already have a block, so shuffle them by doc_id to avoid hot keys.
                "key": np.where(is_rare, shingles[positions], doc_ids),
                "block": pa.array(blocks[common_indices[positions]], mask=is_rare),
                "size": np.repeat(sizes, prefix_lengths),
                "remaining": -concat_ranges(-sizes, prefix_lengths),
            }
        )

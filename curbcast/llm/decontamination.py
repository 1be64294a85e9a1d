"""Find benchmark passages in a corpus using Wu-Manber multi-pattern search.

The patterns are broadcast, so document text is never shuffled. A benchmark larger than
``shard_bytes`` is searched one shard at a time, which bounds the data collected and broadcast.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The patterns
are the n-grams of ``window`` consecutive words in each benchmark item. A shorter item yields a
single pattern, and an item with no words yields none.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from curbcast.llm.batches import (
    lengths_to_bounds,
    concat_ranges,
    slices_by_string_bytes,
    to_lists,
)
from curbcast.llm.staging import stored, with_offsets
from curbcast.llm.texts import split_words, sanitise_text
from curbcast.llm.wu_manber import WuManber
from curbcast.session import materialize

WINDOW = 10
SHARD_BYTES = 8 * 2**20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find the benchmark n-grams that occur in each document.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (zero-based positions of the words in any match)
    and ``item_ids``; both arrays are sorted and distinct. A null text has no words. Benchmark rows
    that share an id count as one item; rows with a null id contribute to ``hit_words`` but not to
    ``item_ids``. Duplicate documents are each reported, other columns are ignored, and an empty
    benchmark matches nothing.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    scans = (
        docs.select(doc_key, search_col.alias("found")).select("key", "found.*")
        for search_col in _build_shard_searches(benchmark, window, shard_bytes)
    )
    overlaps = next(scans)
    if extra_overlaps := [stored(scan.filter(size("hit_words") > 0)) for scan in scans]:
        overlaps = _merge_overlaps(overlaps, reduce(DataFrame.union, extra_overlaps))
    return overlaps.select("key.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows whose ``text`` contains a benchmark n-gram, keeping null texts and all columns."""
    for shard_idx, search_col in enumerate(
        _build_shard_searches(benchmark, window, shard_bytes)
    ):
        docs = (stored(docs) if shard_idx else docs).filter(
            size(search_col["hit_words"]) == 0
        )
    return docs


def _build_shard_searches(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Iterator[Column]:
    """Yield one column per shard (at least one) that searches ``text`` for the shard's items."""
    if not 0 < window < 256:
        raise ValueError("a window has 1 to 255 words")
    items = benchmark.select("item_id", sanitise_text("text").alias("text"))
    items = items.withColumn("bytes", octet_length("text") + 16)
    items = materialize(with_offsets(items, ["item_id", "text"], "bytes", "offset"))
    id_type = items.schema["item_id"].dataType.simpleString()
    result_schema = f"n_words long, hit_words array<int>, item_ids array<{id_type}>"

    last_offset = items.agg(F.max("offset")).first()[0] or 0
    for start in range(0, last_offset + 1, shard_bytes):
        shard = items.filter(
            col("offset").between(start, start + shard_bytes - 1)
        ).toArrow()
        index = _WindowIndex(shard.sort_by("item_id"), window)
        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
        yield arrow_udf(index.overlaps, result_schema).asNondeterministic()(col("text"))


def _merge_overlaps(overlaps: DataFrame, extra_overlaps: DataFrame) -> DataFrame:
    """Merge in the matches from later shards; a document has at most one row per shard."""
    array_cols = ("hit_words", "item_ids")
    aggs = [flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols]
    overlaps = overlaps.join(
        extra_overlaps.distinct().groupBy("key").agg(*aggs), "key", "left"
    )
    for name in array_cols:
        merged = sort_array(array_union(name, f"more_{name}"))
        overlaps = overlaps.withColumn(name, coalesce(merged, name))
    return overlaps


class _WindowIndex:
    """N-gram index over a shard of benchmark items.

    Each pattern length has its own Wu-Manber table, so short items do not reduce the shift
    distance for longer patterns.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()

        words, bounds = split_words(items["text"].combine_chunks(), _SEPARATORS)
        words = words.dictionary_encode()
        self.vocabulary = words.dictionary
        word_ids = words.indices.to_numpy()
        n_words = np.diff(bounds)

        self.tables = []
        lengths = np.minimum(n_words, window)
        for length in np.unique(lengths[lengths > 0]):
            item_mask = lengths == length
            n_windows = n_words[item_mask] - length + 1
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)
            windows = windows[concat_ranges(bounds[:-1][item_mask], n_windows)]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            postings = np.repeat(item_codes[item_mask], n_windows)[
                np.argsort(pattern_ids)
            ]
            self.tables.append(
                (
                    WuManber(patterns),
                    postings,
                    lengths_to_bounds(np.bincount(pattern_ids)),
                )
            )

    def overlaps(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._search(texts[rows]) for rows in slices_by_string_bytes(texts)]
        )

    def _search(self, texts: pa.Array) -> pa.StructArray:
        words, bounds = split_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        is_hit = np.zeros(len(word_ids), bool)
        row_item_pairs = [np.empty((0, 2), np.int64)]
        for table, postings, posting_bounds in self.tables:
            starts, pattern_ids = table.search(word_ids)
            rows = np.searchsorted(bounds, starts, "right") - 1
            within_doc = starts + table.length <= bounds[rows + 1]
            for offset in range(table.length):
                is_hit[starts[within_doc] + offset] = True
            rows, pattern_ids = np.unique(
                np.stack([rows, pattern_ids])[:, within_doc], axis=1
            )
            n_postings = posting_bounds[pattern_ids + 1] - posting_bounds[pattern_ids]
            items = postings[concat_ranges(posting_bounds[pattern_ids], n_postings)]
            row_item_pairs.append(
                np.column_stack([np.repeat(rows, n_postings), items])[items >= 0]
            )

        hits = np.flatnonzero(is_hit)
        hit_rows = np.searchsorted(bounds, hits, "right") - 1
        item_rows, items = np.unique(np.concatenate(row_item_pairs), axis=0).T
        columns = {
            "n_words": np.diff(bounds),
            "hit_words": to_lists(
                (hits - bounds[hit_rows]).astype(np.int32), hit_rows, len(texts)
            ),
            "item_ids": to_lists(self.item_ids.take(items), item_rows, len(texts)),
        }
        return pa.record_batch(columns).to_struct_array()

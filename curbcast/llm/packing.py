"""Pack documents into training sequences in Hilbert curve order.

A document's tokens are hashed into a count vector, which is randomly projected to a few dimensions
and mapped to a Hilbert key. Documents are concatenated in key order and split into sequences, so
each sequence contains related documents and only the last one needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from curbcast.llm.batches import (
    Batches,
    from_binary,
    concat_ranges,
    bounds_to_row_indices,
    split_batches,
    to_binary,
)
from curbcast.llm.hilbert import hilbert_keys, squash_to_unit_interval
from curbcast.llm.staging import stored, with_offsets
from curbcast.llm.texts import sanitise_text
from curbcast.llm.tokenizing import ID_TYPE, Encoder, estimate_encoding_tasks

SEQUENCE_LENGTH = 2048

_BUCKETS = 256
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_pieces(
    docs: DataFrame,
    encoder: Encoder,
    length: int = SEQUENCE_LENGTH,
    axes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``length`` tokens.

    The input needs ``doc_id`` and ``text``. Each output row has ``doc_id``, ``start`` (token offset
    within the document), ``length``, ``ids`` (little-endian uint32), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (token offset within the sequence).

    Null or empty text encodes to just the end token, and long text spans multiple sequences.
    Ties on the Hilbert key are broken by ``doc_id``, so a large group of duplicates is spread over
    many range partitions. Duplicate rows and rows with a null ``doc_id`` are all packed. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitise_text("text").alias("text"))
    texts = texts.coalesce(estimate_encoding_tasks(docs))
    encode = partial(_encode, encoder=encoder, axes=axes, seed=seed)
    encoded = texts.mapInArrow(
        encode, "doc_id long, key long, doc_tokens long, ids binary"
    )
    encoded = stored(
        encoded.withColumns(
            {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        )
    )
    sort_cols = ["key", "doc_id", "content", "row"]
    doc_offsets = with_offsets(
        encoded.drop("ids"), sort_cols, "doc_tokens", "place"
    ).select("row", "place")
    docs_with_offsets = encoded.join(doc_offsets, "row").select(
        "doc_id", "place", "ids"
    )
    return docs_with_offsets.mapInArrow(
        partial(_split_into_pieces, dtype=encoder.dtype, length=length), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids`` and ordered ``pieces``.

    A sequence is padded to ``length`` unless its token count is a power of two.
    """
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(length)
    pad_bytes = np.array(pad_id, ID_TYPE).tobytes()
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, (padded_length * len(pad_bytes)).cast("int"), lit(pad_bytes)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _encode(
    batches: Batches, encoder: Encoder, axes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(seed)
    token_to_bucket = rng.integers(_BUCKETS, size=encoder.n_ids, dtype=np.uint8)
    projection = rng.standard_normal((axes, _BUCKETS))
    for batch, (ids, bounds) in encoder.encode(batches):
        flat_indices = bounds_to_row_indices(bounds) * _BUCKETS + token_to_bucket[ids]
        counts = np.bincount(flat_indices, minlength=len(batch) * _BUCKETS).reshape(
            -1, _BUCKETS
        )
        # Take square roots so the most frequent tokens don't dominate.
        vectors = np.sqrt(counts)
        vectors -= vectors.mean(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-12
        keys = hilbert_keys(
            squash_to_unit_interval(np.einsum("db,ab->da", vectors, projection))
        )
        columns = [batch["doc_id"], keys, np.diff(bounds), to_binary(ids, bounds)]
        yield pa.record_batch(columns, ["doc_id", "key", "doc_tokens", "ids"])


def _split_into_pieces(
    batches: Batches, dtype: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        ids, bounds = from_binary(batch["ids"], dtype)
        doc_offsets = batch["place"].to_numpy()
        doc_lengths = np.diff(bounds)
        n_pieces = (doc_offsets + doc_lengths - 1) // length - doc_offsets // length + 1
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        sequence_ids = concat_ranges(doc_offsets // length, n_pieces)
        starts = np.maximum(sequence_ids * length - doc_offsets[doc_indices], 0)
        piece_bounds = np.append(bounds[doc_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_bounds),
                "ids": to_binary(ids.astype(ID_TYPE), piece_bounds),
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": (doc_offsets[doc_indices] + starts) % length,
            }
        )

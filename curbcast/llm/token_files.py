"""Read and write token ids as files of compressed bit or byte planes.

Token ids are split into fixed-size blocks. Each block is transposed so that a plane holds the same
bit positions of every id, and each plane is stored as a checksummed zstandard frame. High-order
planes vary little and compress best. All integers are little-endian. The file layout is:

    data             one frame per plane per block
    chunk index      start offset of each frame, and end offset of the last (int64)
    document table   doc_id (int64), doc_id validity flag (1 byte), token count (int64)
    trailer          frame and document counts (int64), ids per block (uint32),
                     bytes per id and bits per plane (uint8), magic bytes "IDPLANE1"
"""

import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from curbcast.llm import commits
from curbcast.llm.batches import Batches, lengths_to_bounds, slices_by_size, to_binary
from curbcast.llm.staging import with_offsets
from curbcast.llm.texts import sanitise_text
from curbcast.llm.tokenizing import ID_TYPE, Encoder, estimate_encoding_tasks

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<qqIBB8s"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    plane_bits: int = 8,
    block_ids: int = 2**16,
    tokens_per_file: int = 2**28,
) -> DataFrame:
    """Write tokenized ``text`` to a new folder in ascending ``doc_id`` order and return the manifest.

    Each task writes one ``doc_id`` range and rolls over to a new file after reaching
    ``tokens_per_file``. File names sort in document order. Null or empty text encodes to just the
    end token, and long text spans multiple blocks. Rows with a null ``doc_id`` come first; rows
    with the same ``doc_id`` are all written, ordered by text hash. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    uri = commits.unused_folder_uri(docs.sparkSession, path)
    texts = docs.select(col("doc_id").cast("long"), sanitise_text("text").alias("text"))
    partitioned = texts.repartitionByRange(estimate_encoding_tasks(docs), "doc_id")
    sorted_texts = partitioned.sortWithinPartitions("doc_id", xxhash64("text"))

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        writer, n_files = None, 0
        for batch, (ids, bounds) in encoder.encode(batches):
            if writer is None:
                file_name = (
                    f"tokens-{TaskContext.get().partitionId():07}-{n_files:05}.planes"
                )
                writer = _TokenFileWriter(
                    commits.StagedFile(uri, file_name),
                    encoder.dtype,
                    plane_bits,
                    block_ids,
                )
            writer.add(batch["doc_id"], ids, np.diff(bounds))
            if writer.n_tokens >= tokens_per_file:
                yield writer.close()
                writer, n_files = None, n_files + 1
        if writer is not None:
            yield writer.close()

    staged_files = sorted_texts.mapInArrow(
        write_partition, f"{commits.STAGED_FILE_COLUMNS}, n_docs long, n_tokens long"
    )
    return commits.commit(staged_files, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files into one row per document.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens`` and 32-bit ``ids``.
    """
    uri = commits.folder_uri(spark, path)
    manifest = commits.read_manifest(spark, path)
    files = with_offsets(
        manifest.select("file", "n_tokens"), ["file"], "n_tokens", "start"
    )
    files = files.repartition(max(manifest.count(), 1))
    return files.mapInArrow(
        partial(_read_token_batches, uri=uri),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFile:
    """A random-access token file reader that decompresses only the blocks each read needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = struct.unpack(
            _TRAILER_FORMAT,
            source.read_at(source.size() - trailer_offset, trailer_offset),
        )
        n_frames, n_docs, self._block_ids, self._id_bytes, self._plane_bits, magic = (
            trailer
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        index_bytes = 8 * (n_frames + 1)
        table_bytes = _DOCUMENT_DTYPE.itemsize * n_docs
        footer = source.read_at(
            index_bytes + table_bytes, trailer_offset - index_bytes - table_bytes
        )
        self._frames = np.frombuffer(footer, "<i8", n_frames + 1).tolist()
        self.documents = np.frombuffer(footer, _DOCUMENT_DTYPE, offset=index_bytes)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this file."""
        block_indices = range(start // self._block_ids, -(-stop // self._block_ids))
        ids = np.concatenate([np.empty(0, ID_TYPE), *map(self._block, block_indices)])
        return ids[start % self._block_ids :][: stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        n_planes = 8 * self._id_bytes // self._plane_bits
        offsets = self._frames[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        chunk = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            chunk[start - offsets[0] : stop - offsets[0]]
            for start, stop in zip(offsets, offsets[1:])
        )
        planes = np.stack(
            [np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames]
        )
        if self._plane_bits == 1:
            planes = np.unpackbits(planes, axis=1)[:, : self._block_ids]
        shifts = self._plane_bits * np.arange(n_planes, dtype=ID_TYPE)
        return np.bitwise_or.reduce(planes << shifts[:, None], axis=0)


class _TokenFileWriter:
    def __init__(
        self,
        draft: commits.StagedFile,
        dtype: np.dtype,
        plane_bits: int,
        block_ids: int,
    ):
        self.n_tokens = 0
        self._draft = draft
        self._plane_bits = plane_bits
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._pending = np.empty(0, dtype)
        self._frames, self._documents = [0], []

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            lengths,
        ]
        self._documents.append(np.rec.fromarrays(columns, _DOCUMENT_DTYPE))
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def close(self) -> pa.RecordBatch:
        if len(self._pending):
            self._write_block()
        documents = np.concatenate(self._documents)
        layout = (self._block_ids, self._pending.itemsize, self._plane_bits, _MAGIC)
        self._draft.write(np.array(self._frames, "<i8").tobytes() + documents.tobytes())
        self._draft.write(
            struct.pack(_TRAILER_FORMAT, len(self._frames) - 1, len(documents), *layout)
        )
        return self._draft.close(n_docs=len(documents), n_tokens=self.n_tokens)

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        for shift in range(0, 8 * block.itemsize, self._plane_bits):
            plane = (block >> shift).astype(np.uint8)
            if self._plane_bits == 1:
                plane = np.packbits(plane & 1)
            self._draft.write(self._compressor.compress(plane.tobytes()))
            self._frames.append(self._draft.size)


def _read_token_batches(batches: Batches, uri: str) -> Iterator[pa.RecordBatch]:
    folder = commits.open_folder(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with folder.open_input_file(entry["file"]) as source:
            token_file = TokenFile(source)
            all_bounds = lengths_to_bounds(token_file.documents["n_tokens"])
            for rows in slices_by_size(4 * token_file.documents["n_tokens"]):
                docs, bounds = (
                    token_file.documents[rows],
                    all_bounds[rows.start : rows.stop + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(docs["doc_id"].copy(), mask=~docs["has_id"]),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary(
                            token_file.read(bounds[0], bounds[-1]), bounds - bounds[0]
                        ),
                    }
                )

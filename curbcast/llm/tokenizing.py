"""Encode batches of full texts to token ids using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from curbcast.llm.batches import (
    Batches,
    Ragged,
    lengths_to_bounds,
    from_binary,
    group_batches_by_size,
    release_memory,
    split_batches,
    slices_by_string_bytes,
    to_binary,
)
from curbcast.session import estimate_partition_count

# The dtype of token ids in the binary columns that operators return.
ID_TYPE = "<u4"

_BYTES_PER_WORD_LIST = 8 * 2**20
_MEMO_BYTES = 32 * 2**20
_STORED_BYTES_PER_TASK = 128 * 2**20

_LETTER, _PUNCTUATION, _BLANK = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[[code for code in range(128) if chr(code).isalpha()]] = _LETTER
_BYTE_CLASSES[list(b'!"#$%&()*,.:;?')] = _PUNCTUATION
_BYTE_CLASSES[list(b" \n")] = _BLANK

# Covers every kind of word boundary that _pretokenize splits on.
_PROBE_TEXT = 'It is  one, "of the" two.\n\n Or\nnot?! (Café é 1 23% a.b c:d e&f g#h) it\'s \n end '


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def estimate_encoding_tasks(docs: DataFrame) -> int:
    """Estimate the task count for encoding ``docs``. Larger tasks get more token cache hits."""
    return estimate_partition_count(docs, _STORED_BYTES_PER_TASK)


class _TokenCache:
    """A bounded cache of token ids for the first words a task sees, which include the frequent ones."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = encode(self._words)

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        if self._words.nbytes + self._ids.nbytes < _MEMO_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)


class Encoder:
    """Encodes texts without adding special tokens, then appends ``end_id`` to each.

    The tokenizer file is loaded on the driver and serialized with the tasks. A special token that
    appears literally in a text is encoded as its special id, unless ``specials_as_text`` is set.

    Most words repeat, so each task encodes a distinct word only once. This matches full-text
    encoding as long as no token crosses a word boundary. If the tokenizer does not split a probe
    text at those boundaries, the encoder falls back to encoding full texts.
    """

    def __init__(self, path: str, end_id: int, specials_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.specials_as_text = specials_as_text
        self.n_ids = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        self.by_words = self._splits_at_words()

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield size-limited batches, each paired with the token ids of its ``text`` column."""
        self.tokenizer.encode_special_tokens = self.specials_as_text
        cache = _TokenCache(self._encode_each)
        for batch_group in group_batches_by_size(
            split_batches(batches, "text"), _BYTES_PER_WORD_LIST
        ):
            yield from self._encode_together(batch_group, cache)
        del cache
        release_memory()

    def _encode_together(
        self, batches: list[pa.RecordBatch], cache: _TokenCache
    ) -> Iterator[tuple]:
        words, word_bounds = zip(
            *(_pretokenize(batch["text"], self.by_words) for batch in batches)
        )
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        ids_by_word = cache.ids_of(words.dictionary.cast(pa.string()))

        word_offset = 0
        for batch, bounds in zip(batches, word_bounds):
            id_lists = ids_by_word.take(words.indices.slice(word_offset, bounds[-1]))
            word_offset += bounds[-1]
            id_bounds = id_lists.offsets.to_numpy()[bounds]
            ids = np.insert(id_lists.values.to_numpy(), id_bounds[1:], self.end_id)
            yield batch, (ids, id_bounds + np.arange(len(id_bounds)))

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        ids = [np.empty(0, self.dtype)]
        counts = [np.empty(0, np.int64)]
        for rows in slices_by_string_bytes(words, 2**14):
            word_batch = words[rows].to_numpy(zero_copy_only=False).tolist()
            encoded = self.tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.dtype))
            counts.append(
                np.bincount(
                    np.array(encoded.word_ids, np.int64), minlength=len(word_batch)
                )
            )
        offsets = pa.array(lengths_to_bounds(np.concatenate(counts)), pa.int32())
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _splits_at_words(self) -> bool:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer

        def split_into_words(text: str) -> list[str]:
            return _pretokenize(pa.array([text]), True)[0].cast(pa.string()).to_pylist()

        def run_pre_tokenizer(text: str) -> list[str]:
            normalized = (
                normalizer.normalize_str(text) if normalizer is not None else text
            )
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        return (
            pre_tokenizer is not None
            and not any(
                token.rstrip or len(split_into_words(token.content)) > 1
                for token in added_tokens
            )
            and run_pre_tokenizer(_PROBE_TEXT)
            == [
                piece
                for word in split_into_words(_PROBE_TEXT)
                for piece in run_pre_tokenizer(word)
            ]
        )


def _pretokenize(texts: pa.Array, by_words: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning a flat array of segments and each text's bounds in it.

    A word ends where whitespace begins or where punctuation follows an ASCII letter.
    """
    data, offsets = from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if by_words:
        byte_classes = np.frombuffer(
            data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
        )
        # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
        follows_non_whitespace = (
            (data[2:-1] > 0x20)
            & (data[1:-2] != 0xC2)
            & (data[:-3] - np.uint8(0xE1) > 2)
        )
        is_boundary[3:-1] = (byte_classes[3:] == _BLANK) & follows_non_whitespace
        is_boundary[1:-1] |= (byte_classes[1:] == _PUNCTUATION) & (
            byte_classes[:-1] == _LETTER
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

"""Text normalisation and word splitting shared by the operators."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, translate

from curbcast.llm.batches import from_binary, to_binary

_BLANK = ord(" ")


def sanitise_text(column: Column | str) -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def lower_ascii(column: Column) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def split_words(
    texts: pa.Array, separators: Iterable[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words with A-Z lowercased, and each text's bounds in that array.

    Words are delimited by the ASCII bytes in ``separators``, which include the space character.
    """
    translation_table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        translation_table[separator] = _BLANK
    data, offsets = from_binary(texts)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)

    is_word_byte = data != _BLANK
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = to_binary(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)

"""Helpers for building small test corpora. All words are synthetic, including the toxic ones."""

import random
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbcast.llm.tokenizing import ID_TYPE
from curbcast.session import create_small_dataframe
from tests.support import assert_same_rows, rows

DOCUMENT_SCHEMA = "doc_id long, text string"
TOXIC_WORDS = ["grobbit", "snarkwad", "fuzzclump", "blugger"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "É é İ ß 日本語 🙂",
    "a\0b \u00a0c\u2028d",
    "x" * 30_000,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "score label key row block tile ids offset range node rule digest count n_turns vector"
_SYLLABLES = [consonant + vowel for consonant in "bdfghklmnprst" for vowel in "aeiou"]


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def make_clean_text(n_words: int, seed: int) -> str:
    """Generate text made of ten-word sentences."""
    tokens = words(n_words, seed)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def make_toxic_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    tokens = make_clean_text(n_words, seed).split()
    for toxic_word in rng.sample(TOXIC_WORDS, rng.randint(1, 2)):
        tokens.insert(rng.randrange(n_words), toxic_word)
    return " ".join(tokens)


def make_low_quality_text(n_words: int, seed: int) -> str:
    """Generate all-caps, repeated or pipe-delimited words, depending on the seed."""
    templates = ["{upper}!!", "{word} {word} {word}", "{word} |"]
    template = templates[seed % len(templates)]
    return " ".join(
        template.format(word=word, upper=word.upper()) for word in words(n_words, seed)
    )


def table(
    spark: SparkSession, records: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose column name collisions."""
    df = create_small_dataframe(spark, records, schema).repartition(3)
    extra_columns = [
        name for name in _CONFLICTING_COLUMN_NAMES.split() if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, ID_TYPE).tolist()


def assert_matches_corpus_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(sql)
        assert df.columns == list(expected.columns)
        assert_same_rows(rows(df), expected.fetchall())

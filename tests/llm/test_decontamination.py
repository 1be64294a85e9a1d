"""Tests comparing Wu-Manber search with brute-force scans."""

import random
import re

import numpy as np
import pytest

from curbcast.llm import jobs
from curbcast.llm.decontamination import drop_contaminated, find_overlaps
from curbcast.llm.sql import BENCHMARK_OVERLAP_SQL
from curbcast.llm.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    make_clean_text,
    table,
)
from tests.support import assert_same_rows, rows

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items):
    words = split(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split(item)) for item_id, item in items):
        n = min(len(item), 10)
        ngrams = (
            [item[start : start + n] for start in range(len(item) - n + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + n] in ngrams:
                matched_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("length", [1, 2, 3, 5, 10])
def test_wu_manber_finds_all_matches_with_small_alphabet(length):
    rng = np.random.default_rng(length)
    text = rng.integers(-1, 2, 20_000)
    patterns = np.unique(rng.integers(0, 2, (300, length)), axis=0)[1:]
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = enumerate(
        map(tuple, np.lib.stride_tricks.sliding_window_view(text, length))
    )
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert expected and sorted(zip(*WuManber(patterns).search(text))) == expected


@pytest.mark.parametrize("shard_bytes", [2**20, 200])
def test_edge_cases_match_brute_force_with_one_or_more_shards(spark, shard_bytes):
    passage = make_clean_text(25, seed=1)
    items = [
        (10, passage),
        (9, passage[:100]),
        (2, "Two words"),
        (2, "É"),
        (None, "one"),
    ]
    items += [(3, None), (4, "?!"), (5, "a b " * 6)]
    texts = [
        *EDGE_CASE_TEXTS,
        passage.upper().replace(" ", "_-"),
        " ".join(passage.split()[:9]),
        "two",
    ]
    texts += [
        "words",
        "two, WORDS",
        "twowords é",
        make_clean_text(5000, seed=2) + passage,
    ]
    texts += [" ".join(random.Random(seed).choices("ab", k=900)) for seed in range(4)]
    records = [*enumerate(texts), (None, passage), (77, passage), (77, passage)]
    docs = table(spark, records).coalesce(1)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)

    expected = [(doc_id, *brute_force_matches(text, items)) for doc_id, text in records]
    assert_same_rows(
        rows(find_overlaps(docs, benchmark, shard_bytes=shard_bytes)), expected
    )
    clean_docs = drop_contaminated(docs, benchmark, shard_bytes=shard_bytes)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        rows(clean_docs, "doc_id"), [row[:1] for row in expected if not row[2]]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    docs = documents(spark, ["words two"] * 9)
    assert (
        drop_contaminated(
            docs, table(spark, [(1, "two words")], BENCHMARK_SCHEMA)
        ).count()
        == 9
    )


def test_handles_empty_tables(spark):
    no_items = table(spark, [], BENCHMARK_SCHEMA)
    one_item = table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert rows(find_overlaps(documents(spark, ["a b"]), no_items)) == [(0, 2, [], [])]
    assert rows(find_overlaps(documents(spark, [None]), one_item)) == [(0, 0, [], [])]
    assert rows(find_overlaps(documents(spark, []), one_item)) == []


def test_matches_reference_sql_on_sample_corpus(spark, sample_data):
    overlap = jobs.benchmark_overlap(spark, sample_data)
    assert not overlap.filter("contaminated").isEmpty()
    assert_matches_corpus_sql(overlap, sample_data, BENCHMARK_OVERLAP_SQL)

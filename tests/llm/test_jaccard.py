"""Tests comparing the Jaccard similarity join with a brute-force all-pairs search."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from curbcast.llm import jaccard, jobs, staging
from curbcast.llm.count_tree import CountTree
from curbcast.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from curbcast.llm.shingles import shingle_sets
from curbcast.llm.sql import NEAR_DUPLICATE_CLASSES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    table,
    words,
)
from tests.support import assert_same_rows, rows

SETTINGS = [
    JoinSettings(),
    JoinSettings(tile_documents=5, scouts=0),
    JoinSettings(width=3, threshold=Fraction(4, 5), tile_shingles=400, max_common=20),
]


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def corpus():
    """Generate groups with similarities around the threshold, chains, boilerplate and edge cases."""
    rng, texts = random.Random(0), []
    for group_id, (n_words, n_copies) in enumerate(
        [(70, 150), (20, 30), (200, 20), (6, 10)]
    ):
        for _ in range(n_copies):
            tokens = words(n_words, group_id)
            for position in rng.sample(
                range(n_words), rng.randint(0, 3 + n_words // 40)
            ):
                tokens[position] = rng.choice(["zig", "zag", ""])
            texts.append(" ".join(tokens))
    texts += [
        " ".join(words(400, 50)[start : start + 60]) for start in range(0, 300, 8)
    ]
    texts += [" ".join(words(50, 51) + words(n % 25, 100 + n)) for n in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B\n",
        "b a",
        "a b c d e f g",
        "a b c d e f g h",
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b))) for (i, a), (j, b) in pairs if a & b
    )
    return [
        (i, j, float(similarity))
        for i, j, similarity in scored_pairs
        if similarity >= threshold
    ]


@pytest.mark.parametrize("settings", SETTINGS)
def test_clusters_match_brute_force(spark, settings):
    sets = [shingles(text, settings.width) for text in corpus()]
    component_ids = np.arange(len(sets))
    for i, j, _ in brute_force_similar_pairs(sets, settings.threshold):
        component_ids[component_ids == max(component_ids[[i, j]])] = min(
            component_ids[[i, j]]
        )
    clusters = cluster_near_duplicates(documents(spark, corpus()), settings)
    assert sorted(rows(clusters)) == list(
        zip(range(len(sets)), map(len, sets), component_ids)
    )


def test_finds_all_pairs_across_tiles_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sets = [shingles(text, 5) for text in corpus()]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(
        documents(session, corpus()), JoinSettings(tile_documents=20)
    )
    assert sorted(rows(members)) == list(enumerate(canonical_ids))
    expected = brute_force_similar_pairs(
        [
            shingle_set if canonical_ids[n] == n else set()
            for n, shingle_set in enumerate(sets)
        ],
        0.75,
    )
    assert_same_rows(rows(pairs), expected)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    original_links = jaccard._SimilarityJoin._links
    entry_counts = []

    def spy_links(join, entries, *args, **kwargs):
        entry_counts.append(entries.count())
        return original_links(join, entries, *args, **kwargs)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_links", spy_links)
    texts = [" ".join([*words(60, 0), str(n)]) for n in range(3000)]
    clusters = cluster_near_duplicates(
        documents(spark, texts), JoinSettings(tile_documents=50)
    )
    assert set(rows(clusters, "component_id")) == {(0,)}
    assert sum(entry_counts) < 2 * len(texts)


def test_handles_documents_exceeding_tile_size(spark):
    texts = [" ".join(words(n_words, 0)) for n_words in (30_000, 33_000, 60_000)]
    clusters = cluster_near_duplicates(
        documents(spark, texts), JoinSettings(tile_shingles=5000)
    )
    assert sorted(rows(clusters, "doc_id", "component_id")) == [(0, 0), (1, 0), (2, 2)]


def test_count_tree_prunes_unrelated_sets_before_verification():
    texts = [" ".join(words(100, seed)) for seed in range(600)] + [
        " ".join(words(110, 0))
    ]
    tokens, offsets = shingle_sets(pa.array(texts), 5)
    tree = CountTree((tokens, offsets), np.diff(offsets), Fraction(3, 4))
    assert len(tree.levels) == 3
    assert sorted(tree.candidates(tokens[: offsets[1]], 96, np.ones(601, bool))) == [
        0,
        600,
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(words(50, 1))
    other_text = " ".join(words(50, 2))
    records = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text),
        (9, text),
    ]
    records += [(1, other_text), (2, None), (4, None), (None, text)]
    docs = table(spark, records).select("text", "count", "doc_id", "row")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(rows(deduplicated, "doc_id", "text"), [records[1], *records[5:]])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_documents(spark, texts):
    clusters = cluster_near_duplicates(documents(spark, texts))
    assert sorted(rows(clusters)) == [(n, 0, n) for n in range(len(texts))]


def test_matches_reference_sql_on_sample_corpus(spark, sample_data):
    clusters = jobs.near_duplicate_classes(spark, sample_data)
    assert_matches_corpus_sql(clusters, sample_data, NEAR_DUPLICATE_CLASSES_SQL)

"""Tests for the toxicity and quality classifiers, the string kernel and held-out accuracy."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curbcast.llm import jobs, string_kernel
from curbcast.llm.labelled import labelled_sample
from curbcast.llm.quality import train_quality
from curbcast.llm.toxicity import (
    fit_sentences,
    label_sentences,
    count_spans,
    train_toxicity,
)
from tests.llm.support import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    make_toxic_text,
    make_low_quality_text,
    make_clean_text,
    table,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, label int"


def score_texts(spark, model, texts):
    scored = documents(spark, texts).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(rows(scored))])


@pytest.fixture(scope="module")
def lenient_model(spark):
    """Calibrate a model on synthetic documents: one toxic word if clean, three if toxic."""
    sentences = [(make_toxic_text(10, n), 1) for n in range(60)]
    sentences += [(make_clean_text(10, n), 0) for n in range(60, 900)]
    sample = [(f"{make_clean_text(30, n)} {TOXIC_WORDS[n % 4]}", 0) for n in range(200)]
    sample += [
        (" ".join([make_clean_text(30, n), *TOXIC_WORDS[:3]]), 1)
        for n in range(200, 260)
    ]
    model = fit_sentences(table(spark, sentences, "sentence string, label int"))
    return model.calibrated(table(spark, sample, "text string, label int"))


def insert_at_every_offset(word):
    filler = "tamilokedusaperihonamude"
    return [
        filler[:offset] + word + filler[offset:] for offset in range(len(filler) + 1)
    ]


def reference_kernel(left, right):
    def extract_features(string):
        padded, weights = f"^{string}^", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += string_kernel.DECAY ** (
                k - i - 2
            )
        return {
            key: value / np.linalg.norm([*weights.values()])
            for key, value in weights.items()
        }

    right_features = extract_features(right)
    return sum(
        value * right_features.get(key, 0)
        for key, value in extract_features(left).items()
    )


def test_kernel_and_nystroem_approximation_match_reference():
    landmarks = ["grobbit", "banana", "a", "été9"]
    non_landmarks = ["groxbbit", "bandana", "zzz"]
    nystroem = string_kernel.Nystroem(landmarks)
    expected = np.array(
        [[reference_kernel(a, b) for b in landmarks] for a in landmarks + non_landmarks]
    )
    assert nystroem.kernel(landmarks + non_landmarks) == pytest.approx(
        expected, abs=1e-6
    )
    features = nystroem.coordinates(landmarks + non_landmarks)
    assert features @ features[:4].T == pytest.approx(expected, abs=1e-6)
    weights = nystroem.subsequence_weights(np.arange(4.0))
    scores = string_kernel.score_strings(weights, landmarks + non_landmarks)
    assert scores == pytest.approx(features @ np.arange(4.0), abs=1e-5)


def test_detects_obfuscated_toxic_words_in_long_text(spark):
    sentences = [(make_toxic_text(10, n), 1) for n in range(60)] + [
        (None, 1),
        ("", 0),
        ("a", None),
    ]
    sentences += [(make_clean_text(10, n), 0) for n in range(60, 900)]
    model = fit_sentences(table(spark, sentences, "sentence string, label int"))
    # Synthetic toxic words, obfuscated with extra characters or spaces.
    obfuscated = [
        "GROBBIT!",
        "grobxbit",
        "snarrkwad",
        "fuzz7clump",
        "b.l.u.gg.er",
        "b l u g g e r",
    ]
    long_text = make_clean_text(20_000, 1000)
    assert (
        score_texts(spark, model, [f"{long_text} {word}" for word in obfuscated]) >= 0.3
    ).all()
    assert (score_texts(spark, model, [long_text, *EDGE_CASE_TEXTS]) < 0.3).all()


def test_labels_only_sentences_with_toxic_words_as_toxic(spark):
    records = [(n, make_toxic_text(80, n), 1) for n in range(40)]
    records += [(n, make_clean_text(80, n), 0) for n in range(40, 200)]
    labelled = rows(
        label_sentences(table(spark, records, "doc_id long, text string, label int"))
    )
    assert sum(label for _, label in labelled) >= 40
    assert all(
        label == any(map(sentence.count, TOXIC_WORDS)) for sentence, label in labelled
    )


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_document_do_not_displace_other_documents(
    spark, ending
):
    # Synthetic text with thousands of character n-grams that appear in no other document.
    rng = random.Random(0)
    long_text = " ".join("".join(rng.choices("cjqvwxyz", k=8)) for _ in range(1000))
    toxic_texts = [make_toxic_text(80, n) for n in range(39)] + ["123 456"]
    examples = [(text, 1) for text in toxic_texts] + [
        (make_clean_text(80, n), 0) for n in range(40, 200)
    ]
    examples += [(long_text + ending.format(n), 1) for n in range(100)]

    def get_sentence_labels(labelled_texts):
        records = [(n, *example) for n, example in enumerate(labelled_texts)]
        return rows(
            label_sentences(
                table(spark, records, "doc_id long, text string, label int")
            )
        )

    actual = get_sentence_labels(examples)
    toxic_sentences = {sentence for sentence, label in actual if label}
    assert sum(
        any(sentence in text for sentence in toxic_sentences) for text in toxic_texts
    ) == len(toxic_texts)
    assert sorted(actual) == sorted(get_sentence_labels(set(examples)))


def test_repeated_toxic_word_scores_higher_than_single_occurrence(spark, lenient_model):
    # Spelling variants of one synthetic toxic word.
    single = ["grobbit", "Grobbit!", "g r o b b i t"]
    repeated = ["grobbit " * 39, "grobbit, GROBBIT! grobbit", "g r o b b i t ba " * 3]
    scores = score_texts(
        spark,
        lenient_model,
        [f"{make_clean_text(300, 1)} {suffix}" for suffix in single + repeated],
    )
    assert (scores[:3] < 0.3).all()
    assert (scores[3:] >= 0.3).all()


def test_detects_toxic_word_at_every_offset_of_long_token(spark):
    # Synthetic toxic words of 7 to 20 letters.
    toxic_words = [*TOXIC_WORDS, "quazzlewrench", "vexjowlycrumpwhizzox"]
    sentences = [
        (f"{toxic_words[n % 6]} {make_clean_text(10, n)}", 1) for n in range(60)
    ]
    sentences += [(make_clean_text(10, n), 0) for n in range(60, 900)]
    model = fit_sentences(table(spark, sentences, "sentence string, label int"))
    tokens = {
        token: word for word in toxic_words for token in insert_at_every_offset(word)
    }
    assert (
        score_texts(spark, model, [*tokens, *map(" ".join, tokens)]) >= 0.3
    ).sum() == 2 * len(tokens)
    assert all(
        any(word in span for span in count_spans(token))
        for token, word in tokens.items()
    )
    assert (score_texts(spark, model, insert_at_every_offset("bala")) < 0.3).all()


def test_overlapping_windows_count_toxic_word_once(spark, lenient_model):
    tokens = insert_at_every_offset("fuzzclump")
    assert (score_texts(spark, lenient_model, tokens) < 0.3).all()
    assert (
        score_texts(spark, lenient_model, [token * 3 for token in tokens]) >= 0.3
    ).all()


def test_quality_model_uses_full_text_and_is_independent_of_partitioning(spark):
    texts = [
        make_clean_text(40, n) if n % 2 else make_low_quality_text(40, n)
        for n in range(200)
    ]
    docs = documents(spark, texts)
    labels = table(spark, [(n, n % 2) for n in range(200)], LABEL_SCHEMA)
    model, single_partition_model = (
        train_quality(df, labels, epochs=2) for df in (docs, docs.coalesce(1))
    )
    assert np.array_equal(model.embeddings, single_partition_model.embeddings)
    assert (
        score_texts(
            spark, model, [make_clean_text(n, 1000 + n) for n in (20, 50, 20_000)]
        )
        > 0.7
    ).all()
    unseen = [make_low_quality_text(50, n) for n in range(1000, 1006)] + [
        f"{make_clean_text(500, 1)} {make_low_quality_text(5000, 3)}"
    ]
    assert (score_texts(spark, model, unseen) < 0.3).all()
    edge_case_scores = score_texts(spark, model, EDGE_CASE_TEXTS)
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and ((0 <= edge_case_scores) & (edge_case_scores <= 1)).all()
    )


def test_labelled_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs = table(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (9, 1), (None, 1)],
        LABEL_SCHEMA,
    )
    assert sorted(rows(labelled_sample(docs, labels, 10))) == [(1, 1, "b"), (2, 0, "")]
    assert labelled_sample(docs, labels, 1).count() <= 1


def test_models_trained_without_labels_reject_no_documents(spark):
    docs = documents(spark, [])
    labels = table(spark, [], LABEL_SCHEMA)
    assert (
        score_texts(spark, train_toxicity(docs, labels), EDGE_CASE_TEXTS) < 0.3
    ).all()
    assert (
        score_texts(spark, train_quality(docs, labels), EDGE_CASE_TEXTS) == 0.5
    ).all()


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 4, 2), (jobs.quality_scores, "quality", 5, 0)],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_data, job, label, folds, fold
):
    results = rows(job(spark, sample_data))
    assert len(results) == jobs.read_table(spark, sample_data, "documents").count()
    for doc_id, held_out, score, predicted in results:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)

    true_labels = dict(
        rows(jobs.read_table(spark, sample_data, "labels"), "doc_id", label)
    )
    for value in (0, 1):
        predictions = [
            pred
            for n, held_out, _, pred in results
            if held_out and true_labels.get(n) == value
        ]
        assert predictions.count(value) >= 0.85 * len(predictions) > 0

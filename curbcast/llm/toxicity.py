"""Toxicity scoring using an SVM with a subsequence string kernel and Nystroem approximation.

A few insults make a text toxic regardless of its length, so the SVM classifies word-sized spans.
It is trained on labelled sentences with multiple-instance learning (Andrews et al., 2002): all
spans of a clean sentence must lie on the clean side of the margin, and the highest-scoring span of
a toxic sentence on the toxic side. A logistic link maps a text's top three margins to its score.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from heapq import nlargest
from itertools import filterfalse
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    substr,
    transform,
    xxhash64,
)

from curbcast.llm import string_kernel
from curbcast.llm.batches import slices_by_string_bytes
from curbcast.llm.labelled import labelled_sample
from curbcast.llm.staging import scratch
from curbcast.llm.texts import sanitise_text
from curbcast.session import broadcast_if_small, repartition_for_compute

_MAX_SPAN_LENGTH = 20
# The widest window fits any landmark; narrower windows avoid diluting matches on short landmarks.
_WINDOW_WIDTHS = (10, 15, _MAX_SPAN_LENGTH)
_WINDOW_BATCH_SIZE = 2**16
_WORD = re.compile(r"[^\W_]+")
_SPELLED_OUT = re.compile(r" \w \w(?: \w)+\b")
# Split at a sentence end within 400 characters, falling back to whitespace, then to a hard cut.
_SENTENCE = r"(?m)\S.{0,398}?(?:[.!?](?=\s)|$)|\S.{0,399}(?=\s)|\S{1,400}"
_CUE_LENGTH = 5
_NEGATIVES_PER_PASS = 1000
_MAX_CACHED_SPANS = 300_000
# Coefficients for the top three margins, plus an intercept. The uncalibrated link uses only the
# highest margin, and ranges from 0.02 at a margin of -1 to 0.98 at a margin of 1.
_WORST_SPAN_LINK = (4.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float
    link: tuple[float, ...] = _WORST_SPAN_LINK

    def score(self, text: Column | str) -> Column:
        """Score the full text from 0 to 1. Nulls and texts without words score as clean."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(_logistic(features @ self.link))
                for features in self._evidence(batches)
            )

        return toxicity(sanitise_text(text))

    def margins(self, strings: list[str]) -> np.ndarray:
        return string_kernel.score_strings(self.weights, strings) + self.bias

    def calibrated(self, sample: DataFrame) -> Self:
        """Return a copy with the link fitted to a bounded sample of ``text`` and ``label`` rows.

        If clean documents occasionally contain one suspicious word, a single such word is no
        longer enough to score a text as toxic.
        """

        @arrow_udf("array<double>")
        def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(batch_features.tolist())
                for batch_features in self._evidence(batches)
            )

        table = (
            repartition_for_compute(sample)
            .select(extract_features("text").alias("evidence"), "label")
            .toArrow()
        )
        features = np.array(table["evidence"].to_pylist())
        labels = table["label"].to_numpy()
        features = features.reshape(-1, len(self.link))
        # Use an upper bound on the Hessian so that updates cannot overshoot.
        inv_hessian = np.linalg.inv(features.T @ features / 4 + np.eye(len(self.link)))
        link = np.array(self.link)
        for _ in range(1000):
            link += inv_hessian @ (
                features.T @ (labels - _logistic(features @ link)) + self.link - link
            )
        return replace(self, link=tuple(link))

    def _evidence(self, batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
        """Yield each text's link features: its top three margins, clipped to [-1, 1], and a 1.

        Each occurrence of a span counts separately towards the top three.
        """
        margin_cache = {}
        for texts in batches:
            top_margins = []
            for row_slice in slices_by_string_bytes(texts, 2**20):
                if len(margin_cache) > _MAX_CACHED_SPANS:
                    margin_cache.clear()
                bags = [_words(text) for text in texts[row_slice].to_pylist()]
                uncached_words = set().union(*bags).difference(margin_cache)
                long_words = [
                    word for word in uncached_words if len(word) > _MAX_SPAN_LENGTH
                ]
                short_words = list(uncached_words.difference(long_words))
                margin_cache.update(
                    zip(short_words, zip(self.margins(short_words).tolist()))
                )
                margin_cache.update(
                    zip(long_words, map(self._worst_windows, long_words))
                )
                top_margins += [_top_three_margins(bag, margin_cache) for bag in bags]
                # Evict long words, since each can be as large as a whole document.
                for word in long_words:
                    del margin_cache[word]
            yield np.column_stack([np.clip(top_margins, -1, 1), np.ones(len(texts))])

    def _worst_windows(self, word: str) -> tuple[float, ...]:
        """Return up to three window margins, highest first.

        The selected windows do not overlap, so no insult is counted twice.
        """
        bounds = _window_bounds(len(word))
        top_margins = []
        chunks = np.array_split(bounds, 1 + len(bounds) // _WINDOW_BATCH_SIZE)
        window_batches = (
            [word[start:end] for start, end in chunk.tolist()] for chunk in chunks
        )
        margins = np.concatenate([self.margins(batch) for batch in window_batches])
        while len(margins) and len(top_margins) < 3:
            start, end = bounds[margins.argmax()]
            top_margins.append(float(margins.max()))
            is_disjoint = (bounds[:, 0] >= end) | (bounds[:, 1] <= start)
            bounds = bounds[is_disjoint]
            margins = margins[is_disjoint]
        return tuple(top_margins)


def count_spans(text: str) -> Counter[str]:
    """Count the words in a text, replacing each overlong word with its sliding windows."""
    span_counts = _words(text)
    for word in [word for word in span_counts if len(word) > _MAX_SPAN_LENGTH]:
        count = span_counts.pop(word)
        for start, end in _window_bounds(len(word)).tolist():
            span_counts[word[start:end]] += count
    return span_counts


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000, **fit_kwargs
) -> ToxicityModel:
    """Train on at most ``max_documents`` labelled documents; see :func:`fit_sentences`.

    See :func:`labelled_sample` for null and duplicate rows; other columns are ignored. Texts are
    deduplicated and labelled by majority vote, with ties labelled toxic.
    """
    with scratch(docs.sparkSession) as store:
        sample = store(_deduplicate_texts(labelled_sample(docs, labels, max_documents)))
        return fit_sentences(label_sentences(sample), **fit_kwargs).calibrated(sample)


def label_sentences(documents: DataFrame) -> DataFrame:
    """Derive ``sentence`` and ``label`` from documents with ``doc_id``, ``text`` and ``label``.

    Every sentence of a clean document is labelled clean. Most sentences of a toxic document are
    harmless too, so only the highest-scoring ones are labelled toxic and the rest are dropped. A
    sentence is scored by its character n-gram that is most specific to toxic documents. Texts are
    deduplicated, and every non-blank toxic text yields at least one sentence.
    """
    documents = _deduplicate_texts(documents)
    word_stats = documents.select(
        "label", explode(_words_with_boundary_markers("text")).alias("word")
    )
    word_stats = word_stats.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")
    )
    smoothed_toxic_rate = (F.sum("toxic") / (F.sum("n") + 3)).alias("suspicion")
    cue_scores = (
        word_stats.withColumn("cue", _explode_cues("word"))
        .groupBy("cue")
        .agg(smoothed_toxic_rate)
    )

    sentence = explode(regexp_extract_all("text", lit(_SENTENCE), 0)).alias("sentence")
    sentences = documents.select("doc_id", "label", sentence)
    toxic_sentences = (
        sentences.filter("label = 1")
        .withColumn("word", explode_outer(_words_with_boundary_markers("sentence")))
        .withColumn("cue", _explode_cues("word"))
        .join(broadcast_if_small(cue_scores), "cue", "left")
        .fillna({"suspicion": 0.0})
        .groupBy("doc_id", "sentence")
        .agg(F.max("suspicion").alias("suspicion"))
        .withColumn("highest", F.max("suspicion").over(Window.partitionBy("doc_id")))
        .filter("suspicion >= 0.9 * highest")
    )
    clean_sentences = sentences.filter("label = 0").select(
        "sentence", lit(0).alias("label")
    )
    return clean_sentences.union(toxic_sentences.select("sentence", lit(1)))


def fit_sentences(
    sentences: DataFrame,
    max_toxic: int = 5000,
    max_clean: int = 100_000,
    n_landmarks: int = 512,
    cost: float = 10.0,
    n_passes: int = 5,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the SVM to at most ``max_toxic`` and ``max_clean`` rows of ``sentence`` and ``label``.

    Each pass selects the highest-scoring span of every toxic sentence, mines hard negatives from
    the clean spans, and picks landmarks from both. The first pass has no margins yet, so it ranks
    toxic spans by character n-gram score. If either class is missing, every text scores as clean.
    """

    def collect_bags(label: int, limit: int):
        class_df = sentences.filter(col("label") == label).select(
            sanitise_text("sentence").alias("text")
        )
        texts = (
            class_df.distinct().orderBy(xxhash64("text")).limit(limit).toArrow()["text"]
        )
        return (sorted(count_spans(text.as_py())) for text in texts)

    toxic_bags = list(collect_bags(1, max_toxic))
    toxic_counts = Counter(span for bag in toxic_bags for span in bag)
    clean_counts = Counter(span for bag in collect_bags(0, max_clean) for span in bag)
    # Assign each span to its majority class to tolerate label noise.
    suspect_spans = [
        span for span, count in toxic_counts.most_common() if count > clean_counts[span]
    ]
    clean_spans = [
        span
        for span, count in clean_counts.most_common()
        if count >= toxic_counts[span]
    ]
    if not suspect_spans or not clean_spans:
        return ToxicityModel(
            np.zeros(string_kernel.N_SUBSEQUENCES, np.float32), -np.inf
        )

    # Use one span per sentence even on the first pass, or rare clean spans would outweigh insults.
    span_scores = _score_suspect_spans(suspect_spans, toxic_bags, clean_counts)
    candidate_bags = [
        [span for span in bag if span in span_scores] for bag in toxic_bags
    ]
    negative_order = np.random.default_rng(seed).permutation(len(clean_spans))
    negatives = []
    for _ in range(n_passes):
        hard_negatives = [
            clean_spans[index] for index in negative_order[:_NEGATIVES_PER_PASS]
        ]
        negatives = list(dict.fromkeys(hard_negatives + negatives))
        positives = Counter(
            max(bag, key=span_scores.get) for bag in candidate_bags if bag
        )
        model = _fit_spans(positives, negatives, n_landmarks, cost)
        span_scores = dict(zip(suspect_spans, model.margins(suspect_spans)))
        negative_order = np.argsort(-model.margins(clean_spans), kind="stable")
    return model


def _words(text: str) -> Counter[str]:
    """Count lower-cased words, plus variants with inner punctuation or letter spacing removed."""
    text = text.lower()
    word_counts = Counter(text.split())
    for token in list(filterfalse(str.isalnum, word_counts)):
        count = word_counts.pop(token)
        words = _WORD.findall(token)
        for word in [*words, "".join(words)] if len(words) > 1 else words:
            word_counts[word] = word_counts.get(word, 0) + count
    word_counts.update(
        match.replace(" ", "") for match in _SPELLED_OUT.findall(f" {text}")
    )
    return word_counts


def _window_bounds(length: int) -> np.ndarray:
    """Return the start and end offsets of each sliding window over an overlong word."""
    bounds_by_width = (
        np.arange(length - width + 1)[:, None] + [0, width] for width in _WINDOW_WIDTHS
    )
    return np.concatenate(list(bounds_by_width))


def _top_three_margins(
    bag: Counter[str], margins: dict[str, tuple[float, ...]]
) -> list[float]:
    top_words = nlargest(3, bag, key=margins.get)
    repeated_margins = [
        margin for word in top_words for margin in margins[word] * min(bag[word], 3)
    ]
    return sorted([*repeated_margins, -1.0, -1.0, -1.0])[:-4:-1]


def _deduplicate_texts(documents: DataFrame) -> DataFrame:
    majority_label = (avg("label") >= 0.5).cast("int").alias("label")
    return documents.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), majority_label
    )


def _words_with_boundary_markers(text_col: str) -> Column:
    words = regexp_extract_all(
        lower(text_col), lit(rf"\p{{L}}{{1,{_MAX_SPAN_LENGTH}}}"), 0
    )
    return transform(
        array_distinct(words), lambda word: concat(lit("<"), word, lit(">"))
    )


def _explode_cues(word_col: str) -> Column:
    starts = sequence(lit(1), greatest(F.length(word_col) - _CUE_LENGTH + 1, lit(1)))
    return explode(
        transform(starts, lambda start: substr(word_col, start, lit(_CUE_LENGTH)))
    )


def _score_suspect_spans(
    spans: list[str], toxic_bags: list[list[str]], clean_counts: Counter
) -> dict[str, float]:
    """Score each span by its character n-gram that is most specific to toxic sentences."""

    def extract_cues(span: str) -> set[str]:
        padded = f"<{span}>"
        starts = range(max(len(padded) - _CUE_LENGTH + 1, 1))
        return {padded[start : start + _CUE_LENGTH] for start in starts}

    toxic_counts = Counter(
        cue for bag in toxic_bags for cue in set().union(*map(extract_cues, bag))
    )
    totals = toxic_counts.copy()
    for span, count in clean_counts.items():
        for cue in toxic_counts.keys() & extract_cues(span):
            totals[cue] += count
    return {
        span: max(toxic_counts[cue] / (totals[cue] + 3) for cue in extract_cues(span))
        for span in spans
    }


def _fit_spans(
    positives: Counter, negatives: list[str], n_landmarks: int, cost: float
) -> ToxicityModel:
    toxic_spans, counts = map(list, zip(*positives.most_common()))
    nystroem = string_kernel.Nystroem(
        (toxic_spans[: n_landmarks // 2] + negatives)[:n_landmarks]
    )
    features = nystroem.coordinates(toxic_spans + negatives)
    labels = np.repeat([1.0, -1.0], [len(toxic_spans), len(negatives)])
    costs = cost * np.append(counts, np.ones(len(negatives)))
    *weights, bias = _fit_linear_svm(
        np.column_stack([features, np.ones(len(features))]), labels, costs
    )
    return ToxicityModel(nystroem.subsequence_weights(np.array(weights)), bias)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise the L2-regularised squared hinge loss using Newton's method."""
    support = np.ones(len(features), bool)
    for _ in range(50):
        weighted_features = features[support].T * costs[support]
        hessian = np.eye(features.shape[1]) + weighted_features @ features[support]
        weights = np.linalg.solve(hessian, weighted_features @ labels[support])
        previous_support = support
        support = labels * (features @ weights) < 1
        if (support == previous_support).all():
            break
    return weights


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)

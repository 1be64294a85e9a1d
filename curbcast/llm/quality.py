"""A text quality classifier based on supervised subword embeddings.

Follows Joulin et al. (2017), *Bag of Tricks for Efficient Text Classification*. Words, word bigrams
and character n-grams are hashed to rows of an embedding table. A text's embeddings are mean-pooled
and passed to a softmax layer. Both layers are trained with stochastic gradient descent (SGD): in
each epoch, tasks train on separate shards and the resulting weights are averaged.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, pmod, sequence, xxhash64

from curbcast.llm.batches import Batches, group_batches_by_key
from curbcast.llm.labelled import labelled_sample
from curbcast.llm.staging import scratch
from curbcast.llm.texts import sanitise_text
from curbcast.session import materialize

_MAX_NGRAM_LENGTH = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Minimum SGD steps per shard per epoch; small samples are repeated to reach it.
_STEPS_PER_SHARD = 2500
# Capped because each shard sends a full model to the driver every epoch.
_MAX_SHARDS = 8


@dataclass
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text, treating null as an empty string."""
        # Mean pooling is linear, so the logit difference can be precomputed per embedding row.
        log_odds = self.embeddings @ (self.output[1] - self.output[0])

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            mean_log_odds = [
                log_odds[hashed_ngrams(value.as_py(), len(log_odds))].mean()
                for value in texts
            ]
            return pa.array(
                0.5 + 0.5 * np.tanh(np.array(mean_log_odds, np.float64) / 2)
            )

        return quality(sanitise_text(text))

    def descend(self, text: str, label: int, rate: float) -> None:
        """Apply one SGD step on the cross-entropy loss for a single example."""
        rows, counts = np.unique(
            hashed_ngrams(text, len(self.embeddings)), return_counts=True
        )
        frequencies = (counts / counts.sum()).astype(np.float32)
        vectors = self.embeddings.take(rows, axis=0)
        mean_embedding = frequencies @ vectors
        logits = self.output @ mean_embedding
        logit_grad = np.exp(logits - np.logaddexp.reduce(logits))
        logit_grad[label] -= 1

        # Scale the update so the change in the mean embedding is independent of text length.
        vectors -= np.outer(
            frequencies / (frequencies @ frequencies), rate * logit_grad @ self.output
        )
        self.embeddings[rows] = vectors
        self.output -= rate / len(mean_embedding) * np.outer(logit_grad, mean_embedding)


def hashed_ngrams(text: str, n_rows: int) -> np.ndarray:
    """Hash words, word bigrams, character 3- to 5-grams and an end marker to embedding row indices.

    Case and punctuation are preserved. All bigrams of two identical words share one row, so word
    repetition is learned as a single feature rather than separately for each word.
    """
    padded_text = f" {' '.join(text.split())} "
    word_hashes = np.fromiter(map(zlib.crc32, padded_text.encode().split()), np.uint32)
    bigram_hashes = np.where(
        word_hashes[:-1] == word_hashes[1:],
        1,
        word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:],
    )
    hashes = [np.zeros(1, np.uint32), word_hashes, bigram_hashes]

    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    ngram_hashes = code_points[:-1] * _HASH_MULTIPLIER + code_points[1:]
    for length in range(3, _MAX_NGRAM_LENGTH + 1):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        hashes.append(ngram_hashes)
    return (np.concatenate(hashes) * _HASH_MULTIPLIER).astype(np.int64) * n_rows >> 32


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 15_000,
    n_rows: int = 2**18,
    dimensions: int = 8,
    epochs: int = 4,
    rate: float = 0.5,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``label`` from the full ``text`` of up to ``max_documents`` documents.

    The result is independent of input partitioning. With no labelled rows, the model scores every
    text 0.5. See :func:`labelled_sample` for null and duplicate handling; other columns are ignored.
    """
    output_weights = np.random.default_rng(seed).normal(
        0, dimensions**-0.5, (2, dimensions)
    )
    model = QualityModel(
        np.zeros((n_rows, dimensions), np.float32), output_weights.astype(np.float32)
    )
    with scratch(docs.sparkSession) as store:
        sample = store(labelled_sample(docs, labels, max_documents))
        if not (n_documents := sample.count()):
            return model
        examples = materialize(_shuffled_shards(sample, n_documents, seed))

    for epoch in range(epochs):
        train_shards = partial(_descend, start=model, rate=rate * (1 - epoch / epochs))
        shard_models = examples.mapInArrow(
            train_shards, "shard long, weights binary"
        ).toArrow()
        ordered_weights = (
            shard_models["weights"][row] for row in np.argsort(shard_models["shard"])
        )
        weight_sum = sum(
            np.frombuffer(weights.as_buffer(), np.float32)
            for weights in ordered_weights
        )
        model = QualityModel(
            *np.split(weight_sum.reshape(-1, dimensions) / len(shard_models), [n_rows])
        )
    return model


def _shuffled_shards(sample: DataFrame, n_documents: int, seed: int) -> DataFrame:
    n_shards = min(max(n_documents // _STEPS_PER_SHARD, 1), _MAX_SHARDS)
    repeats = sequence(lit(1), lit(-(-_STEPS_PER_SHARD // n_documents)))
    examples = sample.withColumn("repeat", explode(repeats))
    examples = examples.withColumn("draw", xxhash64("doc_id", "repeat", lit(seed)))
    examples = examples.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    examples = examples.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "draw"
    )
    return examples.select("shard", "label", "text")


def _descend(
    batches: Batches, start: QualityModel, rate: float
) -> Iterator[pa.RecordBatch]:
    for (shard,), shard_batches in group_batches_by_key(batches, "shard"):
        model = QualityModel(start.embeddings.copy(), start.output.copy())
        for batch in shard_batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                model.descend(text.as_py(), label, rate)
        weights = model.embeddings.tobytes() + model.output.tobytes()
        yield pa.record_batch({"shard": [shard], "weights": [weights]})

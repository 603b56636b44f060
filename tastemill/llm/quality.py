"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are unigrams and bigrams of words and word shapes. A shape encodes a word's character classes
and whether it repeats the previous word, so that all-caps text, symbols and repetition are detected even in
unseen words. A feature's value is the square root of its frequency relative to the text's word count.

Each learner runs follow-the-regularized-leader (McMahan et al., "Ad click prediction: a view from the
trenches", 2013) on its partition of the examples, and the learners' weights are averaged.
"""

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.corpus import text_bytes, materialize_and_clean_shuffle
from tastemill.llm.words import Words, chained, splitmix64, slice_batches_by_bytes
from tastemill.operators.ordering import top_n
from tastemill.operators.sizes import repartition_to_cores

FEATURE_BITS = 20

# Character classes used in word shapes. All other bytes, such as those of non-ASCII letters, form one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_CHAR_CLASS_BITS = bytes(
    (
        0
        if chr(byte) in string.whitespace
        else 1
        << next((i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 6)
    )
    for byte in range(256)
)
_REPEATS_BIT = 1 << 7


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses at most `max_examples` labelled documents, about `learner_examples` per task."""

    max_examples: int = 40_000
    learner_examples: int = 5_000
    epochs: int = 4
    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of the `2 ** FEATURE_BITS` hashed features."""

    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for the `text` column. A text with no words is scored on the bias alone."""
        weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = slice_batches_by_bytes([pa.record_batch({"text": texts})])
            margins = [
                _Features.of(batch["text"].to_pylist()).dot(weights.value)
                for batch in batches
            ]
            return pa.array(_sigmoid(np.concatenate([np.empty(0), *margins])))

        return probability(text_bytes())


def fit_quality(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the binary `label` column of `labels`, joined to `docs` on `doc_id`.

    Examples are sampled by lowest id hash, so runs are reproducible. An id with multiple texts yields one
    example, and multiple labels for an id are averaged. Null ids and labels other than 0 or 1 are dropped.
    With no examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = materialize_and_clean_shuffle(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(training.max_examples)
    )
    n_learners = max(1, math.ceil(sampled_labels.count() / training.learner_examples))

    examples = docs.select("doc_id", text_bytes()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    assigned_examples = top_n(examples, ["doc_id"], [F.xxhash64("text")], 1).select(
        "doc_id",
        "text",
        "label",
        F.pmod(F.hash("doc_id"), F.lit(n_learners)).alias("learner"),
    )

    def fit_partition(partition: pa.Table) -> pa.Table:
        weights = _fit_ftrl(partition.sort_by("doc_id"), training)
        features = np.flatnonzero(weights)
        return pa.table(
            {"feature": features, "weight": weights[features].astype(np.float32)}
        )

    grouped_examples = assigned_examples.repartitionById(n_learners, "learner").groupBy(
        "learner"
    )
    learner_weights = grouped_examples.applyInArrow(
        fit_partition, "feature bigint, weight float"
    )
    mean_weights = (
        learner_weights.groupBy("feature")
        .agg((F.sum("weight") / n_learners).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicates and null ids. Only the text is scored."""
    return repartition_to_cores(docs).select(
        "doc_id", model.score(docs.sparkSession).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, unchanged."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


@dataclass(frozen=True)
class _Features:
    """A sparse CSR feature matrix: text `t` has entries `[bounds[t], bounds[t + 1])`, starting with the bias."""

    bounds: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Features":
        words = Words.of(texts)
        hashes = words.hashes()
        class_bits = np.frombuffer(
            words.data.tobytes().translate(_CHAR_CLASS_BITS), np.uint8
        )
        shapes = np.bitwise_or.reduceat(class_bits, words.starts).astype(np.uint64)
        row_keys = np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
        word_row_keys = np.repeat(row_keys[:-1], words.counts)
        same_text = word_row_keys[1:] == word_row_keys[:-1]
        shapes[1:][same_text & (hashes[1:] == hashes[:-1])] |= _REPEATS_BIT

        entry_keys = [row_keys[:-1]]
        for unigrams in (hashes, splitmix64(shapes)):
            bigrams = chained(unigrams[:-1], unigrams[1:])
            entry_keys += [
                word_row_keys | _feature_index(unigrams),
                (word_row_keys[1:] | _feature_index(bigrams))[same_text],
            ]
        entry_keys, counts = np.unique(np.concatenate(entry_keys), return_counts=True)
        bounds = np.searchsorted(entry_keys, row_keys)
        values = np.sqrt(
            counts / np.repeat(np.maximum(words.counts, 1), np.diff(bounds))
        ).astype(np.float32)
        values[bounds[:-1]] = 1
        return cls(
            bounds, (entry_keys & (2**FEATURE_BITS - 1)).astype(np.int32), values
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            (weights[self.indices] * self.values).astype(np.float64), self.bounds[:-1]
        )

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(
            zip(
                *(
                    np.split(entries, self.bounds[1:-1])
                    for entries in (self.indices, self.values)
                )
            )
        )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to feature indices, reserving index 0 for the bias."""
    return np.maximum(hashes >> (64 - FEATURE_BITS), 1)


def _fit_ftrl(examples: pa.Table, training: TrainingConfig) -> np.ndarray:
    batches = slice_batches_by_bytes(examples.to_batches())
    vectors = [
        vector
        for batch in batches
        for vector in _Features.of(batch["text"].to_pylist()).rows()
    ]
    labels = examples["label"].to_numpy()
    compute_weights = partial(_compute_ftrl_weights, training=training)
    gradient_sums, norms = np.zeros((2, 2**FEATURE_BITS))
    for epoch in range(training.epochs):
        for example_idx in np.random.default_rng(epoch).permutation(len(vectors)):
            indices, values = vectors[example_idx]
            gradient_sum = gradient_sums[indices]
            norm = norms[indices]
            weights = compute_weights(gradient_sum, norm)
            gradient = (
                _sigmoid((weights * values).sum()) - labels[example_idx]
            ) * values
            norms[indices] = new_norm = np.sqrt(norm**2 + gradient**2)
            gradient_sums[indices] = (
                gradient_sum + gradient - (new_norm - norm) / training.alpha * weights
            )
    return compute_weights(gradient_sums, norms)


def _compute_ftrl_weights(
    pull: np.ndarray, norm: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Minimize the cumulative regularized loss, given each feature's adjusted gradient sum (`pull`) and `norm`."""
    soft_thresholded = pull - np.clip(pull, -training.l1, training.l1)
    return -soft_thresholded / ((training.beta + norm) / training.alpha + training.l2)


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)

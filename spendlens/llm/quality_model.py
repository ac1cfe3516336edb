"""Logistic regression over hashed word and character n-grams, with calibrated probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from spendlens.llm.texts import (
    ROW_BITS,
    RangeHasher,
    Texts,
    sliding_window_starts,
    iter_slices,
)

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Features:
    """Feature hashing of n-grams into ``2 ** bits`` buckets, preserving case and punctuation."""

    word_orders: tuple[int, ...] = (1, 2)
    character_orders: tuple[int, ...] = (2, 4)
    bits: int = 18

    def __post_init__(self):
        if self.bits + ROW_BITS > 32:
            raise ValueError(f"Features can have at most {32 - ROW_BITS} bits")

    def of(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, bucket and value of every nonzero feature, sorted by row.

        Each value is the square root of the bucket's relative frequency in the text. This gives
        unit L2 norm regardless of text length and keeps frequent n-grams from dominating.
        """
        mask = np.uint32((1 << self.bits) - 1)
        keys = [
            rows.astype(np.uint32) << self.bits | hashes.astype(np.uint32) & mask
            for rows, hashes in self._ngrams(texts)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        return (
            rows,
            keys & mask,
            np.sqrt(counts / np.bincount(rows, counts)[rows], dtype=np.float32),
        )

    def vectors(self, column: pa.Array) -> list[Vector]:
        """Return a sparse ``(buckets, values)`` feature vector for each text."""
        vectors = []
        for _, texts in iter_slices(column):
            rows, buckets, values = self.of(texts)
            split_indices = np.searchsorted(rows, np.arange(1, len(texts)))
            vectors += zip(
                np.split(buckets, split_indices), np.split(values, split_indices)
            )
        return vectors

    def _ngrams(self, texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = texts.words()
        hasher = RangeHasher(words.data)
        for order in self.word_orders:
            rows, starts = words.runs(order)
            yield rows, ~hasher(words.offsets[:-order], words.offsets[order:])[starts]
        offsets = np.flatnonzero(np.append(texts.data & 0xC0 != 0x80, True))
        hasher = RangeHasher(texts.data)
        for order in self.character_orders:
            rows, starts = sliding_window_starts(
                np.searchsorted(offsets, texts.bounds), order
            )
            yield rows, hasher(offsets[:-order], offsets[order:])[starts]


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Weights and intercept with calibration applied. Model size depends only on ``features``."""

    features: Features
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        rows, buckets, values = self.features.of(texts)
        margins = np.bincount(rows, self.weights[buckets] * values, len(texts))
        return _sigmoid(margins + self.intercept)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_examples`` labelled rows are sampled using a seeded hash."""

    max_examples: int = 20_000
    task_examples: int = 2_500
    folds: int = 3
    steps: int = 6_000
    learning_rate: float = 2.0
    seed: int = 0


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    is_eligible: Column,
    features: Features,
    config: TrainingConfig,
) -> QualityModel:
    """Fit a classifier on the full text of documents with a ``quality`` label of 0 or 1.

    ``is_eligible`` is a predicate on ``text`` that filters the examples after sampling.

    Each task fits its partition of the examples once per fold, holding that fold out, and all
    weights are averaged (McDonald, Hall and Mann, 2010). Out-of-fold margins calibrate the result.
    """
    doc_hash = xxhash64(lit(config.seed), "doc_id")
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .orderBy(doc_hash)
        .limit(config.max_examples)
    )
    n_tasks = max(ceil(sampled_labels.count() / config.task_examples), 1)
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .filter(is_eligible)
        .select(
            doc_hash.alias("draw"),
            pmod(doc_hash, n_tasks).cast("int").alias("task"),
            "label",
            "text",
        )
    )
    results = (
        examples.repartitionById(n_tasks, "task")
        .groupBy("task")
        .applyInArrow(
            lambda partition: _fit_partition(partition, features, config),
            "weights array<float>, margins array<double>, labels array<double>",
        )
        .toArrow()
    )
    weights, margins, y_true = (
        column.combine_chunks().flatten().to_numpy() for column in results
    )
    mean_weights = weights.reshape(len(results), (1 << features.bits) + 1).sum(
        axis=0
    ) / max(len(results), 1)
    slope, intercept = calibrate(margins, y_true)
    return QualityModel(
        features, slope * mean_weights[:-1], slope * float(mean_weights[-1]) + intercept
    )


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that calibrate ``sigmoid(slope * margin + intercept)``.

    The targets are smoothed so that separable classes give a finite slope (Platt, 1999).
    """
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.array([0.0, np.log((n_pos + 1) / (n_neg + 1))])
    for _ in range(50 if n_pos and n_neg else 0):
        predicted = _sigmoid(inputs @ params)
        hessian = inputs.T * (predicted * (1 - predicted)) @ inputs + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (predicted - targets))
        params = min(
            (params - newton_step / 4**backtrack for backtrack in range(4)),
            key=log_loss,
        )
    return float(params[0]), float(params[1])


def _fit_partition(
    partition: pa.Table, features: Features, config: TrainingConfig
) -> pa.Table:
    partition = partition.sort_by("draw")
    vectors = features.vectors(partition["text"].combine_chunks())
    labels = partition["label"].to_numpy()
    fold_ids = labels.argsort(kind="stable").argsort() % config.folds
    mean_weights = np.zeros((1 << features.bits) + 1, np.float32)
    margins = np.zeros(len(partition))
    for fold in range(config.folds):
        examples = [
            (*vectors[row], labels[row]) for row in np.flatnonzero(fold_ids != fold)
        ]
        weights = _run_sgd(examples, len(mean_weights), config)
        mean_weights += weights / config.folds
        for row in np.flatnonzero(fold_ids == fold):
            buckets, values = vectors[row]
            margins[row] = weights[buckets] @ values + weights[-1]
    return pa.table(
        {"weights": [mean_weights], "margins": [margins], "labels": [labels]}
    )


def _run_sgd(
    examples: list[tuple], n_weights: int, config: TrainingConfig
) -> np.ndarray:
    """Minimize log loss with stochastic gradient descent. The last weight is the intercept."""
    weights = np.zeros(n_weights, np.float32)
    for step, (buckets, values, label) in zip(range(config.steps), cycle(examples)):
        active_weights = weights[buckets]
        lr = config.learning_rate * (1 - step / config.steps)
        update = np.float32(
            lr * (label - _sigmoid(active_weights @ values + weights[-1]))
        )
        weights[buckets] = active_weights + update * values
        weights[-1] += update
    return weights


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

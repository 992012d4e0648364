"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed unigrams, stems, bigrams and skip-grams with a one-word gap. They are binary, so
an insult contributes as much in a long text as in a short one. Learning rates are per coordinate,
and the L1 penalty keeps nearly all weights at zero.

Updates are sequential, so the examples are partitioned into shards of bounded size. Each task
trains on one shard, and Spark averages the sparse weights. Scoring needs no shuffle.
"""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, lit, octet_length, pmod

from specsift.llm.batches import apply_text_udf, release_memory
from specsift.llm.labelled import with_labels
from specsift.llm.logistic import sigmoid
from specsift.sources.storage import ScratchTable

# Target amount of training text per task.
SHARD_BYTES = 24 << 20

_WORD = re.compile(r"\w+")
_STEM_LETTERS = 5
# An odd multiplier for each distance between the two words of a pair.
_PAIR_HASH_MULTIPLIERS = {
    1: np.uint64(0x9E3779B97F4A7C15),
    2: np.uint64(0xC2B2AE3D27D4EB4F),
}
# Word pairs far outnumber unigrams, so they are scaled down to need more evidence for a weight.
_PAIR_VALUE = 0.25
# Pseudo-count of average-label texts added to each feature, which shrinks the value of rare ones.
_SMOOTHING_TEXTS = 5


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. ``min_texts`` is a feature's minimum document frequency per shard."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 10
    min_texts: int = 2

    def fit(
        self, examples: Iterable[np.ndarray], labels: np.ndarray
    ) -> "ToxicityModel":
        """Fit a model on feature arrays from :func:`extract_hashed_features`."""
        examples = list(examples)
        # Count one of eight hash ranges at a time to avoid a second copy of all features.
        buckets = ([hashes[hashes >> 29 == i] for hashes in examples] for i in range(8))
        known = np.concatenate(
            [_find_frequent_values(bucket, self.min_texts) for bucket in buckets]
        )
        for i, features in enumerate(examples):
            # The coordinate after the last feature is the bias, which is active in every example.
            examples[i] = np.append(
                _find_feature_indices(known, features), len(known)
            ).astype(np.int32)
        values = _compute_feature_values(known, examples, labels)
        l1 = np.append(np.full(len(known), self.l1), 0.0)
        z = np.zeros(len(values))
        grad_sq_sums = np.zeros(len(values))
        rng = np.random.default_rng(0)
        for epoch in range(1, self.epochs + 1):
            for i in rng.permutation(len(examples)):
                active = examples[i]
                active_values = values[active]
                old_sums = grad_sq_sums[active]
                # Repeated passes add no new evidence, so the L1 penalty grows with each epoch.
                weights = self._weights(z[active], old_sums, l1[active] * epoch**0.5)
                gradient = (
                    sigmoid(weights @ active_values) - labels[i]
                ) * active_values
                grad_sq_sums[active] = new_sums = old_sums + gradient**2
                z[active] += (
                    gradient - (new_sums**0.5 - old_sums**0.5) / self.alpha * weights
                )
        weights = self._weights(z, grad_sq_sums, l1 * self.epochs**0.5) * values
        nonzero = np.flatnonzero(weights[:-1])
        return ToxicityModel(known[nonzero], weights[nonzero], float(weights[-1]))

    def _weights(
        self, z: np.ndarray, grad_sq_sums: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -l1, l1)
        return -soft_thresholded / (
            (self.beta + grad_sq_sums**0.5) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Long texts are not truncated.

        Nulls and texts without words are scored on the bias alone.
        """
        return apply_text_udf(self._score, pa.float64(), text)

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows whose ``text`` scores below the threshold, with all columns unchanged.

        Rows are scored independently, so duplicate rows are either all kept or all dropped.
        """
        return documents.filter(self.score("text") < threshold)

    def _score(self, text: str) -> float:
        weight_sum = self.weights[
            _find_feature_indices(self.features, extract_hashed_features(text))
        ].sum()
        return float(sigmoid(self.bias + weight_sum))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    learner: FtrlConfig = FtrlConfig(),
    max_examples: int = 40_000,
    max_weights: int = 1_000_000,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``label``; 1 means toxic.

    At most ``max_examples`` ids are used, selected by :func:`~specsift.llm.labelled.with_labels`.
    Duplicate documents count as separate examples, null text is treated as empty, and other columns
    are ignored. With no examples, the model classifies nothing as toxic. The model is sent to every
    task, so a ``ValueError`` is raised if it has more than ``max_weights`` weights.
    """
    examples = ScratchTable(
        with_labels(documents.select("doc_id", "text"), labels, max_examples),
        bytes=F.sum(octet_length("text")),
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard, [("doc_id", "ascending"), ("text", "ascending")])
        texts = (shard["text"][row].as_py() or "" for row in order.to_pylist())
        model = learner.fit(
            map(extract_hashed_features, texts), shard["label"].take(order).to_numpy()
        )
        release_memory()
        features = pa.array([*model.features.tolist(), None], pa.int64())
        return pa.table(
            {"feature": features, "weight": np.append(model.weights, model.bias)}
        )

    num_shards = (examples.totals["bytes"] or 0) // SHARD_BYTES + 1
    weight_sums = (
        examples.rows.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature bigint, weight double")
        .groupBy("feature")
        # Sum as decimals so the result does not depend on row order.
        .agg(F.sum(col("weight").cast("decimal(20,10)")).cast("double"), count("*"))
        .toDF("feature", "weight", "shards")
        .orderBy(asc_nulls_first("feature"))
        .take(max_weights + 2)
    )
    examples.release()
    if len(weight_sums) > max_weights + 1:
        raise ValueError(
            f"the model has more than {max_weights} weights; raise the L1 penalty"
        )
    if not weight_sums:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -np.inf)
    bias_row, *feature_rows = weight_sums
    return ToxicityModel(
        np.array([row.feature for row in feature_rows], np.uint32),
        np.array([row.weight for row in feature_rows]) / bias_row.shards,
        bias_row.weight / bias_row.shards,
    )


def extract_hashed_features(text: str) -> np.ndarray:
    """Return a text's sorted, distinct 32-bit feature hashes: odd for word pairs, otherwise even."""
    words = _WORD.findall(text.casefold())
    stems = {word[:_STEM_LETTERS] for word in words if len(word) >= _STEM_LETTERS}
    word_hashes = _hash_words(words, seed=0)
    unigrams = np.append(word_hashes, _hash_words(stems, seed=1)) >> 33 << 1
    pairs = (
        (word_hashes[:-distance] * multiplier + word_hashes[distance:]) >> 32 | 1
        for distance, multiplier in _PAIR_HASH_MULTIPLIERS.items()
    )
    return _find_frequent_values(
        [hashes.astype(np.uint32) for hashes in (unigrams, *pairs)], times=1
    )


def _hash_words(words: Collection[str], seed: int) -> np.ndarray:
    digests = map(xxhash.xxh3_64_intdigest, map(str.encode, words), repeat(seed))
    return np.fromiter(digests, np.uint64, len(words))


def _compute_feature_values(
    known: np.ndarray, examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Compute the value each feature takes when present; the bias has value 1.

    The value measures how far the labels of texts with that feature deviate from the mean, similar
    to Wang and Manning (2012). This downweights common neutral words relative to informative ones.
    """
    doc_freqs = np.zeros(len(known) + 1)
    deviation_sums = np.zeros(len(known) + 1)
    for active, deviation in zip(examples, labels - labels.mean()):
        doc_freqs[active] += 1
        deviation_sums[active] += deviation
    mean_deviations = np.abs(deviation_sums[:-1]) / (doc_freqs[:-1] + _SMOOTHING_TEXTS)
    return np.append(mean_deviations * np.where(known & 1, _PAIR_VALUE, 1.0), 1.0)


def _find_frequent_values(arrays: list[np.ndarray], times: int) -> np.ndarray:
    """Return the distinct values with at least ``times`` occurrences, in ascending order."""
    values = np.concatenate(arrays)
    values.sort()
    shifted = values[times - 1 :]
    mask = shifted == values[: len(shifted)]
    mask[:-1] &= shifted[:-1] != shifted[1:]
    return shifted[mask]


def _find_feature_indices(known: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the indices of ``features`` in the sorted array ``known``, skipping missing ones."""
    indices = np.searchsorted(known, features)
    in_bounds = indices < len(known)
    return indices[in_bounds][known[indices[in_bounds]] == features[in_bounds]]

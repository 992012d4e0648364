"""Document quality scoring with a Bradley-Terry pairwise preference model.

A document's raw score (``merit``) is a weighted sum of its features. The log odds that one document
is preferred to another equal the difference of their raw scores, so the weights are fitted with a
logistic loss on feature differences. Raw scores have no natural zero, so the threshold between
high and low quality is set at a quantile of the raw scores of the whole corpus.

Document text is processed within its partition and never shuffled.
"""

import math
import operator
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor

from specsift.llm.batches import apply_text_udf
from specsift.llm.labelled import with_labels
from specsift.llm.logistic import fit_logistic, sigmoid
from specsift.sources.storage import write_scratch_table

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_GROUP_OF_BYTE = bytes(
    next(
        (index for index, group in enumerate(_BYTE_GROUPS) if byte in group),
        len(_BYTE_GROUPS),
    )
    for byte in range(256)
)
# Knots of the piecewise-linear encoding that lets each statistic have a nonlinear effect.
_KNOTS = np.array([0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0])
_RIDGE = 0.1
# Histogram bin width for raw scores. The weights bound the score range, and thus the bin count.
_BIN_WIDTH = 1 / 256


def measures(text: str) -> np.ndarray:
    """Compute composition, length and repetition statistics of the full text, each in [0, 1]."""
    data = text.encode()
    words, lines = data.split(), data.splitlines()
    n_bytes = max(len(data), 1)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_groups = np.frombuffer(data.translate(_GROUP_OF_BYTE), np.uint8)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    text_stats = (
        math.log1p(len(words)) / 12,
        word_lengths.sum() / n_words / 20,
        np.count_nonzero(word_lengths <= 3) / n_words,
        np.count_nonzero(word_lengths > 20) / n_words,
        1 - len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(words[2:]) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        1 - len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        len(zlib.compress(data, 1)) / n_bytes,
    )
    byte_fractions = np.bincount(byte_groups, minlength=len(_BYTE_GROUPS) + 1) / n_bytes
    return np.minimum(np.append(byte_fractions, text_stats), 1.0)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Feature weights, and the slope and intercept mapping raw scores to high-quality log odds."""

    weights: np.ndarray
    calibration: tuple[float, float]

    def merit(self, text: Column | str) -> Column:
        """Compute the raw score of the full text, treating null as an empty string."""
        return apply_text_udf(
            partial(_raw_score, weights=self.weights), pa.float64(), text
        )

    def score(
        self,
        documents: DataFrame,
        poor_share: float | None = None,
        score_at_cut: float = 0.5,
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``merit`` (the raw score) for every row.

        Scores range from 0 to 1 and increase with the raw score. The lowest ``poor_share`` of rows
        score below ``score_at_cut``; by default this is the model's expected low-quality fraction.
        Tied rows, such as duplicates, fall on the same side of the threshold, so the fraction is
        approximate. Null ids are preserved, other columns are ignored, and empty input returns an
        empty DataFrame.
        """
        scores_df = write_scratch_table(
            documents.select("doc_id", self.merit("text").alias("merit"))
        )
        odds_against = exp(self._quantile(scores_df, poor_share) - col("merit"))
        score = score_at_cut / (score_at_cut + (1 - score_at_cut) * odds_against)
        return scores_df.select("doc_id", score.alias("score"), "merit")

    def _quantile(self, df: DataFrame, fraction: float | None) -> float:
        """Approximate the raw score quantile at ``fraction``, midway between two non-empty bins."""
        histogram = sorted(
            df.groupBy(floor(col("merit") / _BIN_WIDTH)).count().collect()
        )
        if not histogram:
            return 0.0
        bins, counts = np.array(histogram, float).T
        centres, (slope, intercept) = (bins + 0.5) * _BIN_WIDTH, self.calibration
        low_quality_prob = (
            1 - sigmoid(slope * centres + intercept) if fraction is None else fraction
        )
        index = np.abs(
            np.append(0, counts.cumsum()) - (counts * low_quality_prob).sum()
        ).argmin()
        padded = [centres[0] - 2, *centres, centres[-1] + 2]
        return float(padded[index] + padded[index + 1]) / 2


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_pairs: int = 20_000,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``label`` (1 means high quality).

    Collects text statistics for at most ``max_examples`` ids and samples ``n_pairs`` (positive,
    negative) preference pairs from them. Rows are deduplicated by id, null text is treated as
    empty, and other columns are ignored. If either class is missing, all raw scores are equal and
    all documents are rated high quality, unless every label is negative.
    """
    stats = apply_text_udf(measures, pa.list_(pa.float64()), "text").alias("measures")
    examples_df = (
        with_labels(documents.select("doc_id", "text"), labels, max_examples)
        .select("doc_id", "label", stats)
        .groupBy("doc_id", "label")
        .agg(F.min("measures").alias("measures"))
    )
    rows = sorted(examples_df.collect())
    features = _build_features(
        np.reshape([row.measures for row in rows], (len(rows), len(measures(""))))
    )
    is_positive = np.array([row.label == 1 for row in rows], bool)
    if is_positive.all() or not is_positive.any():
        intercept = np.inf if is_positive.all() else -np.inf
        return QualityModel(np.zeros(features.shape[1]), (0.0, intercept))
    sample = np.random.default_rng(0).choice
    winners, losers = (
        sample(np.flatnonzero(mask), n_pairs) for mask in (is_positive, ~is_positive)
    )
    weights = fit_bradley_terry(features, winners, losers)
    design_matrix = np.column_stack([features @ weights, np.ones(len(rows))])
    return QualityModel(
        weights, tuple(fit_logistic(design_matrix, is_positive, _RIDGE / 100))
    )


def fit_bradley_terry(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that maximize the likelihood of each winner being preferred to its loser.

    Pairs that reuse rows add no new evidence, so the total pair weight is scaled to the row count.
    """
    differences = features[winners]
    differences -= features[losers]
    return fit_logistic(
        differences, np.ones(len(winners)), _RIDGE, len(features) / len(winners)
    )


def _raw_score(text: str, weights: np.ndarray) -> float:
    return float(_build_features(measures(text)) @ weights)


def _build_features(stats: np.ndarray) -> np.ndarray:
    ramps = (stats[..., None] - _KNOTS[:-1]) / np.diff(_KNOTS)
    return ramps.clip(0, 1, out=ramps).reshape(
        *stats.shape[:-1], math.prod(ramps.shape[-2:])
    )

"""Document quality scoring with a Bradley-Terry ranking model, thresholded at a corpus quantile.

Text A is preferred to text B with probability sigmoid(strength(A) - strength(B)). Strength is linear in the text
features, so the weights are fitted by minimizing logistic loss on the feature differences of preference pairs.
"""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.batches import map_texts
from changelake.llm.training import (
    SampleLimit,
    sample_by_hash,
    fetch_texts,
    clean_labels,
    sample_labelled_texts,
    sigmoid,
    compute_text_keys,
)

# Strengths are rounded to this many decimals, which bounds the histogram size regardless of corpus size.
DECIMALS = 3

# Each statistic is encoded as piecewise-linear ramps between these quantiles, so both extremes can be penalized.
_KNOT_QUANTILES = (
    0,
    0.002,
    0.005,
    0.01,
    0.015,
    0.02,
    0.03,
    0.045,
    0.07,
    0.1,
    0.15,
    0.25,
    0.5,
    0.75,
    0.9,
    0.96,
    0.99,
    1,
)
_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "mark", "symbol")
_PAIRS_PER_BATCH = 8192


@dataclass(frozen=True)
class QualityRanker:
    """Piecewise-linear ranker with one row of ``knots`` per statistic and one weight per ramp between adjacent knots."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_examples(
        cls, texts: Sequence[str], pairs: np.ndarray, l2_penalty: float = 1e-4
    ) -> QualityRanker:
        """Fit a ranker on ``pairs`` of (winner, loser) indices into ``texts``. With no pairs, all texts score the same."""
        statistics = compute_text_statistics(texts or [""])
        knots = np.quantile(statistics, _KNOT_QUANTILES, axis=0).T
        return cls(
            knots, _fit_weights(_ramp_features(statistics, knots), pairs, l2_penalty)
        )

    def strengths(self, texts: Sequence[str]) -> np.ndarray:
        return (
            _ramp_features(compute_text_statistics(texts), self.knots) * self.weights
        ).sum(axis=1).round(DECIMALS) + 0.0

    def strength(self, text: Column | str = "text") -> Column:
        """Return a column with the strength of each full text. Null text is treated as empty."""
        return map_texts(text, lambda texts: pa.array(self.strengths(texts)), "double")


def fit_to_preferences(
    docs: DataFrame, preferences: DataFrame, limit: SampleLimit = SampleLimit()
) -> QualityRanker:
    """Fit a ranker on a bounded sample of (``winner_id``, ``loser_id``) pairs of ``docs`` (``doc_id``, ``text``)."""
    text_keys = compute_text_keys(docs)
    pairs = preferences.select("winner_id", "loser_id")
    for side in ("winner", "loser"):
        pairs = pairs.join(
            text_keys.toDF(f"{side}_id", side, f"{side}_bytes"), f"{side}_id"
        )
    sampling_exprs = (
        "xxhash64(winner, loser) AS key",
        "bigint(winner_bytes) + loser_bytes AS bytes",
    )
    sample = [
        (row.winner, row.loser)
        for row in sample_by_hash(
            pairs.selectExpr("winner", "loser", *sampling_exprs), limit
        )
    ]
    unique_keys, indices = np.unique(np.array(sample, np.int64), return_inverse=True)
    texts = fetch_texts(docs, unique_keys)
    return QualityRanker.from_examples(
        [texts[key] for key in unique_keys], indices.reshape(-1, 2)
    )


def fit_to_labels(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    max_pairs: int = 50_000,
    seed: int = 0,
) -> QualityRanker:
    """Fit a ranker on up to ``max_pairs`` random pairs from a bounded sample, preferring ``label`` 1 to 0."""
    texts, sample_labels = sample_labelled_texts(docs, labels, limit)
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(sample_labels == label) for label in (1, 0)]
    num_pairs = min(max_pairs, len(class_indices[0]) * len(class_indices[1]))
    return QualityRanker.from_examples(
        texts,
        np.column_stack([rng.choice(indices, num_pairs) for indices in class_indices]),
    )


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Compute length, word, line, repetition and character class statistics for each text."""
    class_cache = np.full(0x110000, -1, np.int8)
    return np.array(
        [
            [
                *_word_and_line_statistics(text),
                *_character_class_ratios(text, class_cache),
            ]
            for text in texts
        ]
    )


def _word_and_line_statistics(text: str) -> list[float]:
    words = text.split()
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    word_count = max(len(words), 1)
    line_count = max(len(lines), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    return [
        np.log1p(len(words)),
        lengths.sum() / word_count,
        np.count_nonzero(lengths <= 3) / word_count,
        len(frequencies) / word_count,
        (max(frequencies.values(), default=1) - 1) / word_count,
        sum(map(operator.eq, words, words[1:])) / word_count,
        np.log1p(len(words) / line_count),
        (len(lines) - len(set(lines))) / line_count,
        sum(line[-1] in '.?!"' for line in lines) / line_count,
    ]


def _character_class_ratios(text: str, class_cache: np.ndarray) -> np.ndarray:
    """Return the fraction of characters per class. ``class_cache`` holds each code point's class, or -1 if unseen."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    for code_point in np.unique(code_points[class_cache.take(code_points) < 0]):
        class_cache[code_point] = _CHARACTER_CLASSES.index(
            _classify_character(chr(code_point))
        )
    return np.bincount(
        class_cache.take(code_points), minlength=len(_CHARACTER_CLASSES)
    ) / max(len(code_points), 1)


def _classify_character(character: str) -> str:
    if unicodedata.category(character)[0] in "LM":
        return "upper" if character.isupper() else "lower"
    if character.isspace():
        return "space"
    return (
        "digit"
        if character.isdigit()
        else "mark" if character in _PUNCTUATION else "symbol"
    )


def _ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    ramps = (statistics[:, :, None] - knots[:, :-1]) / np.where(
        np.diff(knots) > 0, np.diff(knots), np.inf
    )
    return ramps.clip(0, 1).reshape(len(statistics), -1)


def _fit_weights(
    features: np.ndarray, pairs: np.ndarray, l2_penalty: float, max_steps: int = 25
) -> np.ndarray:
    """Minimize the L2-regularized mean logistic loss on pairwise feature differences using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(max_steps):
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            winners, losers = pairs[start : start + _PAIRS_PER_BATCH].T
            differences = features[winners] - features[losers]
            misrank_prob = sigmoid(-differences @ weights)
            gradient -= misrank_prob @ differences / len(pairs)
            weighted = (
                differences
                * np.sqrt(misrank_prob * (1 - misrank_prob) / len(pairs))[:, None]
            )
            hessian += weighted.T @ weighted
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class StrengthDistribution:
    """Exact distribution of a corpus: its sorted distinct ``strengths`` and the fraction of rows ``below`` each."""

    strengths: np.ndarray
    below: np.ndarray

    @classmethod
    def of(cls, scored: DataFrame) -> StrengthDistribution:
        """Build the distribution from all non-null ``strength`` values."""
        histogram = sorted(
            scored.where("strength IS NOT NULL").groupBy("strength").count().collect()
        )
        strengths, counts = np.array(histogram or [(0.0, 1)]).T
        return cls(strengths, (np.cumsum(counts) - counts) / counts.sum())

    def quantile(self, level: float) -> float:
        """Return the highest threshold that drops at most the fraction ``level`` of documents, without splitting ties."""
        cutoff_index = np.searchsorted(self.below, level, side="right") - 1
        max_dropped_strength = (
            self.strengths[cutoff_index - 1]
            if cutoff_index > 0
            else self.strengths[0] - 1
        )
        return float(max_dropped_strength + self.strengths[max(cutoff_index, 0)]) / 2

    def best_level(self, scored: DataFrame, labels: DataFrame) -> float:
        """Return the fraction to drop that minimizes errors on all labelled ``scored`` rows (``doc_id``, ``strength``)."""
        labelled = (
            scored.select("doc_id", "strength")
            .dropna()
            .join(clean_labels(labels), "doc_id")
        )
        drop_cost = np.zeros(len(self.strengths))
        for strength, net_positives in (
            labelled.groupBy("strength").agg(F.expr("sum(2 * label - 1)")).collect()
        ):
            drop_cost[np.searchsorted(self.strengths, strength)] = net_positives
        errors = np.cumsum(drop_cost) - drop_cost
        best_indices = np.flatnonzero(errors == errors.min())
        return (
            float(self.below[best_indices[len(best_indices) // 2]])
            if errors.min() < 0
            else 0.0
        )


def keep_probability(
    strength: Column, threshold: float, prob_at_threshold: float = 0.5
) -> Column:
    """Map strengths to [0, 1] with a sigmoid shifted so that ``threshold`` maps to ``prob_at_threshold``."""
    return 1 / (
        1 + (1 - prob_at_threshold) / prob_at_threshold * F.exp(threshold - strength)
    )

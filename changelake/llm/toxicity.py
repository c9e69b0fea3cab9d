"""Toxicity scoring with a convolutional network over hashed word embeddings, and per-language thresholds.

Scores depend only on the text. The language is used only to select the rejection threshold.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from changelake.functions.sql_text import constant
from changelake.llm.batches import SLICE_BYTES, slice_by_size, map_texts, release_memory
from changelake.llm.convnet import ConvNet
from changelake.llm.hashing import mix64
from changelake.llm.lookups import prefilter_by_ids
from changelake.llm.training import (
    SampleLimit,
    clean_labels,
    sample_labelled_texts,
    sigmoid,
)

BUCKETS = 1 << 20
DIMENSIONS = 4
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
# A word's embedding is the sum of its full-word and prefix embeddings, so words with the same stem share parameters.
STEM_LENGTHS = (4, 5, 6, 7)

# Thresholds are multiples of 0.01. Only the most frequently labelled languages get their own; the rest use the default.
THRESHOLD_STEPS = 100
MAX_LANGUAGES = 10_000

_WORD_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    network: ConvNet

    @classmethod
    def from_examples(
        cls, texts: HashedWords, labels: np.ndarray, steps: int = 400, seed: int = 0
    ) -> ToxicityModel:
        embedding = (
            np.random.default_rng(seed).standard_normal(
                (BUCKETS, DIMENSIONS), np.float32
            )
            / 50
        )
        network = ConvNet.untrained(embedding, FILTER_WIDTHS, FILTERS_PER_WIDTH, seed)
        if len(set(labels)) < 2:
            network.intercept[:] = -10
            return cls(network)
        # Max pooling passes gradients to one window per filter, so training often misses rare words in long texts.
        # Initialize one dimension to each bucket's association with the label, and every second filter to detect it.
        network.embedding[:, 0] = _compute_toxicity_association(texts, labels)
        network.filters[::2, :, 0] = network.taps[::2, :, 0]
        network.weights[::2] = 0.3
        network.intercept[:] = -2
        network.fit(texts, labels, steps, embedding_rate=0.3, seed=seed)
        return cls(network)

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        return sigmoid(self.network.logits(HashedWords(texts)))

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the toxicity probability of each full text. Null text is treated as empty."""
        return map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = SampleLimit(),
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on a bounded sample of labelled ``docs`` (``doc_id``, ``text``), where ``label`` 1 means toxic.

    Unless the sample contains both classes, training is skipped and every text scores close to 0.
    """
    texts, sample_labels = sample_labelled_texts(docs, labels, limit)
    texts = HashedWords(texts)
    release_memory()
    model = ToxicityModel.from_examples(texts, sample_labels, steps, seed)
    release_memory()
    return model


def drop_toxic(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> DataFrame:
    """Keep the rows of ``docs`` whose :func:`fit_toxicity` score is below the :class:`Thresholds` value for their ``lang``.

    Each row is scored on its own text, even if its id is null or duplicated. Null text is treated as empty. Rows
    are filtered within their partitions, so the corpus is never shuffled, however many rows are toxic or labelled.
    """
    score = fit_toxicity(docs, labels, limit).score()
    scored = prefilter_by_ids(docs, labels).select(
        "doc_id", "lang", score.alias("score")
    )
    return docs.where(score < Thresholds.calibrate(scored, labels).of("lang"))


class HashedWords(Sequence):
    """Texts encoded as matrices with one row per lowercased word, holding the hash buckets of the word and its stems.

    Matrices are built on access. Each text is stored as word indices into a lookup table shared by many texts.
    """

    def __init__(self, texts: Sequence[str]):
        self._texts: list[tuple[np.ndarray, np.ndarray]] = []
        for chunk in slice_by_size(
            np.array([len(text) for text in texts]), SLICE_BYTES
        ):
            words = pa.array(
                [_WORD_PATTERN.findall(text.lower()) for text in texts[chunk]],
                pa.list_(pa.string()),
            )
            encoded = words.values.dictionary_encode()
            bucket_table = _hash_to_buckets(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            indices_per_text = np.split(
                np.array(encoded.indices), words.offsets.to_numpy()[1:-1]
            )
            self._texts += [
                (bucket_table, word_indices) for word_indices in indices_per_text
            ]
            release_memory()

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int) -> np.ndarray:
        bucket_table, word_indices = self._texts[index]
        return bucket_table.take(word_indices, axis=0)


def _hash_to_buckets(words: np.ndarray) -> np.ndarray:
    max_stem_len = max(STEM_LENGTHS)
    code_points = (
        words.astype(f"U{max_stem_len}")
        .view(np.uint32)
        .reshape(-1, max_stem_len)
        .astype(np.uint64)
    )
    stem_hashes = np.cumsum(
        mix64(
            code_points * max_stem_len + np.arange(1, max_stem_len + 1, dtype=np.uint64)
        ),
        axis=1,
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    hashes = np.column_stack([word_hashes, stem_hashes[:, np.array(STEM_LENGTHS) - 1]])
    return (1 + hashes % (BUCKETS - 1)).astype(np.int32, order="C")


def _compute_toxicity_association(
    sequences: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each bucket by how far the Wilson lower bound of its texts' toxicity rate exceeds the base rate."""
    counts = np.zeros((2, BUCKETS), np.float32)
    for sequence, label in zip(sequences, labels):
        counts[label, np.unique(sequence)] += 1
    non_toxic, toxic = counts
    total = np.maximum(non_toxic + toxic, 1)
    base_rate = float(labels.mean())
    z_score = 3.0
    margin = z_score * np.sqrt(toxic * non_toxic / total + z_score**2 / 4)
    lower_bound = (toxic + z_score**2 / 2 - margin) / (total + z_score**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


@dataclass(frozen=True)
class Thresholds:
    """Per-language minimum scores for rejecting a document, with ``common`` as the default."""

    by_language: Mapping[str, float]
    common: float

    @classmethod
    def calibrate(
        cls, scored: DataFrame, labels: DataFrame, min_examples: int = 20
    ) -> Thresholds:
        """Choose the thresholds that minimize errors on all labelled ``scored`` rows (``doc_id``, ``lang``, ``score``).

        A language needs ``min_examples`` of each class to get its own threshold. Ties go to the value closest to 0.5.
        """
        score_bin = F.least(
            F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
        ).alias("step")
        labelled = scored.select("doc_id", "lang", score_bin).join(
            clean_labels(labels), "doc_id"
        )
        counts = labelled.groupingSets(
            [["lang", "label", "step"], ["label", "step"]], "lang", "label", "step"
        ).agg(F.grouping("lang").alias("is_common"), F.count("*").alias("n"))
        histograms = counts.groupBy("is_common", "lang").agg(
            F.collect_list(F.struct("label", "step", "n")).alias("cells"),
            F.sum("n").alias("n"),
        )
        by_language, common = {}, 0.5
        for row in histograms.orderBy(F.desc("is_common"), F.desc("n"), "lang").take(
            MAX_LANGUAGES
        ):
            histogram = np.zeros((2, THRESHOLD_STEPS))
            for label, bin_index, count in row.cells:
                histogram[label, bin_index] = count
            if row.is_common:
                common = _find_best_threshold(histogram)
            elif row.lang is not None and histogram.sum(axis=1).min() >= min_examples:
                by_language[row.lang] = _find_best_threshold(histogram)
        return cls(by_language, common)

    def of(self, lang_col: str = "lang") -> Column:
        lang_threshold = F.try_element_at(
            F.expr(constant(self.by_language, "map<string,double>")), F.col(lang_col)
        )
        return F.coalesce(lang_threshold, F.lit(self.common))


def _find_best_threshold(histogram: np.ndarray) -> float:
    true_negatives, false_negatives = np.cumsum(histogram, axis=1)[:, :-1]
    thresholds = np.arange(1, THRESHOLD_STEPS) / THRESHOLD_STEPS
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds - 0.5), false_negatives - true_negatives))[0]
        ]
    )

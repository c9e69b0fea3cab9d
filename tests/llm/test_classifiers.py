"""Tests for the convolutional network, the toxicity and quality models, and training data sampling."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from changelake.llm import convnet, lookups, queries
from changelake.llm.convnet import ConvNet
from changelake.llm.quality import (
    StrengthDistribution,
    fit_to_labels,
    fit_to_preferences,
)
from changelake.llm.toxicity import Thresholds, drop_toxic, fit_toxicity
from changelake.llm.training import SampleLimit, sample_labelled_texts
from tests.llm.support import documents, labels, generate_text, read_parquet_rows, table
from tests.support.compare import collect_rows, collect_sorted_values


def make_small_network():
    return ConvNet.untrained(
        np.random.default_rng(0).normal(size=(12, 6)),
        widths=(1, 2, 3),
        per_width=4,
        seed=0,
    )


def test_gradients_match_finite_differences():
    network = ConvNet(
        *(param.astype(float) for param in vars(make_small_network()).values())
    )
    rng = np.random.default_rng(1)
    sequences = [rng.integers(1, 12, (length, 2)) for length in (0, 1, 5, 9)]
    targets = np.array([0, 1, 0, 1])
    row_indices, row_grads, dense_grads = network.gradients(sequences, targets)
    embedding_grad = np.zeros_like(network.embedding)
    np.add.at(embedding_grad, row_indices, row_grads)

    def compute_loss():
        return np.logaddexp(0, network.logits(sequences) * (1 - 2 * targets)).mean()

    params = (
        network.embedding,
        network.filters,
        network.biases,
        network.weights,
        network.intercept,
    )
    for param, gradient in zip(params, (embedding_grad, *dense_grads)):
        step = (
            1e-7
            * rng.normal(size=param.shape)
            * (network.taps if param.ndim == 3 else 1)
        )
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_wide_filters_learn_a_bigram_and_detect_it_in_chunked_sequences(monkeypatch):
    sequences = list(np.random.default_rng(2).integers(1, 7, (600, 12, 1)))
    targets = np.array(
        [((sequence[:-1] == 1) & (sequence[1:] == 2)).any() for sequence in sequences],
        int,
    )
    network = make_small_network()
    network.fit(sequences[:400], targets[:400], steps=200, embedding_rate=0.1)
    logits = network.logits(sequences[400:])
    assert ((logits > 0) == targets[400:]).mean() >= 0.97
    monkeypatch.setattr(convnet, "_POSITIONS_AT_ONCE", 2)
    assert network.logits(sequences[400:]) == pytest.approx(logits)


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id % 90:02}") for doc_id in range(200)]
    )
    labels_df = labels(
        spark, [*((doc_id, doc_id % 3) for doc_id in range(200)), (0, None), (None, 1)]
    )
    texts, sampled_labels = sample_labelled_texts(
        docs_df, labels_df, SampleLimit(rows=10)
    )
    assert sampled_labels.tolist() == [0] * 10 + [1] * 10 and len(set(texts)) == 20
    assert (
        sample_labelled_texts(
            docs_df.repartition(5), labels_df, SampleLimit(text_bytes=75)
        )[0]
        == texts
    )


def test_toxicity_model_detects_single_insult_at_end_of_long_text(spark):
    # "Grobnak" is an insult made up for the test.
    rows = [
        (n, f"{generate_text(30, n)} {'grobnak' * (n % 4 == 0)} {generate_text(9, -n)}")
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 4 == 0)) for n in range(200)]),
    )
    texts = [
        None,
        "",
        generate_text(50, "clean"),
        "Such GROBNAKS!",
        "Such GROBNAKS!",
        f"{generate_text(150_000, 1)} you,grobnak",
    ]
    scores = dict(
        collect_sorted_values(
            documents(spark, enumerate(texts)).withColumn("score", model.score()),
            "doc_id",
            "score",
        )
    )
    assert [score >= 0.5 for score in scores.values()] == [
        False,
        False,
        False,
        True,
        True,
        True,
    ]
    assert scores[0] == scores[1] and scores[3] == scores[4]


@pytest.mark.parametrize("broadcast_values", [0, 10**6])
def test_drop_toxic_filters_each_row_by_its_text_without_a_shuffle(
    spark, monkeypatch, capsys, broadcast_values
):
    monkeypatch.setattr(lookups, "BROADCAST_VALUES", broadcast_values)
    # "Grobnak" is an insult made up for the test.
    rows = [
        (n, f"{generate_text(30, n)} {'grobnak' * (n % 4 == 0)}") for n in range(160)
    ]
    rows += [
        (500, "you grobnak"),
        (500, generate_text(30, "same id")),
        (501, None),
        (None, "grobnak"),
        (None, ""),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_toxic(
        docs_df, labels(spark, [(n, int(n % 4 == 0)) for n in range(160)])
    )
    assert collect_sorted_values(filtered_df, "doc_id", "text") == [
        row for row in rows if "grobnak" not in (row[1] or "")
    ]
    filtered_df.explain()
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in capsys.readouterr().out
    )


def test_calibrates_thresholds_per_language_with_enough_examples(spark):
    groups = [
        ("en", 0.1, 0, 90),
        ("en", 0.6, 1, 90),
        ("de", 0.705, 0, 20),
        ("de", 0.9, 1, 20),
        ("fr", 0.2, 1, 3),
    ]
    groups += [
        ("es", 0.0, 0, 20),
        ("es", 0.305, 1, 20),
        (None, 0.45, 0, 30),
        (None, 1.0, 1, 30),
    ]
    rows = list(
        enumerate(
            (lang, score, label)
            for lang, score, label, count in groups
            for _ in range(count)
        )
    )
    scored_df = table(
        spark,
        [(n, lang, score) for n, (lang, score, _) in rows],
        "doc_id long, lang string, score double",
    )
    thresholds = Thresholds.calibrate(
        scored_df, labels(spark, [(doc_id, row[2]) for doc_id, row in rows])
    )
    lang_thresholds = collect_sorted_values(
        scored_df.select("lang", thresholds.of("lang").alias("from")).distinct(),
        "lang",
        "from",
    )
    assert lang_thresholds == [
        ("de", 0.71),
        ("en", 0.5),
        ("es", 0.3),
        ("fr", 0.5),
        (None, 0.5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "only one label"), (2, None)]])
def test_rejects_no_rows_when_training_data_lacks_a_class(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(1, 1)])
    toxicity_model = fit_toxicity(docs_df, labels_df)
    ranker = fit_to_labels(docs_df, labels_df)
    scored_df = docs_df.withColumns(
        {"score": toxicity_model.score(), "strength": ranker.strength()}
    )
    assert scored_df.where(
        scored_df.score >= Thresholds.calibrate(scored_df, labels_df).of("lang")
    ).isEmpty()
    distribution = StrengthDistribution.of(scored_df)
    assert scored_df.where(
        scored_df.strength
        < distribution.quantile(distribution.best_level(scored_df, labels_df))
    ).isEmpty()


def test_ranker_trained_on_pairwise_preferences_orders_unseen_texts(spark):
    def make_text(doc_id):
        return f"{generate_text(60, doc_id)}{' ##' * 6 * (doc_id % 5)}."

    pairs = [(a, b) for a in range(60) for b in range(60) if a % 5 < b % 5] + [
        (None, 1),
        (3, 3),
        (3, 999),
    ]
    docs_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(60)])
    ranker = fit_to_preferences(
        docs_df, table(spark, pairs, "winner_id long, loser_id long")
    )
    assert (
        np.diff(ranker.strengths([make_text(doc_id) for doc_id in range(100, 105)])) < 0
    ).all()

    edge_cases_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, generate_text(300_000, 1)),
            (None, "\x00 \U0010ffff\n\n"),
        ],
    )
    strengths = dict(
        collect_sorted_values(
            edge_cases_df.withColumn("strength", ranker.strength()),
            "doc_id",
            "strength",
        )
    )
    assert strengths[1] == strengths[2] and np.isfinite(list(strengths.values())).all()


def test_quantile_cutoff_drops_at_most_requested_fraction_without_splitting_ties(spark):
    scored_df = table(
        spark,
        enumerate([1.0, 2.0, 2.0, 2.0, 4.0, 6.0, 7.0, 8.0, None]),
        "doc_id long, strength double",
    )
    distribution = StrengthDistribution.of(scored_df)
    assert [distribution.quantile(level) for level in (0, 0.125, 0.49, 0.5, 1)] == [
        0.5,
        1.5,
        1.5,
        3.0,
        7.5,
    ]
    assert (
        distribution.best_level(
            scored_df, labels(spark, [(0, 0), (2, 0), (4, 1), (7, 1)])
        )
        == 0.5
    )


@pytest.mark.parametrize(
    ("job", "column", "folds", "held_out", "threshold", "least_recall"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5, 0.88),
        (queries.quality_scores, "quality", 4, 2, 0.7, 0.97),
    ],
    ids=["toxicity", "quality"],
)
def test_held_out_recall_without_label_leakage(
    spark, data_dirs, tmp_path, job, column, folds, held_out, threshold, least_recall
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % folds == held_out

    true_labels = {
        row["doc_id"]: row[column]
        for row in read_parquet_rows(data_dirs["large"], "labels")
    }
    # Flip all held-out labels in the job's input so that label leakage can only hurt recall.
    input_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in true_labels.items()
    ]
    table(spark, input_labels, f"doc_id long, {column} int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_dirs['large']}/documents.parquet"
    )

    rows = collect_rows(job(spark, str(tmp_path)))
    assert len(rows) == len(read_parquet_rows(data_dirs["large"], "documents"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    recalls = [
        np.mean(
            [
                row["predicted"] == label
                for row in rows
                if row["held_out"] and true_labels.get(row["doc_id"]) == label
            ]
        )
        for label in (0, 1)
    ]
    assert recalls[0] >= 0.97 and recalls[1] >= least_recall

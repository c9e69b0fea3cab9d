"""Evaluate the models against simple baselines on held-out weeks and check for data leakage."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from changelake.functions.clock import start_of_day_ms
from changelake.models import cancellation, demand, stock_risk
from changelake.sources.tables import read_table
from changelake.store.lakehouse import Lakehouse
from tests.brute_force import forecasts
from tests.support.compare import load_tables, collect_rows, collect_sorted_values

FIRST_DAY = date(2025, 3, 3)
TEST_FROM = date(2025, 3, 31)
LAST_DAY = date(2025, 4, 6)
CUT_OFF = date(2025, 4, 7)


@pytest.fixture(scope="module")
def log(spark, data_dirs):
    return read_table(spark, data_dirs["large"], "change_log")


@pytest.fixture(scope="module")
def tables(data_dirs):
    return load_tables(data_dirs["large"])


@pytest.fixture(scope="module")
def cancellations(spark, log):
    store = Lakehouse(spark)
    return store, dict(
        collect_sorted_values(
            cancellation.train_and_score(log, TEST_FROM, store),
            "order_id",
            "cancel_probability",
        )
    )


def rewrite_after_json(log, condition, pattern, replacement):
    """Apply a regex replacement to ``after_json`` in changelog rows that match the condition."""
    replaced_json = F.regexp_replace("after_json", pattern, replacement)
    return log.withColumn(
        "after_json", F.when(condition, replaced_json).otherwise(F.col("after_json"))
    )


def test_cancellation_auc_is_near_or_above_price_baseline(tables, cancellations):
    store, scores = cancellations
    holdout_rows = [
        row
        for row in forecasts.cancellation_examples(tables)
        if row["data_split"] == "test"
    ]
    auc = forecasts.roc_auc(
        [row | {"score": scores[row["order_id"]]} for row in holdout_rows], "score"
    )
    assert auc > max(0.55, forecasts.roc_auc(holdout_rows, "baseline") - 0.03)
    assert collect_sorted_values(
        cancellation.get_metrics_table(store).read(), "roc_auc"
    ) == [pytest.approx(auc)]


def test_saved_cancellation_model_reproduces_probabilities(log, cancellations):
    store, scores = cancellations
    (model_path,) = collect_sorted_values(
        cancellation.get_metrics_table(store).read(), "path"
    )
    predictions_df = PipelineModel.load(model_path).transform(
        cancellation.label_orders(log, TEST_FROM)
    )
    scores_df = predictions_df.select(
        "order_id", vector_to_array(F.col("probability"))[1].alias("score")
    )
    assert dict(collect_sorted_values(scores_df, "order_id", "score")) == pytest.approx(
        scores
    )


def test_holdout_labels_do_not_affect_probabilities(store, log, tables, cancellations):
    holdout_ids = [
        row["order_id"]
        for row in forecasts.cancellation_examples(tables)
        if row["data_split"] == "test"
    ]
    relabeled_df = rewrite_after_json(
        log, F.col("row_key").isin(holdout_ids), "SHIPPED", "CANCELLED"
    )
    scores_df = cancellation.train_and_score(relabeled_df, TEST_FROM, store)
    assert dict(
        collect_sorted_values(scores_df, "order_id", "cancel_probability")
    ) == pytest.approx(cancellations[1])


def test_stock_risk_auc_is_near_or_above_min_stock_baseline_without_leakage(
    log, tables
):
    risks = dict(
        collect_sorted_values(stock_risk.train_and_score(log, CUT_OFF), "sku", "risk")
    )
    examples = [
        row | {"risk": risks[row["sku"]]}
        for row in forecasts.stock_risk_examples(tables)
    ]
    assert forecasts.roc_auc(examples, "risk") > max(
        0.7, forecasts.roc_auc(examples, "baseline") - 0.05
    )

    pre_cutoff_df = log.where(F.col("ts_ms") < start_of_day_ms(CUT_OFF))
    assert dict(
        collect_sorted_values(
            stock_risk.train_and_score(pre_cutoff_df, CUT_OFF), "sku", "risk"
        )
    ) == pytest.approx(risks)


def test_demand_forecast_error_is_near_or_below_mean_baseline_without_leakage(
    log, tables
):
    def forecast(changelog_df):
        rows = collect_rows(demand.forecast_week(changelog_df, FIRST_DAY, LAST_DAY))
        return {
            (row["product_id"], row["forecast_date"]): row["forecast_units"]
            for row in rows
        }

    predictions = forecast(log)
    examples = forecasts.demand_examples(tables)
    squared_error = sum(
        (predictions[row["product_id"], row["forecast_date"]] - row["actual_units"])
        ** 2
        for row in examples
    )
    assert squared_error <= 1.15 * sum(
        (row["baseline"] - row["actual_units"]) ** 2 for row in examples
    )
    assert sum(predictions.values()) == pytest.approx(
        sum(row["baseline"] for row in examples), rel=0.25
    )

    demand_spike_df = rewrite_after_json(
        log,
        F.col("ts_ms") >= start_of_day_ms(CUT_OFF),
        r'"quantity": \d+',
        '"quantity": 9999',
    )
    assert forecast(demand_spike_df) == pytest.approx(predictions)

"""Jobs that train models on historical data and score later periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changelake.models import cancellation, demand, lag_anomalies, stock_risk
from changelake.sources.tables import read_table
from changelake.store.lakehouse import Lakehouse


def order_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    test_from: date = date(2025, 3, 31),
) -> DataFrame:
    """Train a cancellation probability model for new orders; save it with its evaluation metrics on later orders."""
    changelog = read_table(spark, data_dir, "change_log")
    return cancellation.train_and_score(
        changelog, test_from, Lakehouse(spark, store_dir)
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 3),
    last_day: date = date(2025, 4, 6),
) -> DataFrame:
    """Train on the given date range and forecast each product's daily ordered units for the following week."""
    return demand.forecast_week(
        read_table(spark, data_dir, "change_log"), first_day, last_day
    )


def low_stock_risk_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 4, 7)
) -> DataFrame:
    """Predict which items with sufficient stock at the cut-off will fall below the reorder threshold within a week."""
    return stock_risk.train_and_score(
        read_table(spark, data_dir, "change_log"), cut_off
    )


def lag_anomaly_model(
    spark: SparkSession, data_dir: str, score_from: date = date(2025, 3, 31)
) -> DataFrame:
    """Fit a lag baseline for each replication slot and flag later samples with anomalously high lag."""
    return lag_anomalies.train_and_score(
        read_table(spark, data_dir, "slot_samples"), score_from
    )

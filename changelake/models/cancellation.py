"""Predict an order's cancellation probability using only its insert event."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.entities import ORDERS
from changelake.functions.clock import DAY_MS, start_of_day_ms
from changelake.models import classifier
from changelake.operators.changelog import deduplicate_changes, decode_changes
from changelake.schemas import TEXT, columns
from changelake.scratch import materialize
from changelake.session import run_concurrently
from changelake.store.lakehouse import Lakehouse
from changelake.store.versioned import AppendTable

log = logging.getLogger(__name__)

MODEL_NAME = "order_cancellation"

_TIME_OF_DAY_ANGLE = f"2 * pi() * pmod(ts_ms, {DAY_MS}) / {DAY_MS}"

# Order value is the primary feature. The others are scaled down so that they are regularized more strongly.
FEATURES = {
    "log_price": "log1p(least(greatest(nanvl(total_price, 0), 0), 1e10))",
    "log_quantity": "0.1 * log1p(greatest(quantity, 0))",
    "time_cos": f"0.15 * cos({_TIME_OF_DAY_ANGLE})",
    "time_sin": f"0.15 * sin({_TIME_OF_DAY_ANGLE})",
}


def label_orders(changelog: DataFrame, test_start_date: date) -> DataFrame:
    """Return placed orders with a ``label``: 1 if ever cancelled, else 0 if shipped or delivered, else null (open)."""
    label = "max(CASE upper(status) WHEN 'CANCELLED' THEN 1 WHEN 'SHIPPED' THEN 0 WHEN 'DELIVERED' THEN 0 END)"
    first_insert = "min_by(struct(ts_ms, quantity, total_price), struct(cdc_lsn, ts_ms)) FILTER (WHERE op = 'c')"
    orders = (
        deduplicate_changes(
            decode_changes(changelog, ORDERS, ["quantity", "total_price", "status"])
        )
        .groupBy(F.col("row_key").alias("order_id"))
        .agg(F.expr(f"{first_insert} AS placed"), F.expr(f"{label} AS label"))
    )
    data_split = f"if(placed.ts_ms < {start_of_day_ms(test_start_date)}, 'train', 'test') AS data_split"
    return orders.where("placed IS NOT NULL").selectExpr(
        "order_id", "placed.*", "label", data_split
    )


def get_metrics_table(store: Lakehouse) -> AppendTable:
    """Return the metrics table, with one row per saved model: its name, ``path`` and test set metrics."""
    return store.append_table(
        "model_quality",
        columns(columns(model=TEXT, path=TEXT), classifier.METRICS_SCHEMA),
    )


def train_and_score(
    changelog: DataFrame, test_start_date: date, store: Lakehouse
) -> DataFrame:
    """Train on orders placed before ``test_start_date`` and score all orders.

    The model is saved to a new folder under ``models`` in the store. Its path and test set metrics
    are appended to the table returned by :func:`get_metrics_table`.
    """
    orders = materialize(label_orders(changelog, test_start_date))
    model = classifier.fit(
        orders.where("data_split = 'train' AND label IS NOT NULL"), FEATURES
    )
    scored = orders.withColumn(
        "cancel_probability", classifier.probability(model, FEATURES)
    )
    if model:
        path = store.new_model_path(MODEL_NAME)
        metrics = classifier.quality(
            scored.where("data_split = 'test'"), "cancel_probability"
        )
        metrics = metrics.select(
            F.lit(MODEL_NAME).alias("model"), F.lit(path).alias("path"), "*"
        )
        table = get_metrics_table(store)
        run_concurrently(
            store.spark, [partial(model.save, path), partial(table.append, metrics)]
        )
        log.info(
            "saved the model to %s and its quality on the test orders to %s",
            path,
            table.folder.path,
        )
    return scored.select("order_id", "data_split", "label", "cancel_probability")

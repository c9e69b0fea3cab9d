"""Predict the probability that a sufficiently stocked SKU falls below the reorder threshold within a week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.entities import INVENTORY
from changelake.functions.clock import DAY_MS, start_of_day_ms
from changelake.models import classifier
from changelake.operators.changelog import (
    POSITION_COLUMNS,
    deduplicate_changes,
    decode_changes,
)
from changelake.operators.stock import REORDER_THRESHOLD
from changelake.scratch import materialize

_WEEK_MS = 7 * DAY_MS

# Headroom above the threshold is the primary feature. The others are scaled down to regularize them more strongly.
FEATURES = {
    "log_headroom": "log(headroom + 50)",
    "log_activity": "0.5 * log1p(weekly_changes)",
    "log_swing": "0.1 * log1p(weekly_swing)",
}


def build_weekly_candidates(
    changelog: DataFrame, cutoff: date, weeks: int, threshold: int = REORDER_THRESHOLD
) -> DataFrame:
    """Return SKUs at or above ``threshold`` as of ``cutoff`` (``start`` 0) and prior weeks (``start`` -1, -2, ...).

    Each row has point-in-time features and a ``label`` for whether stock fell below the threshold the next week.
    """
    bounded_changelog = changelog.where(
        F.col("ts_ms") < start_of_day_ms(cutoff) + _WEEK_MS
    )
    changes = decode_changes(bounded_changelog, INVENTORY, ["available_stock"])
    # Bucket all changes older than the first example into one week to bound the number of rows per SKU.
    week = F.greatest(
        F.floor((F.col("ts_ms") - start_of_day_ms(cutoff)) / _WEEK_MS),
        F.lit(-weeks - 1),
    )
    stock = F.when(F.col("op") != "d", F.col("available_stock"))
    weekly_stats = (
        deduplicate_changes(changes)
        .groupBy(F.col("row_key").alias("sku"), week.alias("week"))
        .agg(
            F.max(F.struct(*POSITION_COLUMNS, stock.alias("stock"))).alias("last"),
            F.count("*").alias("changes"),
            F.min(stock).alias("lowest"),
            (F.max(stock).cast("bigint") - F.min(stock)).alias("swing"),
        )
    )
    history_filter = "FILTER (WHERE week < start)"
    history_weeks = f"(start + {weeks + 1})"
    examples = (
        weekly_stats.withColumn(
            "start", F.explode(F.sequence(F.greatest("week", F.lit(-weeks)), F.lit(0)))
        )
        .groupBy("sku", "start")
        .agg(
            F.expr(f"(max(last) {history_filter}).stock AS available_stock"),
            F.expr(
                f"sum(changes) {history_filter} / {history_weeks} AS weekly_changes"
            ),
            F.expr(
                f"coalesce(sum(swing) {history_filter}, 0) / {history_weeks} AS weekly_swing"
            ),
            F.expr(f"int(count_if(week = start AND lowest < {threshold})) AS label"),
        )
    )
    return examples.withColumn(
        "headroom", F.col("available_stock").cast("bigint") - threshold
    ).where("headroom >= 0")


def train_and_score(changelog: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Train on the ``weeks`` before ``cutoff`` and predict ``risk`` for SKUs at or above the threshold on that date."""
    candidates = materialize(build_weekly_candidates(changelog, cutoff, weeks))
    model = classifier.fit(candidates.where("start < 0"), FEATURES)
    scored = candidates.where("start = 0").withColumn(
        "risk", classifier.probability(model, FEATURES)
    )
    return scored.select("sku", "available_stock", "label", "risk")

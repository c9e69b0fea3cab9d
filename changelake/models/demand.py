"""Forecast next week's daily demand per product as its mean daily demand times a shared weekly seasonality factor.

Most products' sales are too sparse to estimate seasonality individually, so it is pooled across all products.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.clock import to_epoch_day, epoch_day_from_ms
from changelake.operators.history import first_order_inserts
from changelake.scratch import materialize

DAYS_PER_WEEK = 7

# Additive smoothing: each weekday gets this many orders at the mean rate, keeping factors near 1 on sparse data.
_PRIOR_ORDERS = 50


def aggregate_daily_demand(changelog: DataFrame) -> DataFrame:
    """Aggregate orders and units by product and UTC ``day`` (days since the Unix epoch)."""
    return (
        first_order_inserts(changelog, ["product_id", "quantity"])
        .where("product_id IS NOT NULL AND quantity >= 1")
        .groupBy("product_id", epoch_day_from_ms(F.col("ts_ms")).alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    )


def compute_weekday_factors(demand: DataFrame, days: range) -> list[float]:
    """Return the smoothed order rate relative to the mean for each ``day % 7``. Orders are less noisy than units."""
    orders = Counter(
        dict(
            demand.groupBy(F.pmod("day", F.lit(DAYS_PER_WEEK)))
            .agg(F.sum("orders"))
            .collect()
        )
    )
    day_counts = Counter(day % DAYS_PER_WEEK for day in days)
    daily_mean = orders.total() / len(days)
    return [
        (orders[day] + _PRIOR_ORDERS) / (day_counts[day] * daily_mean + _PRIOR_ORDERS)
        for day in range(DAYS_PER_WEEK)
    ]


def forecast_week(
    changelog: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and return forecast and actual units for the next seven days."""
    train_days = range(to_epoch_day(train_start), to_epoch_day(train_end) + 1)
    horizon = range(train_days.stop, train_days.stop + DAYS_PER_WEEK)
    demand = materialize(
        aggregate_daily_demand(changelog).where(
            F.col("day").between(train_days.start, horizon[-1])
        )
    )
    is_train = F.col("day") < train_days.stop
    factors = compute_weekday_factors(demand.where(is_train), train_days)
    products = demand.groupBy("product_id").agg(
        (F.sum(F.when(is_train, F.col("units"))) / len(train_days)).alias("level"),
        F.array(*[F.expr(f"sum(if(day = {day}, units, 0))") for day in horizon]).alias(
            "actual"
        ),
    )
    product_days = products.where("level IS NOT NULL").selectExpr(
        "*", "posexplode(actual) AS (ahead, actual_units)"
    )
    return product_days.select(
        "product_id",
        F.date_from_unix_date(F.col("ahead") + horizon.start).alias("forecast_date"),
        "actual_units",
        (
            F.col("level")
            * F.get(F.lit([factors[day % DAYS_PER_WEEK] for day in horizon]), "ahead")
        ).alias("forecast_units"),
    )

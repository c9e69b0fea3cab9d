"""Detect replication lag anomalies using robust z-scores of log lag, so past incidents don't distort the baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.clock import start_of_day_ms
from changelake.operators.percentiles import exact_percentiles
from changelake.operators.skew import lookup_join, materialize_if_large
from changelake.operators.slots import filter_known_lag

# The median absolute deviation times this factor estimates a normal distribution's standard deviation.
MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 3.5


def compute_lag_baseline(samples: DataFrame) -> DataFrame:
    """Compute the median (``baseline``) and median absolute deviation (``spread``) of ``x`` per replication slot."""
    keys = ["slot_name"]
    baselines = exact_percentiles(samples, keys, "x", {"baseline": 0.5}).select(
        *keys, "baseline"
    )
    with_baseline = lookup_join(samples, baselines, keys)
    spreads = exact_percentiles(
        with_baseline, [*keys, "baseline"], "abs(x - baseline)", {"spread": 0.5}
    )
    return spreads.select(*keys, "baseline", "spread")


def train_and_score(samples: DataFrame, score_start_date: date) -> DataFrame:
    """Fit baselines on the samples before ``score_start_date`` and score the remaining samples."""
    is_train = F.col("sampled_at") < F.timestamp_millis(
        F.lit(start_of_day_ms(score_start_date))
    )

    def prepare_features(df: DataFrame) -> DataFrame:
        lags = filter_known_lag(df).selectExpr(
            "sample_id", "slot_name", "greatest(lag_bytes, 0) AS lag_bytes"
        )
        return materialize_if_large(lags.withColumn("x", F.log1p("lag_bytes")))

    baselines = compute_lag_baseline(prepare_features(samples.where(is_train)))
    z_score = f"try_divide(x - baseline, {MAD_TO_SIGMA}D * spread)"
    return lookup_join(
        prepare_features(samples.where(~is_train)), baselines, ["slot_name"]
    ).selectExpr(
        "sample_id",
        "slot_name",
        "lag_bytes",
        "baseline",
        "spread",
        f"{z_score} AS score",
        f"({z_score} > {ANOMALY_THRESHOLD}D) IS TRUE AS is_anomaly",
    )

"""Logistic regression on features given as SQL, and a measure of how well it ranks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.operators.skew import materialize_if_large
from changelake.operators.timelines import Timelines, sum_before
from changelake.schemas import LONG, NUMBER, columns

METRICS_SCHEMA = columns(
    examples=LONG, positives=LONG, brier_score=NUMBER, roc_auc=NUMBER
)

# The penalty weighs as much as this many examples, so it steadies a small sample and fades on a large one.
_PRIOR_EXAMPLES = 1.0


def fit(examples: DataFrame, features: Mapping[str, str]) -> PipelineModel | None:
    """Fit a model of the 0/1 ``label`` that computes its own features; None unless both labels occur.

    Features are not standardized. The scale of each one thus says how much evidence it needs: the smaller
    its values, the more strongly its weight is held at zero.
    """
    count, positives = examples.agg(F.count("*"), F.sum("label")).first()
    if not count or positives in (0, count):
        return None
    computed = ", ".join(f"double({sql}) AS {name}" for name, sql in features.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {computed} FROM __THIS__"),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            regParam=_PRIOR_EXAMPLES / count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(examples)


def probability(model: PipelineModel | None, features: Mapping[str, str]) -> Column:
    """The model's probability of label 1 as a native expression; even odds if there was nothing to learn from."""
    if model is None:
        return F.lit(0.5)
    regression = model.stages[-1]
    terms = [
        f"{float(weight)!r}D * ({sql})"
        for weight, sql in zip(regression.coefficients, features.values())
    ]
    return F.expr(f"1 / (1 + exp(-({regression.intercept!r}D + {' + '.join(terms)})))")


def quality(scored: DataFrame, score: str) -> DataFrame:
    """One row: the labelled examples, the positive ones, the Brier score and the exact area under the ROC curve."""
    levels = (
        scored.where("label IS NOT NULL")
        .groupBy(F.col(score).alias("score"))
        .agg(
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )
    ranked = (
        Timelines.of(materialize_if_large(levels), [], ["score"])
        .scan(beaten=sum_before("negatives"))
        .rows
    )
    squared_error = "sum(positives * pow(1 - score, 2) + negatives * pow(score, 2))"
    pairs_in_order = "sum(positives * (beaten + negatives / 2))"
    return ranked.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS examples",
        "coalesce(sum(positives), 0) AS positives",
        f"try_divide({squared_error}, sum(positives + negatives)) AS brier_score",
        f"try_divide({pairs_in_order}, double(sum(positives)) * sum(negatives)) AS roc_auc",
    )

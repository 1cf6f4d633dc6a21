"""Shared model helpers: feature vectors, a classifier for rare events, and ROC AUC evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit


def safe_log1p(expr: str) -> str:
    """Return SQL for ln(1 + expr), treating null or negative input as 0."""
    return f"log1p(greatest({expr}, 0D))"


def safe_log_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for ln(numerator / denominator), which yields 0 unless both are positive."""
    return f"coalesce(ln({numerator}) - ln({denominator}), 0D)"


def feature_vector(features: Mapping[str, str]) -> Column:
    """Assemble named SQL expressions into a ``features`` array, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({sql}), 0D)" for sql in features.values())
    return F.expr(f"array({values}) AS features")


def fit_linear_score(estimator: Estimator, training: DataFrame, label: str) -> Column:
    """Fit a linear model to the SQL expression ``label`` and return its score as an expression over ``features``."""
    examples = training.select(
        array_to_vector(col("features")), F.expr(f"double({label})")
    )
    model = estimator.fit(examples.toDF("features", "label"))
    terms = (
        f"features[{index}] * {weight}D"
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return F.expr(" + ".join([f"{model.intercept}D", *terms]))


def with_risk(training: DataFrame, rows: DataFrame, label: str) -> DataFrame:
    """Fit a logistic regression on ``training`` and add ``risk``, the probability that ``label`` is true, to ``rows``.

    If either class is missing from the training data, all rows get the Laplace-smoothed base rate.
    """
    num_positive, num_labelled = _label_counts(training, label)
    if num_positive in (0, num_labelled):
        return rows.withColumn("risk", lit((num_positive + 1) / (num_labelled + 2)))
    log_odds = fit_linear_score(
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4), training, label
    )
    return rows.withColumn("risk", 1 / (1 + exp(-log_odds)))


def roc_auc(scored: DataFrame, label: str) -> float | None:
    """Return the area under the ROC curve for ``risk``, or None if either class is missing."""
    num_positive, num_labelled = _label_counts(scored, label)
    if num_positive in (0, num_labelled):
        return None
    labelled = scored.selectExpr("risk", f"double({label}) AS label").dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)


def _label_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    return tuple(rows.agg(count_if(label), count(label)).first())

"""Logistic regression over features defined as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from knotwork.plans.checkpoints import checkpoint_with_metrics


def fit_log_odds(
    examples: DataFrame, features: Sequence[str], label: str, min_examples: int = 1
) -> Column | None:
    """Fit a model of the boolean ``label`` and return its log-odds as a column expression.

    Returns None if either class has fewer than ``min_examples`` rows.
    """
    vector = array_to_vector(
        F.expr(f"array({', '.join(f'double({x})' for x in features)})")
    )
    training, metrics = checkpoint_with_metrics(
        examples.select(vector.alias("features"), F.expr(f"double({label}) AS label")),
        n_rarer="least(count_if(label = 1), count_if(label = 0))",
    )
    if metrics["n_rarer"] < min_examples:
        return None
    model = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4).fit(training)
    terms = [
        f"{float(weight)!r}D * double({x})"
        for weight, x in zip(model.coefficients, features)
    ]
    return F.expr(" + ".join([f"{model.intercept!r}D", *terms]))


def probability(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic (sigmoid) function."""
    return 1 / (1 + F.exp(-log_odds))

"""Scoring with a fixed logistic model and the loan decision.

A fixed model is a handful of ``(model_id, feature, weight)`` rows.  It is
read once on the driver (its size is bounded by its feature count, checked
below) and compiled into one column expression, so scoring is a projection
inside whole-stage code generation with no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpanel.functions.columns import credit_decision, logistic

INTERCEPT = "(intercept)"
MAX_MODEL_TERMS = 10000


@dataclass(frozen=True)
class LinearModel:
    """Intercept and ordered ``(feature, weight)`` terms of a logistic model."""

    model_id: str
    intercept: float
    terms: tuple[tuple[str, float], ...]

    @property
    def features(self) -> list[str]:
        return [f for f, _ in self.terms]

    def margin(self, values: dict[str, Column] | None = None) -> Column:
        """``intercept + sum(weight * value)``; ``values`` maps a feature to its column."""
        values = values or {}
        z = F.lit(self.intercept)
        for f, w in self.terms:
            z = z + F.lit(w) * values.get(f, F.col(f))
        return z

    def probability(self, values: dict[str, Column] | None = None) -> Column:
        return logistic(self.margin(values))


def load_linear_model(weights: DataFrame, model_id: str) -> LinearModel:
    """Read one model's rows (bounded: refuses more than ``MAX_MODEL_TERMS``)."""
    rows = (weights.where(F.col("model_id") == model_id).select("feature", "weight")
            .dropDuplicates(["feature"]).limit(MAX_MODEL_TERMS + 1).collect())
    if len(rows) > MAX_MODEL_TERMS:
        raise ValueError(f"model {model_id} has more than {MAX_MODEL_TERMS} terms")
    if not rows:
        raise KeyError(f"no weights for model {model_id}")
    intercept = sum(r["weight"] for r in rows if r["feature"] == INTERCEPT)
    terms = tuple(sorted((r["feature"], float(r["weight"])) for r in rows if r["feature"] != INTERCEPT))
    return LinearModel(model_id, float(intercept), terms)


def score_with(df: DataFrame, model: LinearModel, values: dict[str, Column] | None = None,
               threshold: float = 0.4) -> DataFrame:
    """Add ``probability`` and ``decision`` columns."""
    p = model.probability(values)
    return df.withColumn("probability", p).withColumn("decision", credit_decision("probability", threshold))

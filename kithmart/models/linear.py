"""Linear models that are trained with MLlib and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from kithmart.operators.lineage import materialize

REGULARIZATION = 1e-4
# Classifiers are trained on features quantized to this many steps per unit.
STEPS_PER_UNIT = 4
# The last digits of a weight depend on task completion order. Rounding them off makes scores reproducible.
WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``weights`` maps each feature's SQL expression to its coefficient."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = [f"{weight}D * ({feature})" for feature, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def quantize_feature_sql(feature: str) -> str:
    """Return the SQL expression that quantizes a feature for classifier training."""
    return f"rint(({feature}) * {STEPS_PER_UNIT}) / {STEPS_PER_UNIT}"


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, sample_weight: str = "1"
) -> LinearModel:
    """Fit a logistic regression of a boolean label on roughly log-scaled features.

    Examples with the same quantized features and label are pre-aggregated, so the optimizer iterates over a table that
    barely grows with the input. Unless both classes are present, the model predicts the smoothed base rate for every
    row. Each row counts as ``sample_weight`` examples; a negative weight cancels examples contributed by other rows.
    """
    train_df = _select_training_columns(
        examples,
        list(map(quantize_feature_sql, features)),
        label,
        f"{sample_weight} AS copies",
    )
    weighted_df = train_df.groupBy(*train_df.columns[:-1]).agg(
        F.sum("copies").alias("count")
    )
    weighted_df = materialize(weighted_df.filter("count > 0"))
    class_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    if len(class_counts) < 2:
        return LinearModel(
            math.log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1)),
            {},
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=REGULARIZATION, maxIter=30, tol=1e-4
    )
    return _to_rounded_model(estimator.fit(_assemble_features(weighted_df)), features)


def fit_regression(
    examples: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a least-squares regression. If the label is constant, the model predicts that value for every row."""
    train_df = materialize(_select_training_columns(examples, features, label))
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {})
    return _to_rounded_model(
        LinearRegression(regParam=REGULARIZATION, solver="normal").fit(
            _assemble_features(train_df)
        ),
        features,
    )


def _select_training_columns(
    examples: DataFrame, features: Sequence[str], label: str, *extra_columns: str
) -> DataFrame:
    feature_exprs = [
        f"double({feature}) AS feature_{index}"
        for index, feature in enumerate(features)
    ]
    return examples.selectExpr(
        *feature_exprs, f"double({label}) AS label", *extra_columns
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    feature_columns = [name for name in df.columns if name.startswith("feature_")]
    return VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        df
    )


def _to_rounded_model(model, features: Sequence[str]) -> LinearModel:
    weights = [
        round(float(weight), WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    ]
    return LinearModel(
        round(model.intercept, WEIGHT_DIGITS), dict(zip(features, weights))
    )

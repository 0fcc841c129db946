"""Binary classification with logistic regression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from stubmill.learning.registry import ModelRegistry
from stubmill.operators.scratch import materialize_with_metrics, temporary_results
from stubmill.warehouse import TableSpec, Warehouse


def _number(expression: str) -> str:
    return f"coalesce(double({expression}), 0D)"


@dataclass(frozen=True)
class Classifier:
    """Logistic regression model over named SQL feature expressions, with nulls treated as 0.

    Only expressions and coefficients are stored. Scoring is one SQL expression, so tasks need no model object.
    """

    features: Mapping[str, str]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(cls, df: DataFrame, features: Mapping[str, str], label: str) -> Classifier:
        """Fit by iteratively reweighted least squares, which needs few passes over the data for small feature sets.

        Constant features are dropped. If none remain, or only one class is present, the result is
        an intercept-only model that predicts the smoothed base rate.
        """
        feature_exprs = (
            f"{_number(expression)} AS {name}" for name, expression in features.items()
        )
        with temporary_results():
            examples, metrics = materialize_with_metrics(
                df.selectExpr(*feature_exprs, f"double({label}) AS label"),
                expr("count_if(label = 1) AS yes"),
                expr("count_if(label = 0) AS no"),
                *(
                    expr(f"max({name}) - min({name}) > 1e-9 AS {name}")
                    for name in features
                ),
            )
            selected_features = [name for name in features if metrics[name]]
            if not (metrics["yes"] and metrics["no"] and selected_features):
                return cls(
                    features, {}, log((metrics["yes"] + 1) / (metrics["no"] + 1))
                )
            vectors = examples.select(
                array_to_vector(array(*selected_features)).alias("features"), "label"
            )
            model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
                vectors
            )
        return cls(
            features,
            dict(zip(selected_features, model.coefficients.toArray().tolist())),
            model.intercept,
        )

    def probability(self) -> Column:
        terms = (
            f"{weight!r}D * {_number(self.features[name])}"
            for name, weight in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))")


def area_under_curve(predictions: DataFrame, label: str) -> float | None:
    """Return the area under the ROC curve, or None if either class is missing."""
    scored = predictions.select(col(label).cast("double").alias("label"), "probability")
    if not scored.selectExpr("min(label) < max(label)").first()[0]:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)


def train_and_predict(
    warehouse: Warehouse,
    output_spec: TableSpec,
    train_df: DataFrame,
    test_df: DataFrame,
    features: Mapping[str, str],
    label: str,
    columns: Sequence[str],
) -> DataFrame:
    """Fit on ``train_df``, register the model, and publish ``columns`` of ``test_df`` with a predicted ``probability``.

    The ``label`` column of ``test_df`` is used only to report ROC AUC.
    """
    model = Classifier.fit(train_df, features, label)
    predictions = warehouse.publish(
        output_spec, test_df.select(*columns, model.probability().alias("probability"))
    )
    ModelRegistry(warehouse, output_spec.name).record(
        asdict(model), area_under_curve=area_under_curve(predictions, label)
    )
    return predictions

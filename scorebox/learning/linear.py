"""Linear and logistic regression models, fitted and saved with MLlib and scored as native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, least, lit

from scorebox.operators.frames import from_rows
from scorebox.storage import materialize, temporary_tables

FIRST_SCORED_SEASON = 2022

Predictor = Callable[[Sequence[Column]], Column]


def fit_logistic_model(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    path: str,
    weight: Column | None = None,
    penalty: float = 1e-3,
    intercept: bool = True,
) -> None:
    """Fit a logistic regression model on a binary label and save it to ``path``."""
    estimator = LogisticRegression(
        regParam=penalty, fitIntercept=intercept, weightCol="weight", tol=1e-5
    )
    _fit_and_save(estimator, df, features, label, path, weight)


def fit_ridge_model(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    path: str,
    penalty: float = 0.1,
) -> None:
    """Fit a ridge regression model on a numeric label and save it to ``path``."""
    _fit_and_save(
        LinearRegression(regParam=penalty, weightCol="weight"),
        df,
        features,
        label,
        path,
        None,
    )


def load_logistic_model(path: str) -> Predictor:
    """Load a :func:`fit_logistic_model` model as a function from features to a probability strictly between 0 and 1."""
    model = LogisticRegressionModel.load(path)
    log_odds = _build_linear_predictor(model.intercept, model.coefficients)
    return lambda features: 1 / (
        1 + exp(-greatest(least(log_odds(features), lit(30.0)), lit(-30.0)))
    )


def load_ridge_model(path: str) -> Predictor:
    """Load a :func:`fit_ridge_model` model as a function from features to a prediction."""
    model = LinearRegressionModel.load(path)
    return _build_linear_predictor(model.intercept, model.coefficients)


def _build_linear_predictor(
    intercept: float, coefficients: Sequence[float]
) -> Predictor:
    def predict(features: Sequence[Column]) -> Column:
        terms = (
            feature * float(coefficient)
            for feature, coefficient in zip(features, coefficients, strict=True)
        )
        return sum(terms, lit(intercept))

    return predict


def _fit_and_save(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    path: str,
    weight: Column | None,
) -> None:
    spark = df.sparkSession
    training_df = df.select(
        array(*features).cast("array<double>").alias("features"),
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    # Two synthetic rows with negligible weight keep the fit defined when the training set is empty or has one class.
    synthetic_df = from_rows(
        spark,
        [([0.0] * len(features), value, 1e-3) for value in (0.0, 1.0)],
        training_df.schema,
    )
    with temporary_tables(spark):
        training_df = materialize(training_df.unionByName(synthetic_df), "examples")
        estimator.fit(
            training_df.withColumn("features", array_to_vector("features"))
        ).save(path)

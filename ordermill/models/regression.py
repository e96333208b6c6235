"""Linear models fitted with MLlib and returned as plain column expressions for scoring."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr
from pyspark.sql.types import ArrayType, DoubleType

from ordermill.model import build_schema
from ordermill.session import materialize, create_small_dataframe

# Weight, in examples, of a prior that shrinks coefficients towards zero. It determines the model
# when there is no training data and matters less as data grows, so one method suits any data size.
_PRIOR_WEIGHT = 2.0

_EXAMPLES_SCHEMA = build_schema(
    features=ArrayType(DoubleType()), label=DoubleType(), weight=DoubleType()
)

# Summation order across tasks varies; rounding keeps that floating-point noise out of predictions.
_COEFFICIENT_DECIMALS = 8


def standardize_features(df: DataFrame, features: Collection[str]) -> dict[str, Column]:
    """Scale each SQL expression to mean 0 and variance 1 over `df`; a constant becomes 0."""
    moments = df.selectExpr(
        *(f"array(avg({f}), stddev_pop({f}))" for f in features)
    ).first()
    return {
        feature: (expr(feature) - (mean or 0)) / (stddev or 1)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    }


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> Column:
    """Fit a logistic regression on a boolean `label` and return the probability column.

    `features`, `label` and `weight` are SQL expressions.
    """
    return 1 / (
        1 + exp(-_fit_linear_predictor(train_df, features, label, weight, "binomial"))
    )


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> Column:
    """Fit a least-squares regression on `label` and return the prediction column.

    `features`, `label` and `weight` are SQL expressions.
    """
    return _fit_linear_predictor(train_df, features, label, weight, "gaussian")


def _fit_linear_predictor(
    train_df: DataFrame, features: Sequence[str], label: str, weight: str, family: str
) -> Column:
    prepared_df = train_df.selectExpr(
        f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>) AS features",
        f"double({label}) AS label",
        f"double({weight}) AS weight",
    )
    prior_df = create_small_dataframe(
        train_df.sparkSession, _build_prior_examples(len(features)), _EXAMPLES_SCHEMA
    )
    augmented_df = materialize(prepared_df.union(prior_df.coalesce(1)))
    estimator = GeneralizedLinearRegression(family=family, weightCol="weight", tol=1e-4)
    model = estimator.fit(
        augmented_df.withColumn("features", array_to_vector("features"))
    )
    terms = zip([model.intercept, *model.coefficients], ["1", *features], strict=True)
    return expr(
        " + ".join(
            f"{coef:.{_COEFFICIENT_DECIMALS}f}D * ({feature})"
            for coef, feature in terms
        )
    )


def _build_prior_examples(num_features: int) -> list[tuple]:
    """Build pseudo-observations with both labels, 0 and 1, at -1 and +1 on each feature axis."""
    return [
        (
            [offset * (axis == feature) for axis in range(num_features)],
            label,
            _PRIOR_WEIGHT / (4 * num_features),
        )
        for feature, offset, label in product(
            range(num_features), (-1.0, 1.0), (0.0, 1.0)
        )
    ]

"""Linear models fitted with MLlib and scored as plain column expressions, in batch or streaming queries."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature column. A logistic model converts the weighted sum into a probability."""

    weights: Mapping[str, float]
    intercept: float
    is_logistic: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        is_logistic: bool,
        penalty: float,
    ) -> LinearModel:
        """Fit with an L2 `penalty`. Returns a constant model if `df` is empty."""
        training_df = df.select(
            feature_vector(feature_cols).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        if training_df.select("label").isEmpty():
            return cls({}, 0.0, is_logistic)
        if is_logistic:
            estimator = LogisticRegression(
                family="binomial", regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-5
            )
        else:
            estimator = LinearRegression(solver="normal", regParam=penalty)
        model = estimator.fit(training_df)
        if is_logistic and model.summary.totalIterations >= _MAX_ITERATIONS:
            log.warning(
                "the model of %s had not converged after %d iterations",
                label_col,
                _MAX_ITERATIONS,
            )
        return cls(
            dict(zip(feature_cols, map(float, model.coefficients), strict=True)),
            model.intercept,
            is_logistic,
        )

    def prediction(self) -> Column:
        weighted_sum = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-weighted_sum)) if self.is_logistic else weighted_sum


def feature_vector(feature_cols: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*feature_cols).cast("array<double>"))

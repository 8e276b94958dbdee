"""Linear models as plain weights, stored as a small table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from anchorline.operators.statistics import compute_moments
from anchorline.sources.tables import small_table

_SCHEMA = "feature_names array<string>, weights array<double>, intercept double, penalty double"


@dataclass(frozen=True)
class LinearModel:
    """Weights keyed by feature name, the intercept and the L2 penalty used in training."""

    weights: Mapping[str, float]
    intercept: float
    penalty: float

    def output(self) -> Column:
        terms = [f"{weight!r}D * `{name}`" for name, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.output()))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (
            list(self.weights),
            list(self.weights.values()),
            self.intercept,
            self.penalty,
        )
        small_table(spark, [row], _SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        row = spark.read.schema(_SCHEMA).parquet(path).first()
        return cls(
            dict(zip(row.feature_names, row.weights)), row.intercept, row.penalty
        )


def fit_ridge(
    examples: DataFrame, feature_names: Sequence[str], target_col: str, penalty: float
) -> LinearModel | None:
    """Minimize the mean squared error plus `penalty` times the sum of squared weights.

    Solved in closed form from the means and covariances. Returns None if there are no examples.
    """
    moments = compute_moments(examples, [*feature_names, target_col])
    if moments.count == 0:
        return None
    covariance = moments.covariance * (moments.count - 1) / moments.count
    feature_cov = covariance[:-1, :-1]
    feature_target_cov = covariance[:-1, -1]
    weights = np.linalg.solve(
        feature_cov + penalty * np.eye(len(feature_names)), feature_target_cov
    )
    intercept = moments.means[-1] - weights @ moments.means[:-1]
    return LinearModel(
        dict(zip(feature_names, weights.tolist())), float(intercept), penalty
    )

"""Column statistics for feature tables. Feature values are assumed to be non-null.

Exact statistics aggregate the table to counts per feature and value, then rank those in chunks of
similar magnitude, which avoids shuffling all of a feature's values to a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from anchorline.operators.ranking import running_totals
from anchorline.operators.timeline import union_by_name
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import materialize

PERCENTILES = (1, 25, 50, 75, 90, 99)

_CHUNKS_PER_DOUBLING = 32


def log_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply ln(1 + max(v, 0)) to each value v in `cols` so that large outliers don't dominate."""
    return df.withColumns(
        {name: expr(f"ln(1 + greatest(`{name}`, 0))") for name in cols}
    )


def profile_features(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute row and zero counts, range, mean, population stddev and lower median per feature."""
    counts = _value_counts(df, cols, {"rows": lit(True)})
    cumulative_counts = _with_cumulative_counts(
        counts.withColumn("mass", expr("value * rows")), ["rows", "mass"]
    )
    squared_deviations = "rows * pow(value - mass_total / rows_total, 2)"
    return _aggregate_per_feature(
        cumulative_counts,
        cols,
        anchors="coalesce(sum(rows), 0)",
        zeros="sum(if(value = 0, rows, 0))",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="sum(mass) / sum(rows)",
        stddev_value=f"sqrt(sum({squared_deviations}) / sum(rows))",
        median_value="min(value) FILTER (WHERE 2 * rows_so_far >= rows_total)",
    )


def compute_drift(df: DataFrame, cols: Sequence[str], is_early: Column) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between early and late rows for each feature."""
    counts = _value_counts(df, cols, {"early": is_early, "late": ~is_early})
    cdf_diff = (
        "try_divide(early_so_far, early_total) - try_divide(late_so_far, late_total)"
    )
    return _aggregate_per_feature(
        _with_cumulative_counts(counts, ["early", "late"]),
        cols,
        early_anchors="coalesce(sum(early), 0)",
        late_anchors="coalesce(sum(late), 0)",
        distance=f"max(abs({cdf_diff}))",
    )


def auc(df: DataFrame, cols: Sequence[str], label_col: str) -> DataFrame:
    """Compute ROC AUC per column: the probability that a row labelled 1 outranks one labelled 0.

    Ties count as 0.5, and rows with other labels are ignored. AUC is null if a class is missing.
    """
    class_conditions = {
        "positive": col(label_col) == 1,
        "negative": col(label_col) == 0,
    }
    u_statistic = "sum(positive * (negative_so_far - negative / 2))"
    return _aggregate_per_feature(
        _with_cumulative_counts(
            _value_counts(df, cols, class_conditions), ["negative"]
        ),
        cols,
        positives="coalesce(sum(positive), 0)",
        negatives="coalesce(sum(negative), 0)",
        auc=f"try_divide({u_statistic}, double(sum(positive)) * sum(negative))",
    )


def approximate_percentiles(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate every feature's percentiles in one pass, with rank error at most 1 / `accuracy`."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    estimates = [
        expr(f"percentile_approx(`{c}`, array({fractions}), {accuracy})") for c in cols
    ]
    return (
        df.agg(map_from_arrays(lit(list(cols)), array(*estimates)).alias("estimates"))
        .selectExpr("explode(estimates) AS (feature_name, quantiles)")
        .select("*", posexplode(lit(list(percentiles))).alias("i", "pct"))
        .selectExpr("feature_name", "pct", "double(quantiles[i]) AS quantile_value")
    )


@dataclass(frozen=True)
class Moments:
    """Row count, column means and sample covariance matrix (exactly zero for constant columns)."""

    count: int
    means: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, cols: Sequence[str]) -> Moments:
    """Compute the moments of `cols`. `df` is scanned several times, so materialize it first."""
    means = expr(f"array({', '.join(f'avg(`{name}`)' for name in cols)})")
    has_variance = expr(
        f"array({', '.join(f'min(`{name}`) < max(`{name}`)' for name in cols)})"
    )
    count, means, has_variance = df.agg(F.count("*"), means, has_variance).first()
    covariance = np.zeros((len(cols), len(cols)))
    if any(has_variance):
        vectors = df.select(array_to_vector(array(*cols)).alias("point"))
        matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(vectors))
        covariance = matrix.computeCovariance().toArray() * np.outer(
            has_variance, has_variance
        )
    return Moments(count, np.array(means, dtype=float), covariance)


def compute_correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair, or null if either one is constant."""
    covariance = compute_moments(
        materialize(df.select(*cols), "points"), cols
    ).covariance
    stddevs = np.sqrt(np.diag(covariance).clip(min=0))

    def pearson_corr(i: int, j: int) -> float | None:
        denominator = stddevs[i] * stddevs[j]
        return (
            float(np.clip(covariance[i, j] / denominator, -1, 1))
            if denominator
            else None
        )

    rows = [
        (cols[i], cols[j], pearson_corr(i, j))
        for i, j in combinations(range(len(cols)), 2)
    ]
    schema = "feature_a string, feature_b string, correlation double"
    return small_table(df.sparkSession, rows, schema)


def compute_principal_components(
    df: DataFrame, cols: Sequence[str], num_components: int = 3
) -> DataFrame:
    """Compute the top principal components, with `loadings` in the order of `cols`.

    The result is empty if all features are constant. Signs are normalized so that each component's
    largest-magnitude loading is positive.
    """
    covariance = compute_moments(
        materialize(df.select(*cols), "points"), cols
    ).covariance
    rows = []
    if covariance.any():
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        for component, i in enumerate(
            np.argsort(-eigenvalues)[:num_components], start=1
        ):
            variance = max(float(eigenvalues[i]), 0.0)
            vector = eigenvectors[:, i]
            loadings = vector * np.sign(vector[np.abs(vector).argmax()])
            explained_variance_ratio = variance / float(covariance.trace())
            rows.append(
                (component, variance, explained_variance_ratio, loadings.tolist())
            )
    schema = "component int, eigenvalue double, variance_share double, loadings array<double>"
    return small_table(df.sparkSession, rows, schema)


def _value_counts(
    df: DataFrame, cols: Sequence[str], class_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows of each class per `feature` (an index into `cols`) and `value`."""
    values = posexplode(array(*cols).cast("array<double>")).alias("feature", "value")
    counts = (
        df.select(
            *[condition.alias(name) for name, condition in class_conditions.items()],
            values,
        )
        .groupBy("feature", "value")
        .agg(*[count_if(name).alias(name) for name in class_conditions])
    )
    return materialize(counts, "value-counts")


def _with_cumulative_counts(counts: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    log_bucket = expr(
        f"floor(sign(value) * log2(1 + abs(value)) * {_CHUNKS_PER_DOUBLING})"
    )
    chunked = counts.withColumn("chunk", log_bucket)
    return running_totals(chunked, "feature", "chunk", ["value"], sum_cols)


def _aggregate_per_feature(
    counts: DataFrame, cols: Sequence[str], **aggregates: str
) -> DataFrame:
    """Aggregate to exactly one row per feature, even if the input is empty."""
    feature_indices = counts.sparkSession.range(len(cols), numPartitions=1).toDF(
        "feature"
    )
    return (
        union_by_name([counts, feature_indices])
        .groupBy("feature")
        .agg(*[expr(sql).alias(name) for name, sql in aggregates.items()])
        .select(lit(list(cols))[col("feature")].alias("feature_name"), *aggregates)
    )

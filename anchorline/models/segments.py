"""Activity segments: k-means clusters of log-scaled features."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, count, sqrt, struct

from anchorline.operators.statistics import log_scale
from anchorline.sources import files
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import materialize

# Stop once reassigning points to their nearest mean reduces the error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005
_NEGLIGIBLE_ERROR = 1e-24
_MAX_ITERATIONS = 100

_MEANS_SCHEMA = "segment int, feature_name string, mean double"


def segment(
    df: DataFrame,
    feature_names: Sequence[str],
    means_path: str,
    num_segments: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Replace the feature columns with each row's `segment` and `distance` to the segment mean.

    Segments are numbered from least to most active. There are fewer than `num_segments` only if
    there are fewer distinct points. The log-scale segment means are written to `means_path`.
    """
    spark = df.sparkSession
    files.require_absent(spark, means_path)
    scaled = (
        log_scale(df, feature_names)
        .withColumn("point", array(*feature_names))
        .drop(*feature_names)
    )
    points = materialize(scaled, "points")

    centers = means = np.empty((0, len(feature_names)))
    if not points.isEmpty():
        vectors = points.select(array_to_vector("point").alias("features"))
        initial_centers = (
            KMeans(k=num_segments, seed=seed, tol=0.02).fit(vectors).clusterCenters()
        )
        centers, means = _refine_centers(
            points, np.array(initial_centers), num_segments
        )

    mean_rows = [
        (i, *entry)
        for i, mean in enumerate(means.tolist())
        for entry in zip(feature_names, mean)
    ]
    small_table(spark, mean_rows, _MEANS_SCHEMA).write.parquet(means_path)
    assigned = _assign_segments(points, centers, means)
    return assigned.withColumn("distance", sqrt("error")).drop("point", "error")


def _refine_centers(
    points: DataFrame, centers: np.ndarray, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centers with no empty clusters, and the exact mean of each cluster.

    MLlib guarantees neither: it may return unused or too few centers, and it stops before full
    convergence. Usually this just confirms the MLlib result in two passes.
    """
    candidate, candidate_error = None, np.inf
    for _ in range(_MAX_ITERATIONS):
        centers = centers[np.argsort(centers.sum(axis=1), kind="stable")]
        clusters = _summarize_clusters(points, centers)
        error = sum(cluster.error for cluster in clusters)
        if candidate_error <= error * (1 + _CONVERGENCE_TOLERANCE) + _NEGLIGIBLE_ERROR:
            return candidate
        means = np.array([cluster.mean.toArray() for cluster in clusters])
        splittable = [cluster for cluster in clusters if cluster.is_mixed]
        if len(clusters) == num_segments or not splittable:
            error_reduction = ((means - centers) ** 2).sum(axis=1) @ [
                c.size for c in clusters
            ]
            candidate = (centers, means)
            candidate_error = error - error_reduction
            centers = means
        else:
            candidate, candidate_error = None, np.inf
            centers = np.vstack(
                [means, max(cluster.farthest for cluster in splittable).point]
            )
    raise RuntimeError(f"The segments did not settle within {_MAX_ITERATIONS} steps")


def _summarize_clusters(points: DataFrame, centers: np.ndarray) -> list[Row]:
    clusters = _assign_segments(points, centers, centers).groupBy("segment")
    cluster_stats = clusters.agg(
        count("*").alias("size"),
        F.sum("error").alias("error"),
        Summarizer.mean(array_to_vector("point")).alias("mean"),
        F.max(struct("error", "point")).alias("farthest"),
        (F.min("point") < F.max("point")).alias("is_mixed"),
    )
    return sorted(cluster_stats.collect(), key=lambda cluster: cluster.segment)


def _assign_segments(
    points: DataFrame, centers: np.ndarray, targets: np.ndarray
) -> DataFrame:
    """Add `segment` (the nearest center) and `error` (squared distance to `targets[segment]`)."""

    @arrow_udf("segment int, error double")
    def find_nearest_center(batch: pa.Array) -> pa.Array:
        coordinates = batch.flatten().to_numpy().reshape(len(batch), -1)
        segments = np.argmin(
            [((coordinates - center) ** 2).sum(axis=1) for center in centers], 0
        )
        errors = ((coordinates - targets[segments]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [segments.astype(np.int32), errors], ["segment", "error"]
        )

    return points.withColumn("nearest", find_nearest_center("point")).select(
        *points.columns, "nearest.*"
    )

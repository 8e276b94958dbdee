"""Statistics over the 24 standard features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from anchorline.operators import statistics
from anchorline.operators.features import add_features, features_at
from anchorline.plans.inputs import (
    FEATURE_NAMES,
    LAST_EARLY_DAY,
    read_anchors_and_sessions,
    read_labels_and_sessions,
)
from anchorline.plans.sql_text import DISTINCT_ANCHORS, cells_sql, features_sql

_CELLS = cells_sql(features_sql(DISTINCT_ANCHORS))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile features over distinct anchors: zero count, min, max, mean, stddev, exact median."""
    return statistics.profile_features(
        features_at(*read_anchors_and_sessions(spark, data_dir)), FEATURE_NAMES
    )


FEATURE_PROFILE_SQL = f"""
    SELECT feature_name, count(*) AS anchors, count(*) FILTER (value = 0) AS zeros,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_pop(value) AS stddev_value,
           list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value
    FROM {_CELLS} GROUP BY feature_name"""


def feature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per feature, to set thresholds and detect outliers."""
    features_df = features_at(*read_anchors_and_sessions(spark, data_dir))
    return statistics.approximate_percentiles(features_df, FEATURE_NAMES)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the log-scaled features, to identify redundant ones."""
    scaled_df = statistics.log_scale(
        features_at(*read_anchors_and_sessions(spark, data_dir)), FEATURE_NAMES
    )
    return statistics.compute_correlations(scaled_df, FEATURE_NAMES)


FEATURE_CORRELATION_SQL = f"""
    WITH cells AS (
        SELECT *, ln(1 + greatest(value, 0)) AS x,
               list_position({FEATURE_NAMES}, feature_name) AS place
        FROM {_CELLS})
    SELECT a.feature_name AS feature_a, b.feature_name AS feature_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x)
           END AS correlation
    FROM cells a JOIN cells b USING (cid, eventdate) WHERE a.place < b.place GROUP BY 1, 2"""


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the highly correlated log-scaled features."""
    scaled_df = statistics.log_scale(
        features_at(*read_anchors_and_sessions(spark, data_dir)), FEATURE_NAMES
    )
    return statistics.compute_principal_components(scaled_df, FEATURE_NAMES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between earlier and later anchors."""
    features_df = features_at(*read_anchors_and_sessions(spark, data_dir))
    return statistics.compute_drift(
        features_df, FEATURE_NAMES, col("eventdate") <= LAST_EARLY_DAY
    )


FEATURE_DRIFT_SQL = f"""
    WITH steps AS (
        SELECT feature_name,
               count(*) FILTER (early) OVER whole AS early_anchors,
               count(*) FILTER (NOT early) OVER whole AS late_anchors,
               count(*) FILTER (early) OVER so_far AS early_below,
               count(*) FILTER (NOT early) OVER so_far AS late_below
        FROM (SELECT *, eventdate <= {LAST_EARLY_DAY} AS early FROM {_CELLS})
        WINDOW whole AS (PARTITION BY feature_name),
               so_far AS (PARTITION BY feature_name ORDER BY value))
    SELECT feature_name, early_anchors, late_anchors,
           max(abs(early_below / nullif(early_anchors, 0) - late_below / nullif(late_anchors, 0)))
               AS distance
    FROM steps GROUP BY ALL"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC for predicting conversion."""
    features_df = add_features(*read_labels_and_sessions(spark, data_dir))
    return statistics.auc(features_df, FEATURE_NAMES, "converted")


FEATURE_AUC_SQL = f"""
    WITH cells AS {cells_sql(features_sql("anchor_labels"))}
    SELECT feature_name,
           count(DISTINCT p.label_id) AS positives, count(DISTINCT n.label_id) AS negatives,
           avg((sign(p.value - n.value) + 1) / 2) AS auc
    FROM cells p JOIN cells n USING (feature_name)
    WHERE p.converted = 1 AND n.converted = 0 GROUP BY feature_name"""

"""Approximate aggregations with bounded memory usage."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators import sketches
from anchorline.plans.inputs import read_anchors_and_sessions, read_customer_sessions
from anchorline.sources.workspace import new_temp_path


def estimated_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct-session features with sketches, which scale to any id cardinality."""
    return sketches.estimate_distinct_ids(*read_anchors_and_sessions(spark, data_dir))


def trailing_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and session ids per day and trailing range.

    Writes daily summaries first and computes the estimates from them.
    """
    path = new_temp_path(spark, "daily-summaries")
    summaries = sketches.write_daily_summaries(
        read_customer_sessions(spark, data_dir), path
    )
    return sketches.compute_trailing_reach(summaries)


def frequent_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent session ids, such as placeholders and ids of shared devices."""
    return sketches.find_frequent_ids(read_customer_sessions(spark, data_dir))

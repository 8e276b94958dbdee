"""Input readers and settings shared across plans."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators.measures import STANDARD_FEATURES, get_feature_names
from anchorline.sources.tables import read_table

FEATURE_NAMES = get_feature_names(STANDARD_FEATURES)

# Anchors on or before this cutoff day form the training set and the drift baseline.
LAST_EARLY_DAY = 19_700


def read_anchors_and_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "anchor_events"), read_customer_sessions(
        spark, data_dir
    )


def read_labels_and_sessions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "anchor_labels"), read_customer_sessions(
        spark, data_dir
    )


def read_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_sessions")

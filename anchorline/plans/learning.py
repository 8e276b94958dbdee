"""Model training, scoring and evaluation on the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.models import conversion
from anchorline.models.backtest import backtest
from anchorline.models.segments import segment
from anchorline.models.views import forecast_views
from anchorline.operators.features import features_at
from anchorline.plans.inputs import (
    FEATURE_NAMES,
    LAST_EARLY_DAY,
    read_anchors_and_sessions,
    read_labels_and_sessions,
)
from anchorline.sources.workspace import new_temp_path

QUARTER_DAYS = 92
RETRAINING_DAYS = tuple(range(19_264, 19_909, QUARTER_DAYS))


def conversion_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each label's conversion probability.

    Uses a logistic regression model that is trained on the earlier anchors and saved.
    """
    model_dir = new_temp_path(spark, "conversion-model")
    return conversion.fit_and_score(
        *read_labels_and_sessions(spark, data_dir), model_dir, LAST_EARLY_DAY
    )


def tuned_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scores from a classifier tuned on earlier anchors and evaluated on later ones."""
    model_dir = new_temp_path(spark, "tuned-conversion-model")
    return conversion.tune_and_score(
        *read_labels_and_sessions(spark, data_dir), model_dir, LAST_EARLY_DAY
    )


def conversion_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a model retrained each quarter against the baseline conversion rate."""
    return backtest(
        *read_labels_and_sessions(spark, data_dir), RETRAINING_DAYS, QUARTER_DAYS
    )


def range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for a small subset of day ranges that predicts conversion about as well as all."""
    return conversion.select_ranges(
        *read_labels_and_sessions(spark, data_dir), LAST_EARLY_DAY
    )


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted views for the 28 days after each anchor."""
    model_dir = new_temp_path(spark, "view-model")
    return forecast_views(
        *read_anchors_and_sessions(spark, data_dir), model_dir, LAST_EARLY_DAY
    )


def anchor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the distinct anchors into eight activity segments."""
    features_df = features_at(*read_anchors_and_sessions(spark, data_dir))
    return segment(features_df, FEATURE_NAMES, new_temp_path(spark, "segment-means"))

"""Forecast a customer's views after an anchor from their activity before it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from anchorline.models.linear import fit_ridge
from anchorline.operators.features import features_at
from anchorline.operators.measures import (
    LOOKBACK_FEATURES,
    VIEWS,
    Feature,
    get_feature_names,
)
from anchorline.operators.statistics import log_scale
from anchorline.operators.timeline import after
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources import files
from anchorline.sources.workspace import materialize


def forecast_views(
    anchors: DataFrame,
    sessions: DataFrame,
    model_path: str,
    last_training_day: int,
    horizon_days: int = 28,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit and save a ridge regression on log-scaled lookback features, then score all anchors.

    `next_views` is the actual view count in the `horizon_days` after the anchor. `predicted`
    estimates 1 + `next_views`, and is null if no anchors fall in the training period.
    """
    files.require_absent(anchors.sparkSession, model_path)
    feature_names = get_feature_names(LOOKBACK_FEATURES)
    target = Feature("next_views", VIEWS, after(horizon_days), "bigint")
    features_df = features_at(anchors, sessions, [*LOOKBACK_FEATURES, target])
    scaled = log_scale(
        features_df.withColumn("target", col(target.name)), [*feature_names, "target"]
    )
    examples = materialize(scaled, "examples")

    train_df = examples.filter(col("eventdate") <= last_training_day)
    model = fit_ridge(train_df, feature_names, "target", penalty)
    predicted = lit(None).cast("double")
    if model is not None:
        model.save(anchors.sparkSession, model_path)
        predicted = exp(model.output())
    return examples.select(*ANCHOR_KEY, target.name, predicted.alias("predicted"))

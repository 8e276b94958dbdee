"""Point-in-time session features on Apache Spark."""

from anchorline.operators.features import add_features, features_at
from anchorline.operators.measures import (
    DAY_RANGES,
    LOOKBACK_FEATURES,
    OUTCOME_FEATURES,
    PAGES,
    ROWS,
    SESSION_IDS,
    STANDARD_FEATURES,
    VIEWS,
    DailyMeasure,
    Feature,
    Total,
    feature_grid,
)
from anchorline.operators.timeline import DayWindow, after, lookback, through

__all__ = [
    "DAY_RANGES",
    "LOOKBACK_FEATURES",
    "OUTCOME_FEATURES",
    "PAGES",
    "ROWS",
    "SESSION_IDS",
    "STANDARD_FEATURES",
    "VIEWS",
    "DailyMeasure",
    "DayWindow",
    "Feature",
    "Total",
    "add_features",
    "after",
    "feature_grid",
    "features_at",
    "lookback",
    "through",
]

"""Backtest periodic retraining of a conversion model against a constant baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from anchorline.models.conversion import DEFAULT_PENALTY
from anchorline.models.logistic import ModelSpec, fit_expanding_windows
from anchorline.operators.features import add_features
from anchorline.operators.measures import LOOKBACK_FEATURES, Feature, get_feature_names
from anchorline.operators.statistics import log_scale
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import temporary

_SCHEMA = "cutoff_day int, train_rows bigint, test_rows bigint, model_loss double, baseline_loss double"


def backtest(
    labels: DataFrame,
    sessions: DataFrame,
    cutoff_days: Sequence[int],
    test_days: int,
    features: Sequence[Feature] = LOOKBACK_FEATURES,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """For each cutoff day, train on labels up to that day and test on the next `test_days`.

    `model_loss` is the mean test log loss of a logistic model. `baseline_loss` is the loss of always
    predicting the training conversion rate. Both are null if the test set is empty or the training
    set is missing a class.
    """
    cutoffs = sorted(set(cutoff_days))
    feature_names = tuple(get_feature_names(features))
    if not cutoffs:
        raise ValueError("At least one cutoff day is needed")
    valid_labels = labels.filter(
        f"converted IN (0, 1) AND eventdate <= {cutoffs[-1] + test_days}"
    )
    test_filters = {
        day: col("eventdate").between(day + 1, day + test_days) for day in cutoffs
    }

    with temporary(
        log_scale(add_features(valid_labels, sessions, features), feature_names),
        "examples",
    ) as examples:
        train_labels = {
            day: when(examples.eventdate <= day, examples.converted) for day in cutoffs
        }
        stat_exprs = [
            (count(y), count_if(test_filters[day]), avg(y))
            for day, y in train_labels.items()
        ]
        stats = dict(zip(cutoffs, _aggregate(examples, stat_exprs)))
        base_rates = {
            day: p for day, (_, n, p) in stats.items() if n and p not in (None, 0, 1)
        }
        models = fit_expanding_windows(
            examples,
            "converted",
            ModelSpec(feature_names, penalty),
            "eventdate",
            list(base_rates),
        )
        loss_exprs = [
            [
                avg(when(test_filters[day], _log_loss(z)))
                for z in (model.output(), _logit(rate))
            ]
            for (day, rate), model in zip(base_rates.items(), models)
        ]
        losses = dict(zip(base_rates, _aggregate(examples, loss_exprs)))

    report = [(day, *stats[day][:2], *losses.get(day, (None, None))) for day in cutoffs]
    return small_table(labels.sparkSession, report, _SCHEMA)


def _aggregate(
    df: DataFrame, expr_groups: Sequence[Sequence[Column]]
) -> Sequence[tuple]:
    """Evaluate several groups of aggregate expressions in a single pass."""
    return (
        df.agg(*[struct(*group) for group in expr_groups]).first()
        if expr_groups
        else ()
    )


def _logit(rate: float) -> Column:
    return log(lit(rate / (1 - rate)))


def _log_loss(logit: Column) -> Column:
    negative_margin = logit * (1 - 2 * col("converted"))
    return greatest(negative_margin, lit(0.0)) + log1p(exp(-F.abs(negative_margin)))

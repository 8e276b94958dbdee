"""Point-in-time features: measures of a customer's sessions in day windows around an anchor.

Anchors have the columns `cid` and `eventdate`; sessions follow `schemas.SESSIONS`. A null
customer or day matches nothing, and duplicate session rows are all counted.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr

from anchorline.operators.distinct_ids import (
    DEFAULT_STRATEGY,
    LIST_STRATEGIES,
    STRATEGIES,
    build_id_spans,
    new_ids_by_grouping,
)
from anchorline.operators.measures import (
    SESSION_IDS,
    STANDARD_FEATURES,
    DailyMeasure,
    Feature,
    Measure,
    get_feature_names,
)
from anchorline.operators.skew import SkewPart, SkewSplit, salted_join, split_by_skew
from anchorline.operators.timeline import (
    ANCHOR_FLAG,
    evaluate_at_anchors,
    span_edges,
    union_by_name,
)
from anchorline.schemas import ANCHOR_KEY

_DAILY_IDS = DailyMeasure(SESSION_IDS.name, "flatten(collect_list(sessionids))")


def add_features(
    anchors: DataFrame,
    sessions: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
    *,
    how: str = "left",
    strategy: str = DEFAULT_STRATEGY,
) -> DataFrame:
    """Add one column per feature to the anchors, preserving duplicates and rows with nulls.

    With `how="inner"`, only anchors whose customer appears in `sessions` are kept.
    See `build_timeline` for `strategy`.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    feature_values = features_at(anchors, sessions, features, strategy=strategy)
    if how == "inner":
        anchors = salted_join(anchors, sessions.select("cid").distinct()).select(
            anchors.columns
        )
    return attach_features(anchors, feature_values)


def features_at(
    anchors: DataFrame,
    sessions: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
    *,
    strategy: str = DEFAULT_STRATEGY,
    count_repeats: bool = True,
) -> DataFrame:
    """Return one row of features per distinct non-null anchor. See `build_timeline` for options."""
    timeline, num_tasks = _build_timeline_with_task_count(
        sessions, features, anchors, strategy, count_repeats
    )
    return read_features(timeline, anchors, features, num_tasks)


def features_on_active_days(
    sessions: DataFrame, features: Sequence[Feature] = STANDARD_FEATURES
) -> DataFrame:
    """Return one row of features per customer and active day, using that day as the `eventdate`."""
    active_days = sessions.selectExpr("cid", "sessiondate AS eventdate")
    timeline, num_tasks = _build_timeline_with_task_count(sessions, features)
    return read_features(timeline, active_days, features, num_tasks)


def build_timeline(
    sessions: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
    anchors: DataFrame | None = None,
    *,
    strategy: str = DEFAULT_STRATEGY,
    count_repeats: bool = True,
) -> DataFrame:
    """Aggregate sessions into the daily values from which `read_features` computes the features.

    If `anchors` is given, sessions outside the range of their windows are dropped before the id
    arrays are exploded. `strategy` selects how new ids are counted for non-skewed customers (see
    `distinct_ids.STRATEGIES`); all strategies give the same result. If `count_repeats` is false,
    session rows that are identical in all columns are counted once.
    """
    timeline, _ = _build_timeline_with_task_count(
        sessions, features, anchors, strategy, count_repeats
    )
    return timeline


def _build_timeline_with_task_count(
    sessions: DataFrame,
    features: Sequence[Feature],
    anchors: DataFrame | None = None,
    strategy: str = DEFAULT_STRATEGY,
    count_repeats: bool = True,
) -> tuple[DataFrame, int]:
    """Return the timeline and the number of tasks needed to process it."""
    _validate_features(features)
    if strategy not in STRATEGIES:
        raise ValueError(
            f"strategy must be one of {list(STRATEGIES)}, not {strategy!r}"
        )
    daily_measures = list(
        dict.fromkeys(f.measure for f in features if f.measure != SESSION_IDS)
    )
    id_widths = {f.window.width for f in features if f.measure == SESSION_IDS}
    bounded_widths = sorted(id_widths - {None})

    split = split_relevant_sessions(sessions, features, anchors)
    parts = []
    for df, is_skewed in split:
        rows_to_count = df if count_repeats else df.distinct()
        if None in id_widths and not is_skewed and strategy in LIST_STRATEGIES:
            daily_totals = aggregate_daily_measures(
                rows_to_count, [*daily_measures, _DAILY_IDS]
            )
            parts.append(LIST_STRATEGIES[strategy](daily_totals))
        else:
            if daily_measures:
                parts.append(aggregate_daily_measures(rows_to_count, daily_measures))
            if None in id_widths:
                parts.append(new_ids_by_grouping(df))
        if bounded_widths:
            parts.append(
                span_edges(build_id_spans(df, heavy=is_skewed), ["ids"], bounded_widths)
            )
    return union_by_name(parts), split.tasks


def read_features(
    timeline: DataFrame,
    anchors: DataFrame,
    features: Sequence[Feature] = STANDARD_FEATURES,
    num_tasks: int = 1,
) -> DataFrame:
    """Return one row of features per distinct non-null anchor, from a timeline built for them."""
    return evaluate_at_anchors(
        timeline, anchors, [feature.sql for feature in features], num_tasks
    )


def attach_features(anchors: DataFrame, feature_values: DataFrame) -> DataFrame:
    """Left join `feature_values` onto the anchors, filling missing features with zero."""
    anchor_cols = [f"`{name}`" for name in anchors.columns]
    feature_exprs = [
        f"coalesce(`{n}`, 0) AS `{n}`"
        for n in feature_values.columns
        if n not in ANCHOR_KEY
    ]
    return anchors.join(feature_values, ANCHOR_KEY, "left").selectExpr(
        *anchor_cols, *feature_exprs
    )


def filter_dated_sessions(sessions: DataFrame) -> DataFrame:
    """Keep sessions with a non-null customer and date, and add the date as a bigint `day` column."""
    return sessions.filter("cid IS NOT NULL AND sessiondate IS NOT NULL").withColumn(
        "day", expr("bigint(sessiondate)")
    )


def split_relevant_sessions(
    sessions: DataFrame,
    features: Sequence[Feature],
    anchors: DataFrame | None,
    sizes: DataFrame | None = None,
) -> SkewSplit:
    """Split the dated sessions within range of the anchors into non-skewed and skewed customers.

    See `split_by_skew` for `sizes`.
    """
    weigh_ids = any(feature.measure == SESSION_IDS for feature in features)
    if anchors is None:
        return split_by_skew(
            filter_dated_sessions(sessions), weigh_ids=weigh_ids, sizes=sizes
        )
    anchor_bounds = anchors.groupBy("cid").agg(
        expr("min(eventdate) AS first_anchor"), expr("max(eventdate) AS last_anchor")
    )
    range_predicate = f"day - last_anchor <= {max(f.window.last for f in features)}"
    if not any(map(_needs_all_history, features)):
        range_predicate += (
            f" AND day - first_anchor >= {min(f.window.first for f in features)}"
        )

    def filter_to_range(df: DataFrame) -> DataFrame:
        return df.filter(range_predicate).drop("first_anchor", "last_anchor")

    split = split_by_skew(
        filter_dated_sessions(sessions), anchor_bounds, weigh_ids, sizes
    )
    parts = [SkewPart(filter_to_range(df), is_skewed) for df, is_skewed in split]
    return SkewSplit(
        parts,
        split.tasks,
        None if split.whole is None else filter_to_range(split.whole),
    )


def aggregate_daily_measures(
    sessions: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate dated sessions to one row per `cid` and `day`, with one column per measure."""
    agg_exprs = [expr(f"{measure.per_day} AS `{measure.name}`") for measure in measures]
    daily_totals = sessions.groupBy("cid", "day").agg(*agg_exprs)
    for measure in filter(_is_derived, measures):
        customer_window = Window.partitionBy("cid").orderBy("day")
        derived_col = measure.derive(col(measure.name), col("day"), customer_window)
        daily_totals = daily_totals.withColumn(measure.name, derived_col)
    return daily_totals


def _is_derived(measure: Measure) -> bool:
    return isinstance(measure, DailyMeasure) and measure.derive is not None


def _needs_all_history(feature: Feature) -> bool:
    return feature.window.first is None or _is_derived(feature.measure)


def _validate_features(features: Sequence[Feature]) -> None:
    if not features:
        raise ValueError("At least one feature is needed")
    measure_names = [
        measure.name for measure in {feature.measure for feature in features}
    ]
    for kind, names in (
        ("Feature", [*get_feature_names(features), *ANCHOR_KEY, ANCHOR_FLAG]),
        ("Measure", [*measure_names, "cid", "day", "new_ids", ANCHOR_FLAG]),
    ):
        duplicates = [name for name, count in Counter(names).items() if count > 1]
        if duplicates:
            raise ValueError(f"{kind} names are repeated or reserved: {duplicates}")

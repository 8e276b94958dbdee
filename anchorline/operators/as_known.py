"""Point-in-time lookback features that account for late-arriving sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest

from anchorline.operators.distinct_ids import build_id_spans
from anchorline.operators.features import split_relevant_sessions
from anchorline.operators.measures import (
    DAY_RANGES,
    PAGES,
    ROWS,
    SESSION_IDS,
    VIEWS,
    feature_grid,
    standard_templates,
)
from anchorline.operators.timeline import (
    DayWindow,
    edge_names,
    lookback,
    evaluate_at_anchors,
    span_edges,
    union_by_name,
    window_total,
)


def compute_point_in_time_features(
    anchors: DataFrame, sessions: DataFrame, ranges: Sequence[int] = DAY_RANGES
) -> DataFrame:
    """Compute BACK features per distinct anchor from the sessions available as of its day.

    `sessions` has an extra `arrivalday` column, which is null for rows that arrived on time.
    `missed_rows` counts the rows in the widest window that had occurred but not yet arrived.

    A session is included if the window contains both its event day and its arrival day. Each
    session is therefore a span on the customer's timeline, so even late data needs no anchor join.
    """
    if min(ranges) < 0:
        raise ValueError(f"Trailing ranges cannot be negative: {list(ranges)}")
    features = feature_grid(ranges, standard_templates("BACK"))
    additive_measures = (PAGES, VIEWS, ROWS)

    skew_split = split_relevant_sessions(sessions, features, anchors)
    parts = []
    for df, is_skewed in skew_split:
        df = df.withColumn("last_day", greatest("day", "arrivalday"))
        id_spans = build_id_spans(df, heavy=is_skewed, known_day="last_day")
        span_totals = df.groupBy("cid", col("day").alias("first_day"), "last_day").agg(
            *[
                expr(measure.per_day).alias(measure.name)
                for measure in additive_measures
            ]
        )
        parts += [
            span_edges(id_spans, [SESSION_IDS.name], ranges),
            span_edges(
                span_totals, [measure.name for measure in additive_measures], ranges
            ),
            df.groupBy("cid", "day").agg(count("*").alias("happened")),
        ]

    def build_as_of_sql(measure_name: str, window: DayWindow) -> str:
        return window_total(*edge_names(measure_name, window.width), window)

    exprs = [
        f"double({build_as_of_sql(f.measure.name, f.window)}) AS `{f.name}`"
        for f in features
    ]
    widest_window = lookback(max(ranges))
    missed_rows_sql = f"{window_total('happened', 'happened', widest_window)} - {build_as_of_sql(ROWS.name, widest_window)}"
    exprs.append(f"{missed_rows_sql} AS missed_rows")
    return evaluate_at_anchors(union_by_name(parts), anchors, exprs, skew_split.tasks)

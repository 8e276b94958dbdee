"""Feature tables for different time windows and output schemas."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.jobs.feature_job import run_on_tables
from anchorline.operators import measures, shapes
from anchorline.operators.as_known import compute_point_in_time_features
from anchorline.operators.features import (
    add_features,
    features_at,
    features_on_active_days,
)
from anchorline.operators.measures import DAY_RANGES, feature_grid, get_feature_names
from anchorline.operators.quality import filter_valid_sessions
from anchorline.operators.range_analysis import split_into_bands
from anchorline.operators.specs import evaluate_specs
from anchorline.operators.timeline import union_by_name
from anchorline.plans.inputs import (
    FEATURE_NAMES,
    read_anchors_and_sessions,
    read_customer_sessions,
)
from anchorline.plans.sql_text import (
    COUNT_IDS,
    DISTINCT_ANCHORS,
    RANGES,
    SUFFIXES,
    SESSIONS_WITH_DELIVERIES,
    cells_sql,
    features_sql,
    pairs_sql,
)
from anchorline.sources.tables import read_table
from anchorline.sources.workspace import materialize, new_temp_path


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: compute the 24 standard features per anchor and write them as Parquet."""
    anchors, sessions = read_anchors_and_sessions(spark, data_dir)
    return run_on_tables(spark, anchors, sessions, new_temp_path(spark, "features"))


def features_by_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features, counting session ids by exploding and aggregating them."""
    return add_features(
        *read_anchors_and_sessions(spark, data_dir), strategy="grouping"
    )


def features_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features, counting session ids with an array fold over each history."""
    return add_features(*read_anchors_and_sessions(spark, data_dir), strategy="fold")


def features_by_arrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features, counting session ids with an Arrow UDF over each history."""
    return add_features(*read_anchors_and_sessions(spark, data_dir), strategy="arrow")


STANDARD_FEATURES_SQL = features_sql()


def known_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ids, pages and views for anchors of customers with sessions, using bigint sums."""
    templates = ["PRE_%_sessions", "PRE_%_PAGE_COUNT", "PRE_%_VIEW_COUNT"]
    features = feature_grid(templates=templates, sum_type="bigint")
    return add_features(
        *read_anchors_and_sessions(spark, data_dir), features, how="inner"
    )


_BIGINT_SUMS = ", ".join(
    f"PRE_{r}_{suffix}::BIGINT AS PRE_{r}_{suffix}"
    for r in RANGES
    for suffix in SUFFIXES[1:3]
)
KNOWN_CUSTOMER_FEATURES_SQL = f"""
    SELECT * REPLACE ({_BIGINT_SUMS}) FROM ({features_sql(suffixes=SUFFIXES[:3])})
    WHERE cid IN (SELECT cid FROM customer_sessions)"""


def nested_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the standard features in one struct per range, so a range can be selected as a unit."""
    groups = {f"range_{r}": get_feature_names(feature_grid([r])) for r in DAY_RANGES}
    return shapes.nest_columns(
        add_features(*read_anchors_and_sessions(spark, data_dir)), groups
    )


_STRUCTS = ", ".join(
    f"struct_pack({', '.join(f'PRE_{r}_{suffix}' for suffix in SUFFIXES)}) AS range_{r}"
    for r in RANGES
)
NESTED_FEATURES_SQL = (
    f"SELECT cid, eventdate, {_STRUCTS} FROM ({STANDARD_FEATURES_SQL})"
)


def feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard features as a map column, so the schema is stable when ranges change."""
    return shapes.columns_to_map(
        add_features(*read_anchors_and_sessions(spark, data_dir)), FEATURE_NAMES
    )


FEATURE_MAP_SQL = f"""
    SELECT cid, eventdate, map({FEATURE_NAMES}, [{", ".join(FEATURE_NAMES)}]) AS result
    FROM ({STANDARD_FEATURES_SQL})"""


def chosen_features(
    spark: SparkSession,
    data_dir: str,
    ranges: tuple[int, ...] = (730, 0, 14),
    templates: tuple[str, ...] = ("PRE_%_ROW_COUNT", "PRE_%_sessions"),
) -> DataFrame:
    """Compute features for the given ranges and templates, preserving their order."""
    return add_features(
        *read_anchors_and_sessions(spark, data_dir), feature_grid(ranges, templates)
    )


SELECTED_FEATURES_SQL = features_sql(
    ranges=(730, 0, 14), suffixes=("ROW_COUNT", "sessions")
)


def habit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active days and the longest streak per range as custom measures."""
    custom_measures = {
        "ACTIVE_DAYS": measures.ACTIVE_DAYS,
        "LONGEST_STREAK": measures.LONGEST_STREAK,
    }
    features = feature_grid(
        DAY_RANGES, ["PRE_%_ACTIVE_DAYS", "PRE_%_LONGEST_STREAK"], custom_measures
    )
    return add_features(*read_anchors_and_sessions(spark, data_dir), features)


_HABITS = ", ".join(
    f"""(count(*) FILTER (WHERE gap <= {r}))::DOUBLE AS PRE_{r}_ACTIVE_DAYS,
        coalesce(max(streak) FILTER (WHERE gap <= {r}), 0)::DOUBLE AS PRE_{r}_LONGEST_STREAK"""
    for r in RANGES
)
HABIT_FEATURES_SQL = f"""
    WITH days AS (SELECT DISTINCT cid, sessiondate::BIGINT AS day FROM customer_sessions),
    runs AS (SELECT *, day - row_number() OVER (PARTITION BY cid ORDER BY day) AS run FROM days),
    streaks AS (
        SELECT *, row_number() OVER (PARTITION BY cid, run ORDER BY day) AS streak FROM runs),
    pairs AS (
        SELECT a.*, streak, day - eventdate AS gap
        FROM (SELECT *, row_number() OVER () AS row_no FROM anchor_events) a
        LEFT JOIN streaks USING (cid))
    SELECT cid, eventdate, {_HABITS} FROM pairs GROUP BY row_no, cid, eventdate"""


def lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-window features, excluding all data after the anchor date."""
    return add_features(
        *read_anchors_and_sessions(spark, data_dir), measures.LOOKBACK_FEATURES
    )


LOOKBACK_FEATURES_SQL = features_sql(prefix="BACK")


def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four measures as outcomes, using only the days after each anchor."""
    return add_features(
        *read_anchors_and_sessions(spark, data_dir), measures.OUTCOME_FEATURES
    )


OUTCOME_FEATURES_SQL = features_sql(prefix="POST")


def band_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cumulative features into disjoint bands, to show each range's increment."""
    return split_into_bands(*read_anchors_and_sessions(spark, data_dir))


BAND_FEATURES_SQL = f"""
    WITH banded AS (
        SELECT *, CASE {" ".join(f"WHEN gap <= {r} THEN {r}" for r in (0, *RANGES))} END AS band_end
        FROM {pairs_sql()} WHERE gap <= 365),
    ids AS (
        SELECT *, band_end = min(band_end) OVER (PARTITION BY cid, eventdate, id) AS is_new
        FROM (SELECT DISTINCT cid, eventdate, band_end, unnest(sessionids) AS id FROM banded)),
    id_counts AS (
        SELECT cid, eventdate, band_end, count(*) AS ids, count_if(is_new) AS news
        FROM ids GROUP BY ALL)
    SELECT cid, eventdate, band_end,
           coalesce(ids, 0)::BIGINT AS distinct_ids, coalesce(news, 0)::BIGINT AS new_ids,
           coalesce(sum(pagecount), 0)::BIGINT AS page_count,
           coalesce(sum(viewcount), 0)::BIGINT AS view_count, count(*) AS row_count
    FROM banded LEFT JOIN id_counts USING (cid, eventdate, band_end) GROUP BY ALL"""


def features_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features over deduplicated input rows."""
    return features_at(*read_anchors_and_sessions(spark, data_dir), count_repeats=False)


DEDUPLICATED_FEATURES_SQL = features_sql(
    DISTINCT_ANCHORS, "(SELECT DISTINCT * FROM customer_sessions)"
)


def active_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard features as of each day a customer was active."""
    return features_on_active_days(read_customer_sessions(spark, data_dir))


ACTIVE_DAY_FEATURES_SQL = features_sql(
    """(SELECT DISTINCT cid, sessiondate AS eventdate FROM customer_sessions
        WHERE cid IS NOT NULL AND sessiondate IS NOT NULL)"""
)


def specified_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features defined in the `feature_specs` table, one row per anchor and spec."""
    specs = read_table(spark, data_dir, "feature_specs")
    return evaluate_specs(*read_anchors_and_sessions(spark, data_dir), specs)


SPECIFIED_FEATURES_SQL = f"""
    WITH matches AS (SELECT * FROM {pairs_sql()} JOIN feature_specs ON gap <= day_range),
    found AS (
        SELECT cid, eventdate, spec_id, {COUNT_IDS} AS value
        FROM (SELECT *, unnest(sessionids) AS id FROM matches WHERE measure_kind = 'sessions')
        GROUP BY ALL
        UNION ALL
        SELECT cid, eventdate, spec_id,
               sum(CASE measure_kind WHEN 'pages' THEN pagecount WHEN 'views' THEN viewcount
                                     WHEN 'rows' THEN 1 END)
        FROM matches WHERE measure_kind <> 'sessions' GROUP BY ALL)
    SELECT cid, eventdate, spec_id, replace(name_template, '%', day_range::VARCHAR) AS feature_name,
           coalesce(value, 0)::DOUBLE AS feature_value
    FROM (SELECT * FROM {DISTINCT_ANCHORS}, feature_specs)
    LEFT JOIN found USING (cid, eventdate, spec_id)"""


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time trailing features, excluding sessions that arrived after the anchor."""
    anchors, sessions = read_anchors_and_sessions(spark, data_dir)
    late_sessions = read_table(spark, data_dir, "late_sessions").dropDuplicates(
        ["delivery_id"]
    )
    return compute_point_in_time_features(
        anchors, union_by_name([sessions, materialize(late_sessions, "deliveries")])
    )


_ARRIVED_CONDITION = "s.cid = a.cid AND coalesce(s.arrivalday <= a.eventdate, true)"
POINT_IN_TIME_FEATURES_SQL = f"""
    SELECT *, (SELECT count(DISTINCT delivery_id) FROM late_sessions s
               WHERE s.cid = f.cid AND s.arrivalday > f.eventdate
                 AND f.eventdate::BIGINT - s.sessiondate BETWEEN 0 AND 365) AS missed_rows
    FROM ({features_sql(DISTINCT_ANCHORS, SESSIONS_WITH_DELIVERIES, "BACK", on=_ARRIVED_CONDITION)}) f"""


def cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature values that would change if invalid sessions were dropped."""
    anchors, sessions = read_anchors_and_sessions(spark, data_dir)
    valid_sessions = filter_valid_sessions(sessions)
    return shapes.diff_tables(
        features_at(anchors, sessions), features_at(anchors, valid_sessions)
    )


_VALID_SESSIONS = """(SELECT * FROM customer_sessions WHERE sessiondate BETWEEN 1 AND 20000
                          AND pagecount BETWEEN 1 AND 1000 AND viewcount BETWEEN 1 AND 1000)"""
CLEANING_EFFECT_SQL = f"""
    SELECT cid, eventdate, feature_name, a.value AS old_value, b.value AS new_value
    FROM {cells_sql(features_sql(DISTINCT_ANCHORS))} a
    JOIN {cells_sql(features_sql(DISTINCT_ANCHORS, _VALID_SESSIONS))} b
    USING (cid, eventdate, feature_name)
    WHERE a.value <> b.value"""

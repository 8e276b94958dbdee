"""Stored table lifecycle: initial load, incremental updates and idempotent reruns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from anchorline.jobs.backfill import backfill
from anchorline.jobs.history_store import serve_features, write_history
from anchorline.jobs.live_features import LiveFeatureTable
from anchorline.jobs.new_anchors import append_new_anchors
from anchorline.jobs.rollup import create_rollup, merge_deliveries
from anchorline.jobs.snapshots import write_snapshots
from anchorline.operators.timeline import union_by_name
from anchorline.plans.inputs import (
    LAST_EARLY_DAY,
    read_anchors_and_sessions,
    read_customer_sessions,
)
from anchorline.plans.sql_text import (
    COUNT_IDS,
    DISTINCT_ANCHORS,
    SESSIONS_WITH_DELIVERIES,
    features_sql,
)
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources.tables import read_table
from anchorline.sources.workspace import new_temp_path

SNAPSHOT_DAYS = tuple(range(19_664, 20_001, 28))


def features_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve features for both events and labels from a single stored history."""
    history = write_history(
        read_customer_sessions(spark, data_dir), new_temp_path(spark, "history")
    )
    anchor_sets = [
        read_table(spark, data_dir, table).select(
            lit(name).alias("anchor_set"), *ANCHOR_KEY
        )
        for name, table in (("events", "anchor_events"), ("labels", "anchor_labels"))
    ]
    return serve_features(union_by_name(anchor_sets), history)


FEATURES_FROM_HISTORY_SQL = features_sql(
    """(SELECT 'events' AS anchor_set, cid, eventdate FROM anchor_events
        UNION ALL SELECT 'labels', cid, eventdate FROM anchor_labels)"""
)


def snapshots(
    spark: SparkSession, data_dir: str, refreshed_day: int = 19_832
) -> DataFrame:
    """Write trailing feature snapshots at four-week intervals, then recompute one day."""
    sessions = read_customer_sessions(spark, data_dir)
    path = new_temp_path(spark, "snapshots")
    write_snapshots(sessions, SNAPSHOT_DAYS, path)
    return write_snapshots(sessions, [refreshed_day], path)


_SNAPSHOT_ANCHORS = f"""(SELECT DISTINCT cid, unnest({list(SNAPSHOT_DAYS)}) AS eventdate
                         FROM customer_sessions)"""
SNAPSHOTS_SQL = f"""
    SELECT * RENAME (eventdate AS snapshot_day)
    FROM ({features_sql(_SNAPSHOT_ANCHORS, prefix="BACK")}) WHERE BACK_365_ROW_COUNT > 0"""


def backfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature table in yearly periods, stopping partway and then resuming."""
    anchors, sessions = read_anchors_and_sessions(spark, data_dir)
    path = new_temp_path(spark, "backfill")
    options = {"periods_per_commit": 8, "history_steps": 2}
    backfill(anchors, sessions, path, back_to_day=LAST_EARLY_DAY, **options)
    return backfill(anchors, sessions, path, **options)


BACKFILLED_FEATURES_SQL = features_sql(
    "(SELECT *, floor(eventdate / 365)::INTEGER AS period_no FROM anchor_events)"
)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table in three incremental runs: early anchors, all anchors and a rerun."""
    anchors, sessions = read_anchors_and_sessions(spark, data_dir)
    path = new_temp_path(spark, "growing-features")
    early_anchors = anchors.filter(col("eventdate") <= LAST_EARLY_DAY)
    append_new_anchors(early_anchors, sessions, path, run_no=1)
    append_new_anchors(anchors, sessions, path, run_no=2)
    return append_new_anchors(anchors, sessions, path, run_no=3)


EXTENDED_FEATURES_SQL = f"""
    SELECT *, CASE WHEN eventdate <= {LAST_EARLY_DAY} THEN 1 ELSE 2 END AS run_no
    FROM ({features_sql(DISTINCT_ANCHORS)})"""


def updated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored feature table after merging late-arriving sessions and replaying them."""
    table = LiveFeatureTable(spark, new_temp_path(spark, "live-features"))
    table.create(*read_anchors_and_sessions(spark, data_dir))
    deliveries = read_table(spark, data_dir, "late_sessions")
    table.add_deliveries(deliveries)
    table.add_deliveries(deliveries)
    return table.read()


UPDATED_FEATURES_SQL = f"""
    SELECT *, EXISTS (FROM late_sessions s
                      WHERE s.cid = f.cid AND s.sessiondate::BIGINT - f.eventdate <= 365) AS updated
    FROM ({features_sql(DISTINCT_ANCHORS, SESSIONS_WITH_DELIVERIES)}) f"""


def merged_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily activity rollup after merging late-arriving sessions and replaying them."""
    sessions = read_customer_sessions(spark, data_dir)
    path = new_temp_path(spark, "rollup")
    create_rollup(sessions, path)
    deliveries = read_table(spark, data_dir, "late_sessions")
    merge_deliveries(deliveries, path)
    return merge_deliveries(deliveries, path)


MERGED_ROLLUP_SQL = f"""
    WITH id_counts AS (
        SELECT cid, sessiondate, {COUNT_IDS} AS ids
        FROM (SELECT cid, sessiondate, unnest(sessionids) AS id FROM {SESSIONS_WITH_DELIVERIES})
        GROUP BY ALL)
    SELECT cid, sessiondate, coalesce(ids, 0) AS distinct_ids,
           coalesce(sum(pagecount), 0)::BIGINT AS page_count,
           coalesce(sum(viewcount), 0)::BIGINT AS view_count, count(*) AS row_count,
           CASE count(delivery_id) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
           END AS merge_action
    FROM {SESSIONS_WITH_DELIVERIES} LEFT JOIN id_counts USING (cid, sessiondate)
    WHERE cid IS NOT NULL AND sessiondate IS NOT NULL GROUP BY ALL"""

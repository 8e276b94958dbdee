"""Analysis of the day offsets (gaps) between anchors and sessions."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators import gaps
from anchorline.operators.range_analysis import audit_leakage
from anchorline.plans.inputs import read_anchors_and_sessions
from anchorline.plans.sql_text import DISTINCT_ANCHORS, RANGE_ROWS, pairs_sql


def gap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each anchor to all of its customer's sessions, to trace a feature to its source rows."""
    return gaps.join_anchors_to_sessions(*read_anchors_and_sessions(spark, data_dir))


GAP_PAIRS_SQL = """
    SELECT a.*, s.cid AS cid2, s.* EXCLUDE (cid), s.sessiondate::BIGINT - a.eventdate AS gap
    FROM anchor_events a LEFT JOIN customer_sessions s ON s.cid = a.cid"""


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all activity up to five days after the anchors in a single row."""
    return gaps.summarize_pairs(*read_anchors_and_sessions(spark, data_dir))


GAP_SUMMARY_SQL = f"""
    SELECT count(DISTINCT sessionids) AS distinct_lists,
           sum(pagecount)::BIGINT AS page_count, sum(viewcount)::BIGINT AS view_count
    FROM ({GAP_PAIRS_SQL}) WHERE gap <= 5"""


def gap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anchor-session pairs per customer, bucketed by gaps of at most 5 and 15 days."""
    return gaps.bucket_pairs(*read_anchors_and_sessions(spark, data_dir))


GAP_BUCKETS_SQL = f"""
    SELECT cid, gap <= 5 AS within_5, gap <= 15 AS within_15, count(cid2) AS matches
    FROM ({GAP_PAIRS_SQL}) GROUP BY ALL"""


def gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by day offset from the anchor (-365 to 365), to help choose ranges."""
    return gaps.profile_gaps(*read_anchors_and_sessions(spark, data_dir))


GAP_PROFILE_SQL = f"""
    SELECT gap::INTEGER AS gap, count(cid) AS pairs,
           count(DISTINCT (cid, eventdate)) FILTER (WHERE cid IS NOT NULL) AS active_anchors,
           count(DISTINCT cid) AS customers,
           coalesce(sum(pagecount), 0)::BIGINT AS page_count,
           coalesce(sum(viewcount), 0)::BIGINT AS view_count
    FROM range(-365, 366) gaps(gap) LEFT JOIN {pairs_sql()} USING (gap) GROUP BY ALL"""


def anchor_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the last active day on or before each anchor and the first active day after it."""
    return gaps.find_nearest_activity(*read_anchors_and_sessions(spark, data_dir))


ANCHOR_RECENCY_SQL = f"""
    WITH nearest AS (
        SELECT cid, eventdate,
               max(sessiondate) FILTER (WHERE sessiondate <= eventdate) AS last_day,
               min(sessiondate) FILTER (WHERE sessiondate > eventdate) AS next_day
        FROM {DISTINCT_ANCHORS} LEFT JOIN customer_sessions USING (cid) GROUP BY ALL)
    SELECT n.cid, eventdate, last_day, eventdate::BIGINT - last_day AS days_since,
           count(s.cid) AS last_day_rows, coalesce(sum(viewcount), 0)::BIGINT AS last_day_views,
           next_day, next_day::BIGINT - eventdate AS days_until
    FROM nearest n LEFT JOIN customer_sessions s ON s.cid = n.cid AND s.sessiondate = n.last_day
    GROUP BY ALL"""


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure leakage of post-anchor data into PRE features before using them for prediction."""
    return audit_leakage(*read_anchors_and_sessions(spark, data_dir))


LEAKAGE_AUDIT_SQL = f"""
    WITH pairs AS {pairs_sql()},
    ids AS (
        SELECT cid, eventdate, id, min(gap) AS gap
        FROM (SELECT *, unnest(sessionids) AS id FROM pairs) GROUP BY ALL)
    SELECT day_range,
           (SELECT count(*) FROM {DISTINCT_ANCHORS}) AS anchors,
           (SELECT count(DISTINCT (cid, eventdate)) FROM pairs
            WHERE gap BETWEEN 1 AND day_range) AS leaking_anchors,
           (SELECT count(*) FROM pairs WHERE gap <= day_range) AS all_rows,
           (SELECT count(*) FROM pairs WHERE gap BETWEEN 1 AND day_range) AS future_rows,
           (SELECT count(*) FROM ids WHERE gap <= day_range) AS all_ids,
           (SELECT count(*) FROM ids WHERE gap BETWEEN 1 AND day_range) AS future_ids
    FROM {RANGE_ROWS}"""

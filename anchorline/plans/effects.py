"""Session attribution and effect estimation for anchor events."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators.attribution import attribute_sessions
from anchorline.operators.controls import compare_with_controls
from anchorline.plans.inputs import read_anchors_and_sessions
from anchorline.plans.sql_text import COUNT_IDS, DISTINCT_ANCHORS


def session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per anchor using last-touch attribution of each session row."""
    return attribute_sessions(*read_anchors_and_sessions(spark, data_dir))


SESSION_ATTRIBUTION_SQL = f"""
    WITH credited AS (
        SELECT *, (SELECT max(eventdate) FROM anchor_events a WHERE a.cid = s.cid
                   AND s.sessiondate::BIGINT - eventdate BETWEEN 0 AND 365) AS eventdate
        FROM customer_sessions s),
    parts AS (
        SELECT cid, eventdate, pagecount, viewcount, 1 AS one FROM credited
        UNION ALL BY NAME SELECT * FROM {DISTINCT_ANCHORS}
        UNION ALL BY NAME SELECT cid, eventdate, {COUNT_IDS} AS ids
        FROM (SELECT cid, eventdate, unnest(sessionids) AS id FROM credited) GROUP BY ALL)
    SELECT cid, eventdate, coalesce(max(ids), 0) AS distinct_ids,
           coalesce(sum(pagecount), 0)::BIGINT AS page_count,
           coalesce(sum(viewcount), 0)::BIGINT AS view_count, count(one) AS row_count
    FROM parts GROUP BY ALL"""


def effect_against_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare active days in the 28 days after each anchor to control customers with no events."""
    return compare_with_controls(*read_anchors_and_sessions(spark, data_dir))


EFFECT_AGAINST_CONTROLS_SQL = f"""
    WITH active AS (
        SELECT DISTINCT cid, sessiondate::BIGINT AS day FROM customer_sessions
        WHERE cid IS NOT NULL AND sessiondate IS NOT NULL),
    cases AS (
        SELECT cid, eventdate, true AS treated FROM {DISTINCT_ANCHORS}
        UNION SELECT cid, eventdate, false
        FROM (SELECT cid FROM active EXCEPT SELECT cid FROM anchor_events),
             (SELECT DISTINCT eventdate FROM anchor_events)),
    counted AS (
        SELECT cid, eventdate, treated,
               (count(*) FILTER (WHERE eventdate - day BETWEEN 1 AND 28))::INTEGER AS days_before,
               (count(*) FILTER (WHERE day - eventdate BETWEEN 1 AND 28))::INTEGER AS days_after
        FROM cases LEFT JOIN active USING (cid) GROUP BY ALL)
    SELECT a.cid, a.eventdate, a.days_before, a.days_after, count(c.cid) AS controls,
           avg(c.days_after) AS control_days_after, avg(a.days_after - c.days_after) AS effect
    FROM counted a LEFT JOIN (FROM counted WHERE NOT treated) c USING (eventdate, days_before)
    WHERE a.treated GROUP BY ALL"""

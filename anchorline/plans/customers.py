"""Customer-level reports and input data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from anchorline.operators import customers, linking
from anchorline.operators.history import build_history_blocks
from anchorline.operators.quality import build_quality_report
from anchorline.plans.inputs import read_anchors_and_sessions, read_customer_sessions
from anchorline.plans.sql_text import COUNT_IDS, DISTINCT_ANCHORS, features_sql
from anchorline.sources.workspace import new_temp_path, write_table


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime totals for every customer, including those without an anchor."""
    return customers.compute_lifetime_totals(read_customer_sessions(spark, data_dir))


CUSTOMER_TOTALS_SQL = f"""
    WITH id_counts AS (
        SELECT cid, {COUNT_IDS} AS ids
        FROM (SELECT cid, unnest(sessionids) AS id FROM customer_sessions) GROUP BY cid)
    SELECT cid, coalesce(ids, 0) AS distinct_ids,
           coalesce(sum(pagecount), 0)::BIGINT AS page_count,
           coalesce(sum(viewcount), 0)::BIGINT AS view_count,
           count(*) AS row_count, count(DISTINCT sessiondate) AS active_days,
           min(sessiondate) AS first_day, max(sessiondate) AS last_day
    FROM customer_sessions LEFT JOIN id_counts USING (cid) WHERE cid IS NOT NULL GROUP BY ALL"""


def session_id_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last day per customer and session id, to explain the distinct counts."""
    return customers.compute_id_lifetimes(read_customer_sessions(spark, data_dir))


SESSION_ID_SPANS_SQL = """
    WITH numbered AS (SELECT *, row_number() OVER () AS row_no FROM customer_sessions)
    SELECT cid, session_id, min(sessiondate) AS first_day, max(sessiondate) AS last_day,
           count(DISTINCT row_no) AS row_count, count(*) AS occurrences
    FROM (SELECT cid, sessiondate, row_no, unnest(sessionids) AS session_id FROM numbered)
    WHERE cid IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL"""


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's full history, sorted by day, in nested blocks of 1000 sessions."""
    blocks = build_history_blocks(read_customer_sessions(spark, data_dir))
    return write_table(blocks, new_temp_path(spark, "session-history"))


SESSION_HISTORY_SQL = """
    WITH sortable AS (
        SELECT *, [(id IS NOT NULL, coalesce(id, 0)) FOR id IN sessionids] AS ids_nulls_first
        FROM customer_sessions WHERE cid IS NOT NULL),
    numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY cid ORDER BY sessiondate NULLS FIRST, pagecount NULLS FIRST,
                                      viewcount NULLS FIRST, ids_nulls_first NULLS FIRST) AS row_no
        FROM sortable)
    SELECT cid, ((row_no - 1) // 1000)::INTEGER AS block_no,
           list(struct_pack(sessiondate, sessionids, pagecount, viewcount) ORDER BY row_no)
               AS combined
    FROM numbered GROUP BY ALL"""


def anchor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each customer's anchors match sessions, to explain all-zero feature rows."""
    return customers.compute_anchor_coverage(
        *read_anchors_and_sessions(spark, data_dir)
    )


_MATCH_CONDITION = "s.cid = a.cid AND s.sessiondate::BIGINT - a.eventdate <= 365"
ANCHOR_COVERAGE_SQL = f"""
    WITH marked AS (
        SELECT cid, true AS is_anchor, EXISTS (FROM customer_sessions s WHERE {_MATCH_CONDITION}) AS meets
        FROM anchor_events a
        UNION ALL
        SELECT cid, false, EXISTS (FROM anchor_events a WHERE {_MATCH_CONDITION}) FROM customer_sessions s)
    SELECT cid, count(*) FILTER (is_anchor) AS anchor_rows,
           count(*) FILTER (NOT is_anchor) AS session_rows,
           count(*) FILTER (NOT is_anchor AND meets) AS used_rows,
           count(*) FILTER (is_anchor AND NOT meets) AS empty_anchors,
           CASE WHEN anchor_rows = 0 THEN 'no_anchor' WHEN session_rows = 0 THEN 'no_sessions'
                WHEN used_rows = 0 THEN 'out_of_range' ELSE 'covered' END AS status
    FROM marked WHERE cid IS NOT NULL GROUP BY cid"""


def heaviest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by session row count, to detect guest accounts and bots."""
    return customers.top_customers_by_rows(*read_anchors_and_sessions(spark, data_dir))


HEAVIEST_CUSTOMERS_SQL = """
    SELECT cid, (row_number() OVER (ORDER BY count(*) DESC, cid))::INTEGER AS place,
           count(*) AS session_rows,
           count(*) / (SELECT count(*) FROM customer_sessions) AS row_share,
           coalesce(sum(len(sessionids)), 0)::BIGINT AS id_elements,
           (SELECT count(*) FROM anchor_events a WHERE a.cid = s.cid) AS anchor_rows
    FROM customer_sessions s WHERE cid IS NOT NULL GROUP BY cid QUALIFY place <= 100"""


def input_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both inputs for nulls, duplicates and out-of-range values before a feature run."""
    return build_quality_report(*read_anchors_and_sessions(spark, data_dir))


INPUT_QUALITY_SQL = """
    WITH counts AS (
        SELECT 'anchor_events' AS table_name, count(*) AS total_rows,
               count(*) - count(cid) AS null_cid, count(*) - count(eventdate) AS null_day,
               count(*) FILTER (eventdate NOT BETWEEN 1 AND 20000) AS day_out_of_range,
               count(*) - count(DISTINCT a) AS repeated_row,
               count(cid) - count(DISTINCT cid) AS repeated_cid
        FROM anchor_events a
        UNION ALL BY NAME
        SELECT 'customer_sessions' AS table_name, count(*) AS total_rows,
               count(*) - count(cid) AS null_cid, count(*) - count(sessiondate) AS null_day,
               count(*) FILTER (sessiondate NOT BETWEEN 1 AND 20000) AS day_out_of_range,
               count(*) - count(DISTINCT s) AS repeated_row,
               count(*) FILTER (sessionids IS NULL OR len(sessionids) = 0) AS no_ids,
               count(*) FILTER (list_count(sessionids) < len(sessionids)) AS null_id,
               count(*) FILTER (len(sessionids) > 200) AS too_many_ids,
               count(*) FILTER (pagecount IS NULL OR viewcount IS NULL) AS null_counter,
               count(*) FILTER (pagecount NOT BETWEEN 1 AND 1000
                                OR viewcount NOT BETWEEN 1 AND 1000) AS counter_out_of_range
        FROM customer_sessions s)
    SELECT table_name, check_name, failed_rows, total_rows
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows))
          INTO NAME check_name VALUE failed_rows)"""


def linked_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers by shared session ids, to identify accounts of the same person or device."""
    return linking.assign_customer_groups(read_customer_sessions(spark, data_dir))


LINKED_CUSTOMERS_SQL = """
    WITH RECURSIVE
    holders AS (SELECT DISTINCT cid, unnest(sessionids) AS id FROM customer_sessions),
    links AS (
        SELECT DISTINCT x.cid AS a, y.cid AS b FROM holders x JOIN holders y USING (id)
        WHERE id <> 0 AND x.cid <> y.cid),
    reachable(cid, other) AS (
        SELECT DISTINCT cid, cid FROM customer_sessions WHERE cid IS NOT NULL
        UNION SELECT cid, b FROM reachable JOIN links ON a = other)
    SELECT cid, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY cid"""


def linked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anchor's features over the sessions of all accounts linked to its customer."""
    return linking.compute_group_features(*read_anchors_and_sessions(spark, data_dir))


_GROUP_ANCHORS = f"""(SELECT a.cid AS member, coalesce(group_id, a.cid) AS cid, eventdate
                      FROM {DISTINCT_ANCHORS} a LEFT JOIN linked USING (cid))"""
_GROUP_SESSIONS = """(SELECT group_id AS cid, s.* EXCLUDE (cid)
                      FROM customer_sessions s JOIN linked USING (cid))"""
LINKED_FEATURES_SQL = f"""
    WITH linked AS ({LINKED_CUSTOMERS_SQL})
    SELECT member AS cid, eventdate, f.cid AS group_id, COLUMNS('PRE_.*')
    FROM ({features_sql(_GROUP_ANCHORS, _GROUP_SESSIONS)}) f"""

"""Building blocks for the reference SQL that defines each plan's expected output.

The queries use DuckDB's dialect and naively join every anchor to all of its customer's sessions.
This is far too slow for production data, but simple and independent of the Spark implementation.
The tests compare the two.
"""

from collections.abc import Iterable

RANGES = (7, 28, 61, 92, 182, 365)
SUFFIXES = ("sessions", "PAGE_COUNT", "VIEW_COUNT", "ROW_COUNT")

RANGE_ROWS = f"(SELECT unnest({list(RANGES)}) AS day_range)"
DISTINCT_ANCHORS = """(SELECT DISTINCT cid, eventdate FROM anchor_events
                       WHERE cid IS NOT NULL AND eventdate IS NOT NULL)"""
SESSIONS_WITH_DELIVERIES = """(SELECT * FROM customer_sessions
                      UNION ALL BY NAME SELECT DISTINCT * FROM late_sessions)"""

# Counts the distinct values of `id`, treating null as a value.
COUNT_IDS = "count(DISTINCT coalesce(id::VARCHAR, 'null'))"

_WINDOW_PREDICATES = {
    "PRE": "gap <= {}",
    "BACK": "-gap BETWEEN 0 AND {}",
    "POST": "gap BETWEEN 1 AND {}",
}
_TOTALS = {
    "PAGE_COUNT": "sum(pagecount)",
    "VIEW_COUNT": "sum(viewcount)",
    "ROW_COUNT": "count(*)",
}


def pairs_sql(
    anchors: str = DISTINCT_ANCHORS,
    sessions: str = "customer_sessions",
    on: str = "s.cid = a.cid",
) -> str:
    """Build a subquery that joins anchors to sessions and computes each pair's `gap` in days."""
    return f"""(SELECT a.cid, a.eventdate, s.sessiondate, s.sessionids, s.pagecount, s.viewcount,
                       s.sessiondate::BIGINT - a.eventdate AS gap
                FROM {anchors} a JOIN {sessions} s ON {on})"""


def features_sql(
    anchors: str = "anchor_events",
    sessions: str = "customer_sessions",
    prefix: str = "PRE",
    ranges: Iterable[int] = RANGES,
    suffixes: Iterable[str] = SUFFIXES,
    on: str = "s.cid = a.cid",
) -> str:
    """Build a query that returns every row of `anchors` with its feature columns appended."""
    totals, id_counts, columns = [], [], []
    for r in ranges:
        window = f"FILTER (WHERE {_WINDOW_PREDICATES[prefix].format(r)})"
        id_counts.append(f"{COUNT_IDS} {window} AS {prefix}_{r}_sessions")
        totals += [
            f"{total} {window} AS {prefix}_{r}_{name}"
            for name, total in _TOTALS.items()
        ]
        names = [f"{prefix}_{r}_{suffix}" for suffix in suffixes]
        columns += [f"coalesce({name}, 0)::DOUBLE AS {name}" for name in names]
    return f"""
        WITH anchors AS (SELECT * FROM {anchors}),
        pairs AS {pairs_sql("(SELECT DISTINCT cid, eventdate FROM anchors)", sessions, on)},
        totals AS (SELECT cid, eventdate, {", ".join(totals)} FROM pairs GROUP BY ALL),
        id_counts AS (
            SELECT cid, eventdate, {", ".join(id_counts)}
            FROM (SELECT cid, eventdate, gap, unnest(sessionids) AS id FROM pairs) GROUP BY ALL)
        SELECT anchors.*, {", ".join(columns)}
        FROM anchors LEFT JOIN totals USING (cid, eventdate)
                     LEFT JOIN id_counts USING (cid, eventdate)"""


def cells_sql(feature_query: str) -> str:
    """Build a subquery that unpivots the PRE feature columns into `feature_name` and `value`."""
    return f"(UNPIVOT ({feature_query}) ON COLUMNS('PRE_.*') INTO NAME feature_name VALUE value)"

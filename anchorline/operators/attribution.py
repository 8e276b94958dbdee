"""Attribute each session row to at most one anchor to avoid double counting across events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from anchorline.operators.id_lists import DISTINCT_ID_COUNT_SQL
from anchorline.operators.lanes import lookup_join
from anchorline.operators.skew import split_by_skew
from anchorline.operators.tasks import deal
from anchorline.operators.timeline import distinct_anchors, union_by_name
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources.workspace import materialize

_DAY_KEY = ["cid", "sessiondate"]
_SUM_EXPRESSIONS = {
    "page_count": "pagecount",
    "view_count": "viewcount",
    "row_count": "1",
}


def attribute_sessions(
    anchors: DataFrame, sessions: DataFrame, max_gap: int = 365
) -> DataFrame:
    """Count the distinct ids, pages, views and rows attributed to each distinct anchor.

    A row is attributed to its customer's latest anchor on the same day or up to `max_gap` days
    earlier. Unattributed rows, including those with a null `cid`, are aggregated per `cid` under a
    null `eventdate`.
    """
    anchor_rows = distinct_anchors(anchors).selectExpr("*", "eventdate AS sessiondate")
    anonymous = sessions.filter("cid IS NULL").withColumn(
        "eventdate", lit(None).cast("int")
    )
    parts = [anchor_rows.select(ANCHOR_KEY), _aggregate_by_id(anonymous)]
    skew_split = split_by_skew(sessions)
    for df, is_skewed in skew_split:
        if is_skewed:
            attributed_days = _attribute_to_anchors(
                df.select(_DAY_KEY).distinct(), anchor_rows, max_gap
            )
            salt_key = struct("sessionids", "pagecount", "viewcount")
            attributed = lookup_join(
                df,
                materialize(attributed_days, "credited-days"),
                _DAY_KEY,
                salt_key,
                "left",
            )
            parts.append(_aggregate_by_id(attributed))
        else:
            sums = [
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _SUM_EXPRESSIONS.items()
            ]
            attributed = _attribute_to_anchors(
                df, deal(anchor_rows, skew_split.tasks, "cid"), max_gap
            ).groupBy(ANCHOR_KEY)
            parts.append(
                attributed.agg(
                    F.expr(f"{DISTINCT_ID_COUNT_SQL} AS distinct_ids"), *sums
                )
            )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ["distinct_ids", *_SUM_EXPRESSIONS]
    ]
    return union_by_name(parts).groupBy(ANCHOR_KEY).agg(*totals)


def _attribute_to_anchors(
    df: DataFrame, anchor_rows: DataFrame, max_gap: int
) -> DataFrame:
    """Add each row's attributed `eventdate` with an as-of join built from a union and a window."""
    latest_anchor_day = F.expr(
        "max(eventdate) OVER (PARTITION BY cid ORDER BY sessiondate)"
    )
    attributed_day = F.expr(
        f"if(bigint(sessiondate) - latest <= {max_gap}, latest, NULL)"
    )
    merged = (
        union_by_name([df, anchor_rows])
        .withColumn("latest", latest_anchor_day)
        .filter("eventdate IS NULL")
    )
    return merged.withColumn("eventdate", attributed_day).drop("latest")


def _aggregate_by_id(attributed: DataFrame) -> DataFrame:
    """Pre-aggregate by anchor and session id. A row's metrics count only under its first id."""
    sums = [
        f"sum(if(place > 0, 0, {expr})) AS {name}"
        for name, expr in _SUM_EXPRESSIONS.items()
    ]
    return (
        attributed.selectExpr(
            "*", "posexplode_outer(sessionids) AS (place, session_id)"
        )
        .groupBy(*ANCHOR_KEY, "session_id")
        .agg(
            F.expr("max(bigint(place IS NOT NULL)) AS distinct_ids"), *map(F.expr, sums)
        )
        .drop("session_id")
    )

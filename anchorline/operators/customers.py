"""Per-customer diagnostic reports on the data behind the features."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, expr, row_number

from anchorline.operators.distinct_ids import count_distinct_ids
from anchorline.operators.gaps import aggregate_daily_counts
from anchorline.operators.measures import DAY_RANGES
from anchorline.operators.skew import split_by_skew
from anchorline.operators.tasks import deal
from anchorline.operators.timeline import union_by_name


def compute_lifetime_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate all rows per customer, including null dates. Null ids count as one distinct id."""
    daily_totals = (
        sessions.filter("cid IS NOT NULL")
        .groupBy("cid", "sessiondate")
        .agg(
            F.sum("pagecount").alias("pages"),
            F.sum("viewcount").alias("views"),
            count("*").alias("rows"),
        )
    )
    return (
        union_by_name([daily_totals, count_distinct_ids(sessions, ["cid"])])
        .groupBy("cid")
        .agg(
            F.sum("ids").alias("distinct_ids"),
            F.sum("pages").alias("page_count"),
            F.sum("views").alias("view_count"),
            F.sum("rows").alias("row_count"),
            count("sessiondate").alias("active_days"),
            F.min("sessiondate").alias("first_day"),
            F.max("sessiondate").alias("last_day"),
        )
        .fillna(0, ["distinct_ids", "page_count", "view_count"])
    )


def compute_id_lifetimes(sessions: DataFrame) -> DataFrame:
    """Return the first and last day, row count and occurrences per customer and non-null session id."""

    def aggregate_lifetimes(df: DataFrame) -> DataFrame:
        # In a sorted array, an id's first occurrence is the one that differs from the previous element.
        return (
            df.selectExpr("cid", "sessiondate", "sort_array(sessionids) AS ids")
            .selectExpr("*", "posexplode_outer(ids) AS (position, session_id)")
            .filter("session_id IS NOT NULL")
            .groupBy("cid", "session_id")
            .agg(
                F.min("sessiondate").alias("first_day"),
                F.max("sessiondate").alias("last_day"),
                expr(
                    "count_if(NOT session_id <=> get(ids, position - 1)) AS row_count"
                ),
                count("*").alias("occurrences"),
            )
        )

    split = split_by_skew(sessions)
    return union_by_name(
        _skewed_id_lifetimes(df, split.tasks) if is_skewed else aggregate_lifetimes(df)
        for df, is_skewed in split
    )


def compute_anchor_coverage(
    anchors: DataFrame, sessions: DataFrame, max_gap: int = max(DAY_RANGES)
) -> DataFrame:
    """Report whether each customer has sessions no later than `max_gap` days after an anchor.

    `used_rows` counts the session rows that match at least one anchor, and `empty_anchors` counts
    the anchor rows that match no session.
    """
    customer_window = Window.partitionBy("cid")
    last_anchor = F.max(expr("if(anchor_rows > 0, day, NULL)")).over(customer_window)
    first_session = F.min(expr("if(session_rows > 0, day, NULL)")).over(customer_window)
    status_sql = """CASE WHEN anchor_rows = 0 THEN 'no_anchor'
                     WHEN session_rows = 0 THEN 'no_sessions'
                     WHEN used_rows = 0 THEN 'out_of_range'
                     ELSE 'covered' END"""
    return (
        aggregate_daily_counts(anchors.filter("cid IS NOT NULL"), sessions)
        .withColumns({"last_anchor": last_anchor, "first_session": first_session})
        .groupBy("cid")
        .agg(
            F.sum("anchor_rows").alias("anchor_rows"),
            F.sum("session_rows").alias("session_rows"),
            expr(
                f"sum(if(day - last_anchor <= {max_gap}, session_rows, 0)) AS used_rows"
            ),
            expr(
                f"sum(if(first_session - day <= {max_gap}, 0, anchor_rows)) AS empty_anchors"
            ),
        )
        .withColumn("status", expr(status_sql))
    )


def top_customers_by_rows(
    anchors: DataFrame, sessions: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` customers by session row count, with their share of all session rows."""
    combined = union_by_name(
        [
            sessions.selectExpr(
                "cid", "coalesce(array_size(sessionids), 0) AS elements"
            ),
            anchors.selectExpr("cid", "true AS is_anchor"),
        ]
    )
    sort_order = [desc("session_rows"), asc("cid")]
    total_rows = sessions.agg(count("*")).scalar()
    return (
        combined.groupBy("cid")
        .agg(
            count("elements").alias("session_rows"),
            F.sum("elements").alias("id_elements"),
            count("is_anchor").alias("anchor_rows"),
        )
        .filter("cid IS NOT NULL AND session_rows > 0")
        .orderBy(*sort_order)
        .limit(top_n)
        .select(
            "cid",
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "session_rows",
            (col("session_rows") / total_rows).alias("row_share"),
            "id_elements",
            "anchor_rows",
        )
    )


def _skewed_id_lifetimes(sessions: DataFrame, num_tasks: int) -> DataFrame:
    """Compute id lifetimes for skewed customers, whose ids do not fit in a single task.

    A plain aggregation would hold all of their ids from one file before the shuffle, and a fixed
    fraction of them after it. Instead, each Arrow batch is pre-aggregated on its own, which still
    collapses hot ids, and the partial aggregates are repartitioned across `num_tasks` tasks.
    """
    keys = ["cid", "session_id"]
    id_arrays = sessions.select("cid", "sessiondate", "sessionids")
    partial_schema = id_arrays.selectExpr(
        "cid",
        "sessionids[0] AS session_id",
        "sessiondate AS day_min",
        "sessiondate AS day_max",
        "0L AS row_count_distinct",
        "0L AS row_count",
    ).schema

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        aggregations = [
            ("day", "min"),
            ("day", "max"),
            ("row", "count_distinct"),
            ("row", "count"),
        ]
        for batch in batches:
            row_indices = pc.list_parent_indices(batch["sessionids"])
            exploded = {
                "cid": batch["cid"].take(row_indices),
                "session_id": pc.list_flatten(batch["sessionids"]),
                "day": batch["sessiondate"].take(row_indices),
                "row": row_indices,
            }
            aggregated = (
                pa.table(exploded)
                .group_by(keys, use_threads=False)
                .aggregate(aggregations)
            )
            yield from aggregated.select(partial_schema.names).to_batches()

    partial_aggregates = id_arrays.mapInArrow(aggregate_batches, partial_schema).filter(
        "session_id IS NOT NULL"
    )
    return (
        deal(partial_aggregates, num_tasks, *keys)
        .groupBy(*keys)
        .agg(
            F.min("day_min").alias("first_day"),
            F.max("day_max").alias("last_day"),
            expr("coalesce(sum(row_count_distinct), 0) AS row_count"),
            expr("coalesce(sum(row_count), 0) AS occurrences"),
        )
    )

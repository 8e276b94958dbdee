"""Day gaps between anchors and the sessions of their customers.

A gap is `sessiondate - eventdate`. Only `join_anchors_to_sessions` produces individual pairs,
because they are its output. The summaries use weighted daily counts instead, which avoids a row
explosion for customers with many anchors and many sessions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, sequence

from anchorline.functions.days import days_between, period_index
from anchorline.operators.features import (
    aggregate_daily_measures,
    filter_dated_sessions,
)
from anchorline.operators.measures import PAGES, ROWS, VIEWS
from anchorline.operators.skew import salted_join
from anchorline.operators.timeline import (
    distinct_anchors,
    evaluate_at_anchors,
    running_sum,
    union_by_name,
)


def join_anchors_to_sessions(anchors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Left join each anchor row to every session row of its customer and add their `gap`.

    An anchor without sessions yields one row in which `cid2`, the session's customer, is null.
    """
    return salted_join(anchors, sessions.withColumn("cid2", col("cid")), "left").select(
        *anchors.columns,
        "cid2",
        *sessions.drop("cid").columns,
        days_between("sessiondate", "eventdate").alias("gap"),
    )


def summarize_pairs(
    anchors: DataFrame, sessions: DataFrame, max_gap: int = 5
) -> DataFrame:
    """Aggregate all anchor-session pairs with a gap of at most `max_gap` into a single row.

    `distinct_lists` counts whole id arrays, not ids. A session contributes to `page_count` and
    `view_count` once per matching anchor row; both are null if there are no values to sum.
    """
    anchor_count_sql = f"""sum(anchor_rows) OVER (PARTITION BY cid ORDER BY day DESC
                   RANGE BETWEEN UNBOUNDED PRECEDING AND {max_gap} FOLLOWING) AS partners"""
    weighted_totals = (
        aggregate_daily_counts(anchors, sessions)
        .filter("cid IS NOT NULL AND day IS NOT NULL")
        .selectExpr("pages", "views", anchor_count_sql)
        .filter("partners > 0")
        .selectExpr(
            "sum(pages * partners) AS page_count", "sum(views * partners) AS view_count"
        )
    )
    last_anchors = anchors.groupBy("cid").agg(F.max("eventdate").alias("eventdate"))
    distinct_list_count = (
        salted_join(
            filter_dated_sessions(sessions).select("cid", "day", "sessionids"),
            last_anchors,
        )
        .filter(days_between("day", "eventdate") <= max_gap)
        .agg(count_distinct("sessionids").alias("distinct_lists"))
    )
    combined = union_by_name([distinct_list_count, weighted_totals])
    return combined.agg(*[F.max(column).alias(column) for column in combined.columns])


def bucket_pairs(
    anchors: DataFrame, sessions: DataFrame, limits: Sequence[int] = (5, 15)
) -> DataFrame:
    """Count each customer's pairs by whether their gap is within each of the limits.

    The `within_<limit>` columns are null for pairs in which either day is null. A customer without
    sessions has only that row, with 0 `matches`.
    """
    limits = sorted(set(limits))
    daily_counts = aggregate_daily_counts(anchors, sessions).withColumn(
        "dated_rows", expr("if(day IS NULL, 0, session_rows)")
    )
    running_sums = [
        f"{running_sum('dated_rows', limit)} AS reach{i}"
        for i, limit in enumerate(limits)
    ]
    pair_counts = (
        daily_counts.selectExpr(
            "*", "if(day IS NULL, 0, anchor_rows) AS dated_anchors", *running_sums
        )
        .groupBy("cid")
        .agg(
            F.sum("anchor_rows").alias("anchor_rows"),
            expr("sum(anchor_rows) * sum(session_rows) AS all_pairs"),
            expr("sum(dated_anchors) * sum(dated_rows) AS dated_pairs"),
            *[
                expr(f"sum(dated_anchors * reach{i}) AS pairs{i}")
                for i in range(len(limits))
            ],
        )
        .filter("anchor_rows > 0")
    )

    def build_bucket_sql(flags: Sequence[str], matches: str, condition: str) -> str:
        flag_fields = ", ".join(
            f"{flag} AS `within_{limit}`" for flag, limit in zip(flags, limits)
        )
        return f"struct({flag_fields}, {matches} AS matches, {condition} AS occurs)"

    cumulative_counts = ["0", *[f"pairs{i}" for i in range(len(limits))], "dated_pairs"]
    buckets = [
        build_bucket_sql(
            ["false"] * i + ["true"] * len(limits),
            f"{upper} - {lower}",
            f"{upper} > {lower}",
        )
        for i, (lower, upper) in enumerate(
            zip(cumulative_counts, cumulative_counts[1:])
        )
    ]
    undated_pairs = "all_pairs - dated_pairs"
    buckets.append(
        build_bucket_sql(
            ["boolean(NULL)"] * len(limits),
            undated_pairs,
            f"{undated_pairs} > 0 OR all_pairs = 0",
        )
    )
    exploded = pair_counts.selectExpr("cid", f"inline(array({', '.join(buckets)}))")
    return exploded.filter("occurs").drop("occurs")


def profile_gaps(
    anchors: DataFrame, sessions: DataFrame, max_gap: int = 365
) -> DataFrame:
    """Aggregate activity for each gap from `-max_gap` to `max_gap`, over the distinct anchors.

    Sessions are pre-aggregated by day and joined on customer and date bin, so that each
    anchor matches a bounded number of rows however long the customer's history is.
    """
    bin_days = 2 * max_gap + 1
    eventdate = col("eventdate").cast("long")
    anchor_bins = sequence(
        period_index(eventdate - max_gap, bin_days),
        period_index(eventdate + max_gap, bin_days),
    )
    daily_totals = aggregate_daily_measures(
        filter_dated_sessions(sessions), [PAGES, VIEWS, ROWS]
    )
    per_customer = (
        distinct_anchors(anchors)
        .withColumn("stretch", explode(anchor_bins))
        .join(
            daily_totals.withColumn("stretch", period_index(col("day"), bin_days)),
            ["cid", "stretch"],
        )
        .withColumn("gap", days_between("day", "eventdate"))
        .filter(F.abs("gap") <= max_gap)
        .groupBy("gap", "cid")
        .agg(
            count("*").alias("anchors"),
            *[F.sum(column).alias(column) for column in ("rows", "pages", "views")],
        )
    )
    all_gaps = anchors.sparkSession.range(-max_gap, max_gap + 1, numPartitions=1).toDF(
        "gap"
    )
    return (
        union_by_name([per_customer, all_gaps])
        .groupBy(col("gap").cast("int").alias("gap"))
        .agg(
            F.sum("rows").alias("pairs"),
            F.sum("anchors").alias("active_anchors"),
            count("cid").alias("customers"),
            F.sum("pages").alias("page_count"),
            F.sum("views").alias("view_count"),
        )
        .fillna(0)
    )


def find_nearest_activity(anchors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find the last active day on or before each distinct anchor, and the first one after it."""
    daily_totals = aggregate_daily_measures(
        filter_dated_sessions(sessions), [VIEWS, ROWS]
    )
    active_day = "if(rows > 0, int(day), NULL)"
    # Both window frames start at UNBOUNDED PRECEDING, which Spark evaluates in linear time.
    lookback_window = "OVER (PARTITION BY cid ORDER BY day)"
    lookahead_window = """OVER (PARTITION BY cid ORDER BY day DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    activity_exprs = [
        f"max({active_day}) {lookback_window} AS last_day",
        f"max_by(rows, {active_day}) {lookback_window} AS last_day_rows",
        f"max_by(views, {active_day}) {lookback_window} AS last_day_views",
        f"min({active_day}) {lookahead_window} AS next_day",
    ]
    return evaluate_at_anchors(daily_totals, anchors, activity_exprs).select(
        "cid",
        "eventdate",
        "last_day",
        days_between("eventdate", "last_day").alias("days_since"),
        expr("coalesce(last_day_rows, 0) AS last_day_rows"),
        expr("coalesce(last_day_views, 0) AS last_day_views"),
        "next_day",
        days_between("next_day", "eventdate").alias("days_until"),
    )


def aggregate_daily_counts(anchors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute `anchor_rows`, `session_rows`, `pages` and `views` per customer and day.

    Null days are included. Sessions with a null customer are dropped, since they match no anchor.
    """
    combined = union_by_name(
        [
            anchors.selectExpr("cid", "bigint(eventdate) AS day", "true AS is_anchor"),
            sessions.filter("cid IS NOT NULL").selectExpr(
                "cid",
                "bigint(sessiondate) AS day",
                "false AS is_anchor",
                "pagecount",
                "viewcount",
            ),
        ]
    )
    return combined.groupBy("cid", "day").agg(
        expr("count_if(is_anchor) AS anchor_rows"),
        expr("count_if(NOT is_anchor) AS session_rows"),
        F.sum("pagecount").alias("pages"),
        F.sum("viewcount").alias("views"),
    )

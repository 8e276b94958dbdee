"""Streaming aggregations and joins over session activity."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from anchorline.functions.days import days_between, period_index
from anchorline.jobs.spells import ActivitySpellTable
from anchorline.operators.skew import find_heavy_customers, salt
from anchorline.operators.timeline import union_by_name
from anchorline.sources import files
from anchorline.sources.store import TableStore
from anchorline.sources.tables import small_table
from anchorline.streaming.deduplication import deduplicate_stream
from anchorline.streaming.sinks import append_to_parquet, commit_each_batch

WEEKS_TABLE = "weeks"

# Give each hot key enough salts to avoid skew at this multiple of its usual traffic share,
# capped at the number needed to cover nearly every state partition.
_BURST_FACTOR = 32
_MAX_SALTS_PER_PARTITION = 4


def track_weekly_totals(
    sessions: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact weekly totals in a `TableStore`, updating past weeks as late data arrives.

    Distinct customers are counted by deduplicating on week and customer. That state is partitioned
    by both keys, so each week's aggregation state is four counters rather than a set of customers.
    """
    week_start = period_index(col("sessiondate"), 7) * 7
    activity = sessions.filter("sessiondate IS NOT NULL").select(
        week_start.alias("week_start"), "cid", "pagecount", "viewcount"
    )
    visits = activity.select("week_start", "cid").filter("cid IS NOT NULL")
    weekly_totals = (
        union_by_name(
            [deduplicate_stream(visits, visits.columns), activity.drop("cid")]
        )
        .groupBy("week_start")
        .agg(
            count("cid").alias("customers"),
            expr("count_if(cid IS NULL) AS row_count"),
            expr("coalesce(sum(pagecount), 0) AS page_count"),
            expr("coalesce(sum(viewcount), 0) AS view_count"),
        )
    )
    store = TableStore(sessions.sparkSession, output_path)

    def commit_batch(batch_df: DataFrame, **notes) -> None:
        with store.commit(**notes) as changes:
            changes.replace(WEEKS_TABLE, batch_df)

    return commit_each_batch(
        weekly_totals, store, commit_batch, interval, output_mode="complete"
    )


def track_spells(
    sessions: DataFrame,
    output_path: str,
    max_pause: int = 28,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update an `ActivitySpellTable` from a stream of sessions."""
    table = ActivitySpellTable(sessions.sparkSession, output_path, max_pause)
    return commit_each_batch(sessions, table.store, table.add_sessions, interval)


def match_sessions_to_anchors(
    anchors: DataFrame,
    sessions: DataFrame,
    past_sessions: DataFrame,
    output_path: str,
    max_gap: int = 15,
    near_gap: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a row for each session on an anchor's day or up to `max_gap` days after it.

    This is a stream-stream join, and either side of a match may arrive first. The join key is the
    customer, a time bucket and a salt, so each row is compared only with rows close to it in time.

    Customers that are hot keys in the static `past_sessions` table get salts in proportion to their
    share of its rows and the number of state partitions. Their anchors are replicated for each
    salt. All other customers have one salt. The salt counts and `max_gap` determine the state keys,
    so both must stay fixed after the first run.
    """
    salt_counts = broadcast(_salt_counts(past_sessions, f"{output_path}/_salts.json"))
    anchors, sessions = (
        df.join(salt_counts, "cid", "left").fillna({"salts": 1})
        for df in (anchors, sessions)
    )
    bucket_days = 4 * (max_gap + 1)
    eventdate = col("eventdate").cast("long")
    time_buckets = sequence(
        period_index(eventdate, bucket_days),
        period_index(eventdate + max_gap, bucket_days),
    )
    keyed_anchors = (
        anchors.filter("cid IS NOT NULL AND eventdate IS NOT NULL")
        .withColumn("salt", expr("explode(sequence(0, salts - 1))"))
        .select("cid", "eventdate", explode(time_buckets).alias("stretch"), "salt")
    )
    keyed_sessions = sessions.filter(
        "cid IS NOT NULL AND sessiondate IS NOT NULL"
    ).select(
        "cid",
        "sessiondate",
        "pagecount",
        "viewcount",
        period_index(col("sessiondate"), bucket_days).alias("stretch"),
        salt(sessions, col("salts")).alias("salt"),
    )
    gap = days_between("sessiondate", "eventdate")
    matched_df = (
        keyed_anchors.join(keyed_sessions, ["cid", "stretch", "salt"])
        .filter(gap.between(0, max_gap))
        .select(
            "cid",
            "eventdate",
            "sessiondate",
            gap.cast("int").alias("gap"),
            (gap <= near_gap).alias(f"within_{near_gap}"),
            "pagecount",
            "viewcount",
        )
    )
    return append_to_parquet(matched_df, output_path, interval)


def _salt_counts(past_sessions: DataFrame, path: str) -> DataFrame:
    """Return `cid` and `salts` for each hot key, computed once and persisted at `path`."""
    spark = past_sessions.sparkSession
    if not files.exists(spark, path):
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        total_rows = past_sessions.count()
        salt_factors = {
            cid: min(_BURST_FACTOR * row_count / total_rows, _MAX_SALTS_PER_PARTITION)
            for cid, row_count in find_heavy_customers(past_sessions.select("cid"))
        }
        counts = [
            (cid, math.ceil(factor * num_partitions))
            for cid, factor in salt_factors.items()
        ]
        files.publish_text(spark, path, json.dumps(counts))
    return small_table(
        spark, json.loads(files.read_text(spark, path)), "cid bigint, salts int"
    )

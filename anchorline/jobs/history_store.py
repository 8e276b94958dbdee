"""Pre-aggregated history that serves features for any anchors and ranges without raw sessions.

It has one row per customer and active day, with daily totals and the count of new session IDs.
The ID arrays, which account for most of the raw data size and compute cost, are not stored.

Customers are hashed to a `bucket`. Contiguous bucket ranges form the `shard=<n>` partitions, each
sorted by bucket, so a lookup for a few anchors reads only a few partitions and row groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, floor
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from anchorline import schemas
from anchorline.operators.features import attach_features, build_timeline, read_features
from anchorline.operators.measures import DAY_RANGES, feature_grid
from anchorline.operators.timeline import aggregate_timeline_by_day
from anchorline.sources.keyed import (
    NUM_BUCKETS,
    in_list_sql,
    hash_bucket,
    partition_by_bucket,
    prune_by_keys,
)
from anchorline.sources.tables import as_table

NUM_SHARDS = 16
HISTORY_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in ("cid", "day", "pages", "views", "rows", "new_ids")
    ]
    + [StructField(name, IntegerType()) for name in ("bucket", "shard")]
)


def customer_shard() -> Column:
    return floor(hash_bucket(["cid"]) / (NUM_BUCKETS // NUM_SHARDS)).cast("int")


def build_history(
    sessions: DataFrame,
    anchors: DataFrame | None = None,
    ranges: Sequence[int] = DAY_RANGES,
) -> DataFrame:
    """Build the sorted history. With `anchors`, it is valid only for those anchors and `ranges`."""
    sessions = as_table(sessions.sparkSession, sessions, schemas.SESSIONS)
    daily_totals = aggregate_timeline_by_day(
        build_timeline(sessions, feature_grid(ranges), anchors)
    )
    bucketed = partition_by_bucket(daily_totals, ["cid"]).withColumn(
        "shard", customer_shard()
    )
    return bucketed.sortWithinPartitions("shard", "bucket", "cid", "day")


def write_history(sessions: DataFrame, path: str) -> DataFrame:
    """Write the history to a new Parquet directory and return the stored table."""
    build_history(sessions).write.mode("errorifexists").parquet(
        path, partitionBy="shard"
    )
    return as_table(sessions.sparkSession, path, HISTORY_SCHEMA)


def serve_features(
    anchors: DataFrame, history: DataFrame, ranges: Sequence[int] = DAY_RANGES
) -> DataFrame:
    """Add PRE features from a stored history to the anchors, preserving duplicates and nulls."""
    pruned_history = filter_history_for_anchors(anchors, history, max(ranges))
    return attach_features(
        anchors, read_features(pruned_history, anchors, feature_grid(ranges))
    )


def filter_history_for_anchors(
    anchors: DataFrame, history: DataFrame, days_after: int
) -> DataFrame:
    """Prune the history to the rows relevant to these anchors, without shuffling it."""
    keys = as_table(anchors.sparkSession, anchors, schemas.EVENTS).dropna()
    shards, last_day = keys.agg(
        collect_set(customer_shard()), F.max("eventdate")
    ).first()
    predicate = (
        f"{in_list_sql('shard', shards)} AND day <= {(last_day or 0) + days_after}"
    )
    return prune_by_keys(history.filter(predicate), keys, ["cid"]).drop(
        "shard", "bucket"
    )

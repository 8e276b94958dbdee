"""Resumable feature table backfill that commits by period to limit rework after a failure."""

import math
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from anchorline import schemas
from anchorline.functions.days import period_index
from anchorline.jobs.history_store import (
    HISTORY_SCHEMA,
    NUM_SHARDS,
    build_history,
    serve_features,
    customer_shard,
)
from anchorline.operators.measures import DAY_RANGES, feature_grid, get_feature_names
from anchorline.operators.timeline import distinct_anchors
from anchorline.sources import files
from anchorline.sources.partitions import PartitionedTable
from anchorline.sources.tables import as_table


def backfill(
    anchors: DataFrame,
    sessions: DataFrame,
    path: str,
    ranges: Sequence[int] = DAY_RANGES,
    *,
    period_days: int = 365,
    periods_per_commit: int = 1,
    history_steps: int = 4,
    back_to_day: int | None = None,
) -> DataFrame:
    """Backfill incomplete periods, newest first, and return the stored table.

    The table is plain Parquet, partitioned by `period_no`; anchors with a null date go to the null
    partition. Each period is marked complete after it is written, and unmarked periods are
    overwritten. Increase `periods_per_commit` to reduce overhead for small periods. `back_to_day`
    stops the run after the period containing that day; the next run resumes from there.

    The expensive session history is built first, in `history_steps` batches. Each batch scans the
    sessions for a subset of customers and is checkpointed on completion. A restart resumes from
    these checkpoints and produces the same result as an uninterrupted run. The history is rebuilt
    only if the anchors change.
    """
    spark = anchors.sparkSession
    layout = {"ranges": list(ranges), "period_days": period_days}
    files.record_or_validate_settings(spark, f"{path}/_layout.json", layout)
    table = PartitionedTable(spark, path, "period_no")
    period_no = period_index(col("eventdate"), period_days).cast("int")
    anchors = anchors.withColumn("period_no", period_no)
    distinct_periods = anchors.select("period_no").distinct()
    if back_to_day is not None:
        distinct_periods = distinct_periods.filter(
            distinct_periods.period_no >= back_to_day // period_days
        )
    periods = [
        period for (period,) in distinct_periods.orderBy(desc("period_no")).collect()
    ]

    if pending := table.pending(periods):
        history = _history(anchors, sessions, f"{path}/_history", ranges, history_steps)
        for batch in batched(pending, periods_per_commit):
            in_batch = period_no.isin(*batch) | (
                period_no.isNull() & lit(None in batch)
            )
            features = serve_features(anchors.filter(in_batch), history, ranges)
            table.replace(features.hint("rebalance", "period_no"), batch)
            table.mark_complete(batch)
    zero_features = dict.fromkeys(get_feature_names(feature_grid(ranges)), lit(0.0))
    return table.read(anchors.withColumns(zero_features).schema)


def _history(
    anchors: DataFrame,
    sessions: DataFrame,
    path: str,
    ranges: Sequence[int],
    num_batches: int,
) -> DataFrame:
    """Materialize history for the anchors' customers in a subdirectory keyed by the anchor hash."""
    spark = anchors.sparkSession
    count, digest = (
        distinct_anchors(anchors).selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
    )
    history = PartitionedTable(spark, f"{path}/anchors-{count}-{digest}", "shard")
    sessions = as_table(spark, sessions, schemas.SESSIONS)
    for shards in batched(
        history.pending(range(NUM_SHARDS)), math.ceil(NUM_SHARDS / num_batches)
    ):
        shard_sessions = sessions.filter(customer_shard().isin(*shards))
        history.replace(build_history(shard_sessions, anchors, ranges), shards)
        history.mark_complete(shards)
    return history.read(HISTORY_SCHEMA)

"""Periodic snapshots of trailing-window features for all recently active customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from anchorline.operators.features import filter_dated_sessions, features_at
from anchorline.operators.measures import DAY_RANGES, feature_grid, standard_templates
from anchorline.sources.partitions import PartitionedTable


def write_snapshots(
    sessions: DataFrame,
    days: Sequence[int],
    path: str,
    ranges: Sequence[int] = DAY_RANGES,
) -> DataFrame:
    """Write one Parquet partition per `snapshot_day` and return the full stored table.

    Each snapshot has one row per customer with a session in its longest lookback window. All
    snapshots share one pass over the relevant sessions. Existing partitions for the requested days
    are overwritten, even if the new snapshot is empty; other partitions are left unchanged.
    """
    days = sorted(set(days))
    max_lookback = max(ranges)
    if not days:
        raise ValueError("At least one snapshot day is needed")
    recent_sessions = sessions.filter(
        col("sessiondate").between(days[0] - max_lookback, days[-1])
    )
    candidates = (
        filter_dated_sessions(recent_sessions)
        .groupBy("cid")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .withColumn("eventdate", explode(lit(days)))
        .filter(f"eventdate BETWEEN first_day AND last_day + {max_lookback}")
    )
    snapshots = (
        features_at(
            candidates,
            recent_sessions,
            feature_grid(ranges, standard_templates("BACK")),
        )
        .filter(col(f"BACK_{max_lookback}_ROW_COUNT") > 0)
        .withColumnRenamed("eventdate", "snapshot_day")
    )
    table = PartitionedTable(sessions.sparkSession, path, "snapshot_day")
    table.replace(snapshots.hint("rebalance", "snapshot_day"), days)
    return table.read(snapshots.schema)

"""Incremental change detection for the first-seen day of each customer's session ids."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, spark_partition_id, struct

from anchorline.operators.id_lists import pack_ids
from anchorline.operators.skew import SkewSplit
from anchorline.operators.tasks import needs_more_tasks
from anchorline.operators.timeline import union_by_name
from anchorline.sources.keyed import apply_hash_filter

_CHANGE_KEY = ["cid", "day", "former_day"]
_CHANGES_SCHEMA = "cid bigint, day bigint, former_day bigint, sessionids array<bigint>"

# Large enough to prune most of a heavy customer's existing ids before a small batch's shuffle.
_FILTER_SLOTS = 1 << 18


def find_first_seen_changes(split: SkewSplit) -> DataFrame:
    """Return, per `cid`, the `sessionids` whose first-seen day changed from `former_day` to `day`.

    `split` contains rows with a `day`, where `known` marks the existing first-seen records. New ids
    have a null `former_day`. Ids whose first-seen day is unchanged are omitted.
    """
    day_exprs = ["if(known, NULL, day) AS day", "if(known, day, NULL) AS former_day"]
    change_dfs = []
    for df, is_heavy in split:
        id_lists = df.selectExpr("cid", *day_exprs, "sessionids")
        change_dfs.append(
            _find_skewed_changes(id_lists, split.tasks)
            if is_heavy
            else _find_regular_changes(id_lists)
        )
    return union_by_name(change_dfs)


def _find_skewed_changes(id_lists: DataFrame, num_tasks: int) -> DataFrame:
    """Find first-seen changes for heavy customers, distributing their ids across tasks."""
    incoming = id_lists.filter("day IS NOT NULL").drop("former_day")
    existing = id_lists.filter("former_day IS NOT NULL").drop("day")
    if needs_more_tasks(id_lists.sparkSession, num_tasks):
        # The hash filter and the aggregation reuse this shuffle. `origin` salts identical lists.
        incoming = incoming.withColumn("origin", spark_partition_id())
        incoming = incoming.repartition(num_tasks, *incoming.columns).drop("origin")
        # A customer's existing lists are stored contiguously, so the scan has low parallelism.
        existing = existing.repartition(num_tasks)
    explode_exprs = ["* EXCEPT (sessionids)", "explode(sessionids) AS session_id"]
    incoming = incoming.selectExpr(*explode_exprs)
    existing = existing.selectExpr(*explode_exprs)
    changes = (
        union_by_name(
            [
                apply_hash_filter(
                    existing, incoming, ["cid", "session_id"], _FILTER_SLOTS
                ),
                incoming,
            ]
        )
        .groupBy("cid", "session_id")
        .agg(F.min("day").alias("day"), F.min("former_day").alias("former_day"))
        .filter("former_day IS NULL OR day < former_day")
    )
    return pack_ids(changes, _CHANGE_KEY, num_tasks)


def _find_regular_changes(id_lists: DataFrame) -> DataFrame:
    """Find first-seen changes for regular customers, using Arrow batches of full histories."""
    cols = [*_CHANGE_KEY, "sessionids"]

    def find_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day = pc.field("day_min")
        former_day = pc.field("former_day_min")
        for batch in batches:
            rows = pa.Table.from_struct_array(pc.list_flatten(batch["history"]))
            exploded = rows.drop_columns("sessionids").take(
                pc.list_parent_indices(rows["sessionids"])
            )
            changes = (
                exploded.append_column(
                    "session_id", pc.list_flatten(rows["sessionids"])
                )
                .group_by(["cid", "session_id"], use_threads=False)
                .aggregate([("day", "min"), ("former_day", "min")])
                .filter(former_day.is_null() | (day < former_day))
                .group_by(["cid", "day_min", "former_day_min"], use_threads=False)
                .aggregate([("session_id", "list")])
            )
            yield from changes.rename_columns(cols).to_batches()

    histories = id_lists.groupBy("cid").agg(
        collect_list(struct(*cols)).alias("history")
    )
    return histories.select("history").mapInArrow(find_changes, _CHANGES_SCHEMA)

"""Sketch-based estimates that use bounded memory regardless of the number of ids."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    xxhash64,
)

from anchorline.functions.days import period_index
from anchorline.operators.features import split_relevant_sessions
from anchorline.operators.measures import DAY_RANGES, feature_grid
from anchorline.operators.timeline import distinct_anchors, union_by_name
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources.workspace import materialize, settings, write_table

# HyperLogLog sketches with 2^13 registers: at most 8 KB, and a standard error of 1.1%.
DEFAULT_PRECISION = 13

# By default, a task falls back to sort-based aggregation at 128 sketches. Raise the threshold,
# since ten years of daily sketches fit in memory.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def estimate_distinct_ids(
    anchors: DataFrame,
    sessions: DataFrame,
    ranges: Sequence[int] = DAY_RANGES,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate the `PRE_<range>_sessions` features for each distinct anchor.

    Builds one HyperLogLog sketch per customer and day. Sketches between consecutive window ends are
    merged first, so a customer's cumulative union takes one step per window instead of one per day.
    """
    features = feature_grid(ranges, ["PRE_%_sessions"])
    # Hash first so that null counts as a distinct id.
    sketch = hll_sketch_agg(xxhash64("session_id"), precision).alias("sketch")
    daily_sketches = [
        df.selectExpr("cid", "day", "explode(sessionids) AS session_id")
        .groupBy("cid", "day")
        .agg(sketch)
        for df, _ in split_relevant_sessions(sessions, features, anchors)
    ]
    window_ends = (
        distinct_anchors(anchors)
        .withColumn("day_range", explode(lit(list(ranges))))
        .selectExpr("cid", "bigint(eventdate) + day_range AS day", "eventdate")
    )
    next_end = "min(if(eventdate IS NULL, NULL, day)) OVER (PARTITION BY cid ORDER BY day DESC)"
    cumulative_union = (
        "hll_union_agg(sketch, true) OVER (PARTITION BY cid ORDER BY last_day)"
    )
    estimates = (
        union_by_name([*daily_sketches, window_ends])
        .selectExpr("*", f"{next_end} AS last_day")
        .groupBy("cid", "last_day")
        .agg(
            expr("if(count(sketch) > 0, hll_union_agg(sketch), NULL) AS sketch"),
            collect_list("eventdate").alias("eventdates"),
        )
        .selectExpr(
            "cid",
            "last_day",
            "eventdates",
            f"hll_sketch_estimate({cumulative_union}) AS estimate",
        )
        .withColumn("eventdate", explode("eventdates"))
    )
    feature_aggs = [
        expr(
            f"double(max(if(last_day - eventdate = {r}, estimate, 0))) AS `{feature.name}`"
        )
        for r, feature in zip(ranges, features)
    ]
    return estimates.groupBy(*ANCHOR_KEY).agg(*feature_aggs)


def write_daily_summaries(
    sessions: DataFrame, path: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Write one compact row per `day` with a `rows` count and `customers` and `ids` sketches."""
    exploded = sessions.filter("sessiondate IS NOT NULL").selectExpr(
        "sessiondate AS day",
        "cid",
        "posexplode_outer(sessionids) AS (position, session_id)",
    )
    first_element_filter = "FILTER (WHERE coalesce(position, 0) = 0)"
    summaries = exploded.groupBy("day").agg(
        expr(f"count(*) {first_element_filter} AS rows"),
        expr(f"hll_sketch_agg(cid, {precision}) {first_element_filter} AS customers"),
        expr(f"hll_sketch_agg(session_id, {precision}) AS ids"),
    )
    with settings(sessions.sparkSession, _SKETCH_AGGREGATION_CONF):
        return write_table(summaries, path)


def compute_trailing_reach(
    summaries: DataFrame, ranges: Sequence[int] = DAY_RANGES
) -> DataFrame:
    """Count rows and estimate distinct customers and ids per summarized day and trailing range.

    Sketches cannot be subtracted, and recomputing each window costs one merge per day in it.
    Instead, days are split into window-sized blocks, so every window is a prefix of one block plus
    a suffix of the previous block. Both are cumulative unions. To compute the suffix, each summary
    is replicated into the next block, at the day it expires from the window.
    """
    replicated = (
        summaries.withColumn("day_range", explode(lit(list(ranges))))
        .withColumn("own", explode(lit([True, False])))
        .withColumn("place", expr("bigint(day) + if(own, 0, bigint(day_range) + 1)"))
        .withColumn(
            "block", period_index(col("place"), col("day_range").cast("long") + 1)
        )
    )
    block_spec = "PARTITION BY day_range, block ORDER BY place"
    prefix_window = f"OVER ({block_spec})"
    suffix_window = (
        f"OVER ({block_spec} DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    suffix_rows = f"sum(if(own, NULL, rows)) {suffix_window}"

    def build_estimate_sql(sketch_col: str) -> str:
        prefix = f"hll_union_agg(if(own, {sketch_col}, NULL)) {prefix_window}"
        suffix = f"hll_union_agg(if(own, NULL, {sketch_col})) {suffix_window}"
        return f"hll_sketch_estimate(if({suffix_rows} > 0, hll_union({prefix}, {suffix}), {prefix}))"

    return (
        replicated.selectExpr(
            "own",
            "day AS as_of_day",
            "day_range",
            f"sum(if(own, rows, 0)) {prefix_window} + coalesce({suffix_rows}, 0) AS row_count",
            f"if(own, {build_estimate_sql('customers')}, NULL) AS customers",
            f"if(own, {build_estimate_sql('ids')}, NULL) AS session_ids",
        )
        .filter("own")
        .drop("own")
    )


def find_frequent_ids(sessions: DataFrame, one_in: int = 10_000) -> DataFrame:
    """Find the session ids that account for more than 1 / `one_in` of all non-null list elements.

    Each task builds a Misra-Gries summary with 4 * `one_in` counters, and only those are shuffled.
    `occurrences` never overcounts, and undercounts by at most a quarter of the threshold. Every id
    above the threshold is therefore reported, and none at or below three quarters of it.
    """
    num_counters = 4 * one_in

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        num_elements = 0
        for batch in batches:
            values = batch["sessionids"].flatten().drop_null().to_numpy()
            num_elements += len(values)
            batch_ids, batch_counts = np.unique(values, return_counts=True)
            ids, inverse = np.unique(
                np.concatenate([ids, batch_ids]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, batch_counts])
            ).astype(np.int64)
            if len(ids) > num_counters:
                counts -= np.partition(counts, -num_counters - 1)[-num_counters - 1]
                ids, counts = ids[counts > 0], counts[counts > 0]
        # A sentinel row with a null id holds the partition's total element count.
        yield pa.record_batch(
            {
                "session_id": pa.concat_arrays(
                    [pa.array(ids), pa.nulls(1, pa.int64())]
                ),
                "occurrences": np.append(counts, num_elements),
            }
        )

    merged_counts = materialize(
        sessions.select("sessionids")
        .mapInArrow(summarize_partition, "session_id bigint, occurrences bigint")
        .groupBy("session_id")
        .agg(F.sum("occurrences").alias("occurrences")),
        "id-counters",
    )
    num_elements = (
        merged_counts.filter("session_id IS NULL").select("occurrences").scalar()
    )
    return merged_counts.filter("session_id IS NOT NULL").filter(
        col("occurrences") > num_elements / one_in - num_elements / num_counters
    )

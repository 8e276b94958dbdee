"""Count ids within their arrays, without exploding them into rows.

Grouping exploded ids builds one hash table per task, far larger than any CPU cache. Processing
one customer's arrays at a time is several times cheaper. The functions here do so for the
non-skewed part of `skew.split_by_skew`, where a customer has at most two million ids by default.

The `new_ids_by` functions take one row per `cid` and `day`, with the day's `ids` and any measures.
They return the same rows with a `new_ids` count in place of the array.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

# Aggregate expression that counts the distinct ids in a group of session rows.
DISTINCT_ID_COUNT_SQL = (
    "bigint(size(array_distinct(flatten(collect_list(sessionids)))))"
)

# The lowest 2^32 bigints encode the 2^32 possible days, for use as day markers within an id array.
_DAY_ZERO_MARKER = -(2**63) + 2**31
_MAX_MARKER = -(2**63) + 2**32 - 1


def pack_ids(ids: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Collect `session_id`, including nulls, into `sessionids`, in up to `num_buckets` rows per key."""
    null_ids_sql = "array_repeat(bigint(NULL), int(count_if(session_id IS NULL)))"
    return (
        ids.groupBy(
            *keys, expr(f"pmod(xxhash64(session_id), {num_buckets}) AS list_no")
        )
        .agg(expr(f"concat(collect_list(session_id), {null_ids_sql}) AS sessionids"))
        .drop("list_no")
    )


def new_ids_by_marks(days: DataFrame) -> DataFrame:
    """Count new ids per day with a single `array_distinct` over each customer's history.

    Each array is prefixed with a day marker, and the arrays are concatenated in day order.
    Deduplicating then leaves exactly a day's new ids between its marker and the next. A history
    with an id in the marker range falls back to the fold strategy.
    """
    histories = _collect_histories(
        days,
        f"concat(array({_DAY_ZERO_MARKER}L + day), ids)",
        expr(f"min(array_min(ids)) <= {_MAX_MARKER}L AS ambiguous"),
    )
    is_boundary = f"i -> i = size(items) OR items[i] <= {_MAX_MARKER}L"
    boundaries = f"filter(sequence(0, size(items)), {is_boundary})"
    marker_counts = f"transform({boundaries}, (place, marks) -> place - marks)"
    fold_counts = _running_distinct_count_sql(
        "transform(lists, marked -> slice(marked, 2, size(marked)))"
    )
    deduplicated = histories.selectExpr(
        "cid",
        "days",
        "array_distinct(flatten(lists)) AS items",
        "if(ambiguous, lists, NULL) lists",
    )
    return _explode_days(
        deduplicated, expr(f"nvl2(lists, {fold_counts}, {marker_counts})")
    )


def new_ids_by_fold(days: DataFrame) -> DataFrame:
    """Count new ids per day with a fold over each customer's history."""
    return _explode_days(
        _collect_histories(days), expr(_running_distinct_count_sql("lists"))
    )


def new_ids_by_arrow(days: DataFrame) -> DataFrame:
    """Count new ids per day with a vectorized Arrow UDF over each customer's history."""

    @arrow_udf("array<bigint>")
    def compute_running_counts(histories: pa.Array) -> pa.Array:
        id_arrays = histories.flatten()
        arrays_per_history = pc.list_value_length(histories).to_numpy()
        array_to_history = np.repeat(np.arange(len(histories)), arrays_per_history)
        id_to_array = np.repeat(
            np.arange(len(id_arrays)), pc.list_value_length(id_arrays).to_numpy()
        )
        codes = (
            id_arrays.flatten()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        _, first_indices = np.unique(
            array_to_history[id_to_array] * len(codes) + codes, return_index=True
        )
        # Each history has one baseline entry, followed by one entry per array.
        output_indices = (
            id_to_array[first_indices]
            + array_to_history[id_to_array[first_indices]]
            + 1
        )
        running_counts = np.cumsum(
            np.bincount(output_indices, minlength=len(id_arrays) + len(histories))
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(arrays_per_history + 1)), running_counts
        )

    return _explode_days(_collect_histories(days), compute_running_counts("lists"))


def _running_distinct_count_sql(arrays_sql: str) -> str:
    """Build SQL for the running distinct id count before the first array and after each array.

    `array_distinct` keeps ids in order of first occurrence, so an array's new ids are the
    next ones in that order. Each step intersects the array with a slice of the same length, which
    avoids rebuilding the set of all ids seen so far.
    """
    seen_count = "element_at(counts, -1)"
    new_count = (
        f"size(array_intersect(slice(in_order, {seen_count} + 1, size(ids)), ids))"
    )
    fold_sql = f"aggregate({arrays_sql}, array(0), (counts, ids) -> array_append(counts, {seen_count} + {new_count}))"
    return f"transform(array(array_distinct(flatten({arrays_sql}))), in_order -> {fold_sql})[0]"


def _collect_histories(
    days: DataFrame, ids_sql: str = "ids", *extra_aggs: Column
) -> DataFrame:
    """Collect each customer's `days` (with their measures) and id `lists` into one row, in day order."""
    measure_cols = [
        f"`{name}`" for name in days.columns if name not in ("cid", "day", "ids")
    ]
    entry = (
        f"struct(struct({', '.join(['day', *measure_cols])}) AS day, {ids_sql} AS ids)"
    )
    history = expr(f"sort_array(collect_list({entry})) AS history")
    histories = days.groupBy("cid").agg(history, *extra_aggs)
    return histories.selectExpr(
        "* EXCEPT (history)", "history.day AS days", "history.ids AS lists"
    )


def _explode_days(histories: DataFrame, running_counts: Column) -> DataFrame:
    """Explode the days, deriving `new_ids` from running counts before the first day and after each."""
    with_new_ids = (
        "(d, i) -> struct(d AS amounts, totals[i + 1] - totals[i] AS new_ids)"
    )
    return (
        histories.select("cid", "days", running_counts.alias("totals"))
        .selectExpr("cid", f"inline(transform(days, {with_new_ids}))")
        .select("cid", "amounts.*", "new_ids")
    )

"""Convert distinct counts of session ids into additive measures.

* For windows with no lower bound, an id counts if it first occurs by the end of the window, so the
  number of new ids per day is sufficient.
* For bounded windows, each occurrence counts 1 and each interval between consecutive occurrences of
  an id counts -1. A window with k occurrences of an id contains k - 1 intervals, so the id counts once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from anchorline.operators import id_lists
from anchorline.operators.skew import split_by_skew
from anchorline.operators.timeline import union_by_name


def count_distinct_ids(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct session ids as `ids`, grouped by `keys`, which must include `cid`."""

    def count_by_grouping(df: DataFrame) -> DataFrame:
        distinct_ids = df.selectExpr(*keys, "explode(sessionids)").distinct()
        return distinct_ids.groupBy(*keys).agg(expr("count(*) AS ids"))

    array_distinct_count = expr(f"{id_lists.DISTINCT_ID_COUNT_SQL} AS ids")
    return union_by_name(
        (
            count_by_grouping(df)
            if is_skewed
            else df.groupBy(*keys).agg(array_distinct_count)
        )
        for df, is_skewed in split_by_skew(sessions.select(*keys, "sessionids"))
    )


def get_first_occurrences(sessions: DataFrame) -> DataFrame:
    """Return one row per `cid` and `session_id`, with the `day` on which the id first occurred."""
    return (
        sessions.selectExpr("cid", "day", "explode(sessionids) AS session_id")
        .groupBy("cid", "session_id")
        .agg(F.min("day").alias("day"))
    )


def new_ids_by_grouping(sessions: DataFrame) -> DataFrame:
    """Count `new_ids` per customer and day, using aggregations that combine map-side and can spill."""
    return (
        get_first_occurrences(sessions)
        .groupBy("cid", "day")
        .agg(count("*").alias("new_ids"))
    )


# Strategies for counting the new ids of non-skewed customers. Skewed customers always use grouping.
LIST_STRATEGIES = {
    "marks": id_lists.new_ids_by_marks,
    "fold": id_lists.new_ids_by_fold,
    "arrow": id_lists.new_ids_by_arrow,
}
STRATEGIES = (*LIST_STRATEGIES, "grouping")
DEFAULT_STRATEGY = "marks"


def build_id_spans(
    sessions: DataFrame, *, heavy: bool, known_day: str = "day"
) -> DataFrame:
    """Return id occurrences and the intervals between them as spans with a signed count, `ids`.

    A span runs from the day of the earlier occurrence to the day the later one became known,
    which is its own day unless `known_day` names another column. With `heavy`, occurrences are
    deduplicated before the shuffle, so an id on millions of rows cannot overload a task.
    """
    occurrences = sessions.selectExpr(
        "cid", "day", f"{known_day} AS last_day", "explode(sessionids) AS session_id"
    )
    if heavy:
        occurrences = occurrences.distinct()
    # The id comes first in the sort key because it is more selective than the customer.
    id_window = Window.partitionBy("session_id", "cid").orderBy("last_day", "day")
    previous_day = F.max("day").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("previous", previous_day)
        .filter("previous IS NULL OR previous < day")
        .groupBy("cid", "last_day", "day", "previous")
        .count()
        .selectExpr(
            "cid",
            "last_day",
            "stack(2, day, count, previous, -count) AS (first_day, ids)",
        )
        .filter("first_day IS NOT NULL")
    )

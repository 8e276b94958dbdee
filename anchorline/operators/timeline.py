"""Customer timelines for computing day-window aggregates with running sums instead of a range join.

A timeline has the columns `cid`, `day` and any number of value columns, with a few rows per
customer and day. Its size per customer is bounded by the number of days, regardless of session
count. Anchors are inserted as marker rows, and the total over a window is the running sum at the
window's end minus the running sum before its start. Anchors are never joined to sessions, so the
cost scales with the sum of their row counts rather than the product.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from anchorline.operators.tasks import deal
from anchorline.schemas import ANCHOR_KEY

ANCHOR_FLAG = "has_anchor"


@dataclass(frozen=True)
class DayWindow:
    """An inclusive range of day offsets from `first` to `last`, relative to the anchor date.

    Negative offsets precede the anchor. A `first` of None means the window has no lower bound.
    """

    first: int | None
    last: int

    @property
    def width(self) -> int | None:
        """The difference between the last and first offsets, or None if the window is unbounded."""
        return None if self.first is None else self.last - self.first

    @property
    def is_empty(self) -> bool:
        return self.first is not None and self.first > self.last

    @property
    def over_clause(self) -> str:
        """The SQL OVER clause for this window, relative to the current timeline row."""
        start = (
            "UNBOUNDED PRECEDING" if self.first is None else f"{self.first} FOLLOWING"
        )
        frame = f"RANGE BETWEEN {start} AND {self.last} FOLLOWING"
        return f"OVER (PARTITION BY cid ORDER BY day {frame})"


def through(day_range: int) -> DayWindow:
    """Return a window covering all history up to `day_range` days after the anchor."""
    return DayWindow(None, day_range)


def lookback(day_range: int) -> DayWindow:
    """Return a window covering the anchor date and the preceding `day_range` days."""
    return DayWindow(-day_range, 0)


def after(day_range: int) -> DayWindow:
    """Return a window covering the `day_range` days after the anchor, excluding the anchor date."""
    return DayWindow(1, day_range)


def distinct_anchors(anchors: DataFrame) -> DataFrame:
    """Return the distinct (`cid`, `eventdate`) pairs where neither value is null."""
    return (
        anchors.select(ANCHOR_KEY)
        .filter("cid IS NOT NULL AND eventdate IS NOT NULL")
        .distinct()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_timeline_by_day(timeline: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Sum each value column per customer and day, partitioned by customer for `num_tasks` tasks."""
    value_cols = [name for name in timeline.columns if name not in ("cid", "day")]
    grouped = deal(timeline, num_tasks, "cid").groupBy("cid", "day")
    return grouped.agg(*[expr(f"sum(`{name}`) AS `{name}`") for name in value_cols])


def evaluate_at_anchors(
    timeline: DataFrame,
    anchors: DataFrame,
    window_exprs: Sequence[str],
    num_tasks: int = 1,
) -> DataFrame:
    """Evaluate SQL window expressions over the timeline, returning one row per distinct anchor."""
    anchor_markers = distinct_anchors(anchors).selectExpr(
        "cid", "bigint(eventdate) AS day", f"1 AS {ANCHOR_FLAG}"
    )
    return (
        aggregate_timeline_by_day(union_by_name([timeline, anchor_markers]), num_tasks)
        .selectExpr(ANCHOR_FLAG, "cid", "int(day) AS eventdate", *window_exprs)
        .filter(f"{ANCHOR_FLAG} = 1")
        .drop(ANCHOR_FLAG)
    )


def running_sum(value_col: str, offset: int) -> str:
    """Build SQL for the running sum of a column up to `offset` days after the current row."""
    return f"coalesce(sum(`{value_col}`) {through(offset).over_clause}, 0)"


def window_total(entry_col: str, exit_col: str, window: DayWindow) -> str:
    """Build SQL for a window total as the difference of two running sums.

    The total is `entry_col` summed through the window's last day, minus `exit_col` summed over all
    days before its first.
    """
    total = running_sum(entry_col, window.last)
    if window.first is not None:
        total += f" - {running_sum(exit_col, window.first - 1)}"
    return f"({total})"


def edge_names(value_col: str, width: int) -> tuple[str, str]:
    """Return the entry and exit column names that `span_edges` generates for a window width."""
    return f"{value_col}_in_{width}", f"{value_col}_out_{width}"


def span_edges(
    spans: DataFrame, value_cols: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Build a timeline of values that count only in windows containing `first_day` and `last_day`.

    Spans longer than a given width are excluded from that width's columns. Any other span enters
    when the window's end reaches its last day and exits when the start passes its first day.
    """
    edges = spans.selectExpr(
        "*",
        "last_day - first_day AS length",
        "stack(2, last_day, true, first_day, false) AS (day, enters)",
    )
    agg_exprs = [
        expr(
            f"sum(`{value_col}`) FILTER (WHERE {predicate} AND length <= {width}) AS `{name}`"
        )
        for value_col in value_cols
        for width in widths
        for name, predicate in zip(
            edge_names(value_col, width), ("enters", "NOT enters")
        )
    ]
    return edges.groupBy("cid", "day").agg(*agg_exprs)

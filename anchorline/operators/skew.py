"""Data skew handling for heavy customers (hot keys) such as guest accounts and bots.

Most customers have few rows and are cheapest to process within a single partition, but a few
account for a large share of the table. These helpers measure the load of each `cid` up front, in
one pass, and route heavy customers separately. Routing only affects where a row is processed; it
never drops rows.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, spark_partition_id
from pyspark.sql.types import NumericType

from anchorline.operators.lanes import can_broadcast
from anchorline.operators.tasks import deal, needs_more_tasks, estimate_task_count
from anchorline.sources.tables import small_table

HEAVY_ROWS_SETTING = "spark.anchorline.heavyCustomerRows"
DEFAULT_HEAVY_ROWS = 20_000

# Number of session ids that count as one row when estimating load.
IDS_PER_ROW = 100

# A customer below this share of the total load cannot cause a straggler task. Fewer than a million
# customers can exceed it, which bounds the list that is collected and broadcast.
SMALLEST_HEAVY_SHARE = 1e-6

# A salt grid needs enough cells to hash evenly across shuffle partitions; more only add replication.
_CELLS_PER_PARTITION = 4

_log = logging.getLogger(__name__)


class SkewPart(NamedTuple):
    """The rows of either all regular or all heavy customers."""

    rows: DataFrame
    heavy: bool


@dataclass(frozen=True)
class SkewSplit:
    """An iterable of a table's regular and heavy parts, with the `tasks` needed for all its rows.

    If there are two parts and both can be read in one scan without a shuffle, `whole` contains
    their combined rows. This suits sums, where map-side partial aggregation absorbs the skew.
    """

    parts: list[SkewPart]
    tasks: int
    whole: DataFrame | None = None

    def __iter__(self) -> Iterator[SkewPart]:
        return iter(self.parts)


def find_heavy_customers(rows: DataFrame) -> list[Row]:
    """Return the `cid` and `load` of each customer with many rows or `sessionids` elements."""
    return _collect_heavy_customers(
        _with_load(compute_customer_sizes(rows)).select("cid", "load")
    )


def compute_customer_sizes(rows: DataFrame) -> DataFrame:
    """Count `rows` and `ids` per `cid`. `ids` is 0 if there is no `sessionids` column."""
    id_count_sql = (
        "sum(array_size(sessionids))" if "sessionids" in rows.columns else "0L"
    )
    by_customer = rows.filter("cid IS NOT NULL").groupBy("cid")
    return by_customer.agg(expr("count(*) AS rows"), expr(f"{id_count_sql} AS ids"))


def split_by_skew(
    rows: DataFrame,
    customers: DataFrame | None = None,
    weigh_ids: bool = True,
    sizes: DataFrame | None = None,
) -> SkewSplit:
    """Split the rows with a non-null `cid` into a regular part and, if needed, a heavy part.

    The regular part is partitioned by customer, so grouping by any keys that include `cid` needs no
    further shuffle. Its partition count scales with the input to keep partition sizes stable. The
    heavy part keeps its input partitioning; group it only by keys finer than `cid`.

    `customers` must have one row per `cid`. It is inner-joined to both parts, filtering them and
    adding its other columns. Disable `weigh_ids` for workloads that don't process the id lists.
    Pass a precomputed `compute_customer_sizes` result as `sizes` to save a scan.
    """
    rows = rows.filter("cid IS NOT NULL")
    if sizes is None:
        sizes = compute_customer_sizes(rows if weigh_ids else rows.select("cid"))
    heavy_customers, num_tasks = _measure_skew(sizes)
    is_large = needs_more_tasks(rows.sparkSession, num_tasks)
    use_broadcast = customers is not None and is_large and can_broadcast(customers)

    def build_regular_part(df: DataFrame) -> SkewPart:
        return SkewPart(
            _repartition_by_customer(df, customers, num_tasks, use_broadcast),
            heavy=False,
        )

    if not heavy_customers:
        return SkewSplit([build_regular_part(rows)], num_tasks)
    heavy_cids = broadcast(
        small_table(
            rows.sparkSession, [(c.cid,) for c in heavy_customers], "cid bigint"
        )
    )
    heavy_lookup = (
        heavy_cids
        if customers is None
        else broadcast(customers.join(heavy_cids, "cid"))
    )
    heavy_part = SkewPart(rows.join(heavy_lookup, "cid"), heavy=True)
    unsplit_df = rows.join(broadcast(customers), "cid") if use_broadcast else None
    return SkewSplit(
        [build_regular_part(rows.join(heavy_cids, "cid", "left_anti")), heavy_part],
        num_tasks,
        unsplit_df,
    )


def salted_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Run an inner or left join on `cid`, salting heavy customers to distribute them across tasks.

    A customer is heavy if it produces many joined rows, regardless of which side is skewed. Its
    rows are salted on a 2D grid: each left row is assigned one `line` and replicated to every
    `column`, and vice versa for right rows, so each pair matches in exactly one cell.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right = right.filter("cid IS NOT NULL")
    tagged_cids = left.selectExpr("cid", "true AS is_left").union(
        right.selectExpr("cid", "false")
    )
    sizes = tagged_cids.groupBy("cid").agg(
        expr("count_if(is_left) AS left_rows"),
        expr("count_if(NOT is_left) AS right_rows"),
    )
    heavy_customers = _collect_heavy_customers(
        sizes.selectExpr(
            "*", "double(greatest(left_rows, 1)) * greatest(right_rows, 1) AS load"
        )
    )
    if not heavy_customers:
        return left.join(right, "cid", how)

    grids = _build_salt_grids(left.sparkSession, heavy_customers)
    salted_left = _assign_grid_cells(left, grids, picks="line", spans="column")
    salted_right = _assign_grid_cells(right, grids, picks="column", spans="line").drop(
        "has_partners"
    )
    join_keys = ["cid", "line", "column"]
    joined = salted_left.join(
        salted_right.withColumn("matched", lit(True)), join_keys, how
    )
    # Drop unmatched replicas of a left row if its customer has matches in other cells.
    filtered = joined.filter("matched OR has_partners IS NOT TRUE")
    return filtered.drop("line", "column", "matched", "has_partners")


def salt(rows: DataFrame, salts: Column) -> Column:
    """Return a salt in the range [0, `salts`) for each row.

    Unlike a random salt, it is deterministic across task retries. The hash includes the input
    partition id, so identical rows from different partitions are also spread out.
    """
    numeric_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    return pmod(F.hash(spark_partition_id(), *numeric_cols), salts)


def _get_heavy_row_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HEAVY_ROWS_SETTING, str(DEFAULT_HEAVY_ROWS)))


def _with_load(sizes: DataFrame) -> DataFrame:
    return sizes.withColumn("load", expr(f"greatest(rows, ceil(ids / {IDS_PER_ROW}))"))


def _measure_skew(sizes: DataFrame) -> tuple[list[Row], int]:
    """Return the heavy customers and the task count for the full input, using a single scan."""
    stats = _collapse_regular_customers(_with_load(sizes)).collect()
    total_rows = sum(row.rows for row in stats)
    total_ids = sum(row.ids or 0 for row in stats)
    return _rank_heavy_customers(
        [row for row in stats if row.heavy]
    ), estimate_task_count(sizes.sparkSession, total_rows, total_ids)


def _collect_heavy_customers(loads: DataFrame) -> list[Row]:
    return _rank_heavy_customers(
        _collapse_regular_customers(loads).filter("heavy").drop("heavy").collect()
    )


def _collapse_regular_customers(loads: DataFrame) -> DataFrame:
    """Return one row per `heavy` customer, plus one aggregate row for all other customers."""
    sums = [F.sum(name).alias(name) for name in loads.columns if name != "cid"]

    def collapse_regular(df: DataFrame, heavy_condition: str) -> DataFrame:
        flagged = df.withColumn("heavy", expr(heavy_condition))
        return flagged.groupBy("heavy", expr("if(heavy, cid, NULL) AS cid")).agg(*sums)

    # Collapsing preserves the total load, so a window over the few rows left avoids a second scan.
    candidates = collapse_regular(
        loads, f"load > {_get_heavy_row_threshold(loads.sparkSession)}"
    )
    return collapse_regular(
        candidates, f"heavy AND load > sum(load) OVER () * {SMALLEST_HEAVY_SHARE}D"
    )


def _rank_heavy_customers(heavy: list[Row]) -> list[Row]:
    customers = sorted(heavy, key=lambda customer: -customer.load)
    if customers:
        _log.info(
            "Spreading %d heavy customers, led by %s", len(customers), customers[0]
        )
    return customers


def _repartition_by_customer(
    rows: DataFrame, customers: DataFrame | None, num_tasks: int, use_broadcast: bool
) -> DataFrame:
    """Partition the rows by `cid` in a single shuffle, joining with `customers` if provided."""
    if customers is None:
        return deal(rows, num_tasks, "cid")
    if not needs_more_tasks(rows.sparkSession, num_tasks):
        return rows.join(customers, "cid").repartition("cid")
    if use_broadcast:
        return deal(rows.join(broadcast(customers), "cid"), num_tasks, "cid")
    return deal(rows, num_tasks, "cid").join(deal(customers, num_tasks, "cid"), "cid")


def _build_salt_grids(spark: SparkSession, customers: list[Row]) -> DataFrame:
    """Build a salt grid per customer, sized by its left/right row ratio to minimize replication."""
    rows_per_task = _get_heavy_row_threshold(spark)
    max_cells = _CELLS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    grids = []
    for cid, left_rows, right_rows, load in customers:
        num_cells = min(math.ceil(load / rows_per_task), max_cells)
        num_lines = min(
            math.ceil(math.sqrt(num_cells * max(left_rows, 1) / max(right_rows, 1))),
            num_cells,
        )
        grids.append((cid, num_lines, math.ceil(num_cells / num_lines), right_rows > 0))
    schema = "grid_cid bigint, line_count int, column_count int, has_partners boolean"
    return broadcast(small_table(spark, grids, schema))


def _assign_grid_cells(
    rows: DataFrame, grids: DataFrame, picks: str, spans: str
) -> DataFrame:
    return (
        rows.join(grids, expr("cid <=> grid_cid"), "left")
        .withColumn(picks, salt(rows, expr(f"coalesce({picks}_count, 1)")))
        .withColumn(
            spans, expr(f"explode(sequence(0, coalesce({spans}_count, 1) - 1))")
        )
        .drop("grid_cid", "line_count", "column_count")
    )

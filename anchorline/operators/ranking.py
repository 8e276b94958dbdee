"""Running totals over groups that are too large to be sorted in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def running_totals(
    df: DataFrame,
    group_col: str,
    chunk_col: str,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `<col>_so_far` and a group total `<col>_total` for `sum_cols`.

    `chunk_col` must be non-decreasing when sorted by `order_cols`, which must be unique within a
    group. Each chunk is summed independently and offset by the total of the preceding chunks, so
    only a group's chunk totals, not its rows, are shuffled to one task. `df` is evaluated twice.
    """
    offset_window = (
        Window.partitionBy(group_col)
        .orderBy(chunk_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(group_col, chunk_col)
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
        .select(
            group_col,
            chunk_col,
            *[
                coalesce(F.sum(c).over(offset_window), lit(0)).alias(f"{c}_so_far")
                for c in sum_cols
            ],
            *[
                F.sum(c).over(Window.partitionBy(group_col)).alias(f"{c}_total")
                for c in sum_cols
            ],
        )
    )
    chunk_window = Window.partitionBy(group_col, chunk_col).orderBy(*order_cols)
    chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.join(offsets, [group_col, chunk_col]).withColumns(
        {
            f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(chunk_window)
            for c in sum_cols
        }
    )

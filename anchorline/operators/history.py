"""Full session histories as nested arrays, split into blocks to limit row size for any customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from anchorline.operators.ranking import running_totals
from anchorline.operators.skew import split_by_skew
from anchorline.operators.timeline import union_by_name
from anchorline.sources.workspace import materialize

_FIELDS = ["sessiondate", "sessionids", "pagecount", "viewcount"]
_SORT_COLUMNS = ["sessiondate", "pagecount", "viewcount", "sessionids"]


def build_history_blocks(sessions: DataFrame, rows_per_block: int = 1000) -> DataFrame:
    """Return one row per customer and `block_no`, with up to `rows_per_block` sessions in `combined`.

    Sessions are ordered by day, then by their other columns so that the blocks are deterministic.
    Only a customer's last block may be partially filled.
    """
    if rows_per_block < 1:
        raise ValueError(f"A block needs at least one row, not {rows_per_block}")
    return union_by_name(
        (
            _build_skewed_blocks(df, rows_per_block)
            if is_skewed
            else _build_regular_blocks(df, rows_per_block)
        )
        for df, is_skewed in split_by_skew(sessions.select("cid", *_FIELDS))
    )


def unpack_history(blocks: DataFrame) -> DataFrame:
    """Explode `build_history_blocks` output back into session rows, for use with any other operator."""
    return blocks.select("cid", inline("combined"))


def _build_regular_blocks(sessions: DataFrame, rows_per_block: int) -> DataFrame:
    position = row_number().over(Window.partitionBy("cid").orderBy(*_SORT_COLUMNS)) - 1
    block_entries = sessions.withColumn("position", position).selectExpr(
        "*", f"position DIV {rows_per_block} AS block_no", "1 AS copies"
    )
    return _assemble_blocks(block_entries)


def _build_skewed_blocks(sessions: DataFrame, rows_per_block: int) -> DataFrame:
    """Build blocks using a distributed sort. Duplicate rows stay collapsed until block assembly."""
    # Range partition boundaries are sampled, so materialize the chunks before they are read twice.
    chunks = materialize(
        sessions.groupBy("cid", *_SORT_COLUMNS)
        .agg(count("*").alias("copies"))
        .repartitionByRange("cid", *_SORT_COLUMNS)
        .withColumn("chunk", spark_partition_id()),
        "history-chunks",
    )
    runs = running_totals(chunks, "cid", "chunk", _SORT_COLUMNS, ["copies"]).selectExpr(
        "cid", *_FIELDS, "copies_so_far - copies AS position", "copies_so_far AS stop"
    )
    block_numbers = (
        f"sequence(position DIV {rows_per_block}, (stop - 1) DIV {rows_per_block})"
    )
    block_start = f"block_no * {rows_per_block}"
    block_end = f"(block_no + 1) * {rows_per_block}"
    block_entries = runs.selectExpr(
        "*", f"explode({block_numbers}) AS block_no"
    ).selectExpr(
        "*",
        f"int(least(stop, {block_end}) - greatest(position, {block_start})) AS copies",
    )
    return _assemble_blocks(block_entries)


def _assemble_blocks(block_entries: DataFrame) -> DataFrame:
    entry = struct("position", "copies", struct(*_FIELDS).alias("session"))
    return (
        block_entries.groupBy("cid", "block_no")
        .agg(sort_array(collect_list(entry)).alias("pieces"))
        .selectExpr(
            "cid",
            "int(block_no) AS block_no",
            "flatten(transform(pieces, p -> array_repeat(p.session, p.copies))) AS combined",
        )
    )

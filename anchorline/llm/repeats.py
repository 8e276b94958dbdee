"""Isolate rows with duplicate ids, so only those rows incur the cost of telling them apart."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, lit, xxhash64

from anchorline.operators.lanes import lookup_join
from anchorline.sources.workspace import materialize

_COPIES_PER_RUN = 1000
# Hot key threshold: a single task can safely handle up to this many rows with the same id.
_ROWS_PER_ID = 100


def add_salt(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Add a `salt` column that spreads rows with the same id, even if many are exact duplicates.

    Unlike a random number or a row position, the salt is deterministic across task retries and
    does not depend on input partitioning.
    """
    regular_df, skewed_df = split_by_id_frequency(df, id_col, content_col, _ROWS_PER_ID)
    numbered_df = regular_df.withColumn("copy", lit(0)).union(
        number_duplicates(skewed_df)
    )
    return numbered_df.select(*df.columns, xxhash64(content_col, "copy").alias("salt"))


def split_by_id_frequency(
    df: DataFrame, id_col: str, content_col: str, max_count: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose id occurs at most `max_count` times, and the rest.

    Null is treated like any other id. Counting reads only the id column. Rows with a hot id are
    salted by `content_col` to avoid skew.
    """
    hashed_df = df.withColumn("__id", xxhash64(id_col))
    frequent_ids = (
        hashed_df.groupBy("__id")
        .agg(count("*").alias("__rows"))
        .filter(f"__rows > {max_count}")
    )
    if frequent_ids.isEmpty():
        return df, df.limit(0)
    joined_df = lookup_join(
        hashed_df,
        materialize(frequent_ids, "repeated-ids"),
        ["__id"],
        content_col,
        "left",
    )
    is_rare = isnull("__rows")
    return joined_df.filter(is_rare).select(df.columns), joined_df.filter(
        ~is_rare
    ).select(df.columns)


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a 0-based `copy` index to identical rows without shuffling them all to one task.

    Map-side aggregation reduces identical rows to a count. Each count is split into bounded
    ranges, which are repartitioned before being exploded back into rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = df.groupBy(df.columns).agg(count("*").alias("__rows"))
    ranges_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, __rows - 1, {_COPIES_PER_RUN})) __first"
    )
    copy_index = expr(
        f"explode(sequence(__first, least(__first + {_COPIES_PER_RUN}, __rows) - 1))"
    )
    repartitioned_df = ranges_df.repartition(num_partitions, *df.columns, "__first")
    return repartitioned_df.select(*df.columns, copy_index.alias("copy"))

"""Salted joins and group aggregates that tolerate key skew.

Each row is salted with the hash of a column that varies within its key, and is joined on key and
salt. The other side is replicated only to the salts that each key actually uses, so rare keys
incur no extra copies and no list of hot keys is needed. Both sides of the join come directly
from a shuffle, which lets adaptive query execution split a partition that is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit, pmod

BROADCAST_BYTES_SETTING = "spark.anchorline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Per-row overhead in a hash table, excluding the row's values.
_ROW_BYTES = 32

# A key's used salts fit in one 64-bit mask, so that a hash aggregation can collect them.
_NUM_SALTS = 64


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    agg_exprs: Sequence[Column],
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving the group to one partition.

    Groups with a null key, and those whose aggregates fail `having`, are dropped.
    """
    rows = _with_salt(rows, salt_by)
    group_totals = (
        rows.groupBy(*keys).agg(_used_salts_bitmask(), *agg_exprs).filter(having)
    )
    return _join_on_salt(rows, group_totals, keys, "inner")


def spread_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join. `rows` may be skewed; `lookup_df` must have few rows per key."""
    rows = _with_salt(rows, salt_by)
    used_salts = rows.groupBy(*keys).agg(_used_salts_bitmask())
    return _join_on_salt(rows, lookup_df.join(used_salts, list(keys)), keys, how)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a materialized lookup table if it is small enough, otherwise use `spread_join`."""
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return spread_join(rows, lookup_df, keys, salt_by, how)


def can_broadcast(df: DataFrame) -> bool:
    """Scan `df` to estimate its size, and return whether it is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    (estimated_bytes,) = df.selectExpr(
        f"sum(octet_length(string(struct(*))) + {_ROW_BYTES})"
    ).first()
    return (estimated_bytes or 0) <= max_bytes


def _with_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    return rows.withColumn("__lane", pmod(F.hash(salt_by), lit(_NUM_SALTS)))


def _used_salts_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, __lane))").alias("__lanes")


def _join_on_salt(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salts = expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), lane -> bit_get(__lanes, lane) = 1)"
    )
    replicated = lookup_df.withColumn("__lane", explode(salts)).drop("__lanes")
    return rows.join(replicated, [*keys, "__lane"], how).drop("__lane")

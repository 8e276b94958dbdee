"""Select training data: prefilter for labelled rows and draw bounded, deterministic samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    create_map,
    expr,
    lit,
    pmod,
    xxhash64,
)

_HASH_RANGE = 1 << 53
# Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 18


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in `keys_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter. The false positive rate is about 2% for a million keys and rises
    as the filter fills up. `key` must have the same data type in both DataFrames.
    """
    if df.schema[key].dataType != keys_df.schema[key].dataType:
        raise TypeError(f"{key} must have one type in both tables")
    word_index = pmod(xxhash64(key), lit(_BLOOM_FILTER_WORDS)).alias("__word")
    bitmask = expr(f"shiftleft(1L, hash(`{key}`)) | shiftleft(1L, hash(`{key}`, 1))")
    bloom_filter = keys_df.groupBy(word_index).agg(bit_or(bitmask).alias("__bits"))
    joined_df = df.select("*", word_index).join(broadcast(bloom_filter), "__word")
    return joined_df.filter(col("__bits").bitwiseAND(bitmask) == bitmask).drop(
        "__word", "__bits"
    )


def sample_rows(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most `limit` distinct rows by content hash, in pseudorandom order.

    Rows are downsampled to about twice the limit before the shuffle. A plain top-k would send
    `limit` rows from every partition through a single task.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    fraction = 2 * limit / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def sample_per_class(df: DataFrame, class_col: str, limit: int, seed: int) -> DataFrame:
    """Draw a stratified sample of at most `limit` distinct rows per class, by content hash.

    Classes are model labels, so their cardinality is assumed to be low. Each is downsampled to
    about `limit` rows before the shuffle, so a large class cannot overload a single task.
    """
    class_counts = df.groupBy(class_col).count().collect()
    if not class_counts:
        return df
    fractions = create_map(
        *[lit(item) for label, n in class_counts for item in (label, limit / n)]
    )
    uniform_hash = (
        pmod(xxhash64(lit(seed), *df.columns), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    sampled_df = df.filter(uniform_hash < fractions[col(class_col)]).distinct()
    row_number = F.row_number().over(
        Window.partitionBy(class_col).orderBy(uniform_hash)
    )
    return (
        sampled_df.withColumn("place", row_number)
        .filter(col("place") <= limit)
        .drop("place")
    )

"""Skew-tolerant streaming deduplication that keeps the first row per key, with no state expiry."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Apply `dropDuplicates` to a stream that may contain hot keys.

    On a stream, Spark shuffles every duplicate to its key's partition before dropping any. To
    reduce skew, each Arrow batch is first deduplicated map-side.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key_cols)

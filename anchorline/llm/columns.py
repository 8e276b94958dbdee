"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096

TextKernel = Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]]


def clean_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES`, unless the session already configures a limit.

    Spark's default suits short rows. A batch of long texts is held in several off-heap copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Release unused memory from the Arrow pool and the C heap to the operating system.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most `limit`. Oversized rows get their own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(max_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split a batch into chunks of whole texts to keep intermediate arrays small."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield texts[row_slice]


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    kernel: TextKernel,
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to chunks of `text_col`.

    `kernel` must return a mapping from column name to values.
    """
    limit_arrow_batch_size(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_struct = to_arrow_type(struct)

    def apply_kernel(texts: pa.Array) -> pa.Array:
        values = kernel(texts)
        arrays = [pa.array(values[field.name], field.type) for field in arrow_struct]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_struct))

    @arrow_udf(struct)
    def text_columns(texts: pa.Array) -> pa.Array:
        results = [apply_kernel(chunk) for chunk in slice_texts(texts, max_bytes)]
        return pa.chunked_array(results, arrow_struct).combine_chunks()

    # Expand the struct with a generator so that a downstream filter does not re-evaluate the UDF.
    new_cols = inline(array(text_columns(clean_text(text_col))))
    return docs.select(
        *map(_quote_identifier, _exclude_columns(docs.columns, struct.names)), new_cols
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **new_cols: Column) -> DataFrame:
    """Select the columns packed by `pack_row`, followed by `new_cols`."""
    passthrough_cols = _exclude_columns(
        packed_df.schema["row"].dataType.names, list(new_cols)
    )
    return packed_df.select(
        *[col("row").getField(name).alias(name) for name in passthrough_cols],
        *[column.alias(name) for name, column in new_cols.items()],
    )


def _exclude_columns(names: list[str], excluded: list[str]) -> list[str]:
    return [name for name in names if name.lower() not in excluded]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"

"""Load stored tables or in-memory rows as DataFrames with explicit schemas."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anchorline import schemas

TABLE_SCHEMAS = {
    "anchor_events": schemas.EVENTS,
    "anchor_labels": schemas.LABELS,
    "customer_sessions": schemas.SESSIONS,
    "event_lines": schemas.RAW_LINES,
    "feature_specs": schemas.FEATURE_SPECS,
    "kv_binary": schemas.BINARY_RECORDS,
    "kv_text": schemas.TEXT_RECORDS,
    "late_sessions": schemas.DELIVERIES,
    "session_lines": schemas.RAW_LINES,
}

TableSource = str | DataFrame | Iterable


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return as_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def as_table(spark: SparkSession, source: TableSource, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` from a Parquet path, DataFrame or tuples in schema order."""
    if isinstance(source, str):
        return spark.read.schema(schema).parquet(source)
    if isinstance(source, DataFrame):
        # No-op casts are optimized away, whereas `DataFrame.to` rebuilds every array.
        return source.select(
            [source[f.name].cast(f.dataType).alias(f.name) for f in schema]
        )
    return small_table(spark, source, schema)


def small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows that has size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

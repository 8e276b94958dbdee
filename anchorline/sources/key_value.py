"""An append-only key-value store of `id` and `data` records, with string or binary IDs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from anchorline import schemas
from anchorline.sources import files, parquet_folders
from anchorline.sources.tables import TableSource, as_table
from anchorline.sources.workspace import write_table

DEFAULT_FILE_BYTES = 128 * 1024 * 1024


def append_records(spark: SparkSession, records: TableSource, path: str) -> DataFrame:
    """Append records with string IDs and return all records in the store."""
    parquet_folders.append(as_table(spark, records, schemas.TEXT_RECORDS), path)
    return spark.read.parquet(path)


def read_with_binary_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with `id` as a binary column.

    Parquet stores strings as UTF-8 bytes, so both string and binary IDs are read unchanged.
    """
    return as_table(spark, path, schemas.BINARY_RECORDS)


def decode_ids(records: DataFrame) -> DataFrame:
    """Decode binary IDs to strings. `id` is null for invalid UTF-8; `id_hex` keeps the bytes."""
    return records.selectExpr(
        "try_validate_utf8(string(id)) AS id", "hex(id) AS id_hex", "data"
    )


def compact(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    quarantine_path: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact a store into files of about `file_bytes` with string IDs, and return the result.

    Records whose ID is not valid UTF-8 are quarantined with their original bytes. The source is
    not modified. Small files are coalesced without a shuffle.
    """
    files.require_absent(spark, output_path, quarantine_path)
    total_bytes_df = parquet_folders.list_data_files(spark, source_path).agg(
        F.sum("bytes")
    )
    file_count = max(1, math.ceil((total_bytes_df.first()[0] or 0) / file_bytes))
    records = read_with_binary_ids(spark, source_path)
    is_decodable = expr("id IS NULL OR is_valid_utf8(string(id))")
    write_table(records.filter(~is_decodable).hint("rebalance"), quarantine_path)
    decoded_df = records.filter(is_decodable).selectExpr("string(id) AS id", "data")
    return write_table(decoded_df.coalesce(file_count), output_path)

"""Append-only Parquet folders whose files may have different schemas."""

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyarrow import parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, sort_array
from pyspark.sql.pandas.types import from_arrow_type


class IncompatibleFilesError(ValueError):
    """Raised when files in a folder have incompatible types for the same column."""


def append(df: DataFrame, path: str) -> None:
    """Append rows as new files, creating the folder if needed. Existing files are not modified."""
    df.write.mode("append").parquet(path)


def read_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder as one table, merging the schemas of all files by column name."""
    try:
        return spark.read.option("mergeSchema", True).parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        causes = [
            line.strip() for line in str(error).splitlines() if "[CANNOT_MERGE" in line
        ]
        if not causes:
            raise
        raise IncompatibleFilesError(
            f"The files in {path} disagree: {causes[-1]}"
        ) from error


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data file's `uri`, `file_name` and size in `bytes` without reading its contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_name AS file_name",
        "length AS bytes",
    )


def describe_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the output of `list_data_files` with each file's `stored_schema` and `row_count`.

    Executors read only the Parquet footers, using Arrow's file systems.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stored_schemas, row_counts = [], []
            for uri in batch["uri"].to_pylist():
                if urlsplit(uri).scheme == "s3a":
                    uri = uri.replace("s3a", "s3", 1)
                fs, file_path = arrow_fs.FileSystem.from_uri(uri)
                footer = pq.read_metadata(file_path, filesystem=fs)
                columns = footer.schema.to_arrow_schema()
                stored_schemas.append(
                    ",".join(
                        f"{c.name}:{from_arrow_type(c.type).simpleString()}"
                        for c in columns
                    )
                )
                row_counts.append(footer.num_rows)
            enriched = batch.append_column(
                "stored_schema", pa.array(stored_schemas, pa.string())
            )
            yield enriched.append_column("row_count", pa.array(row_counts, pa.int64()))

    files_df = list_data_files(spark, path)
    schema = f"{files_df.schema.toDDL()}, stored_schema string, row_count bigint"
    return files_df.mapInArrow(read_footers, schema)


def inspect_folder(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per distinct schema in the folder, with its file names and totals."""
    return (
        describe_files(spark, path)
        .groupBy("stored_schema")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("bytes").alias("total_bytes"),
            sort_array(collect_list("file_name")).alias("file_names"),
        )
    )

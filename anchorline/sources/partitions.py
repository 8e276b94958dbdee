"""Hive-style partitioned Parquet tables with staged writes and partition overwrite.

    <path>/<column>=<value>/part-*.parquet   table data, readable by any Parquet reader
    <path>/_staging/                         staged partitions, before they are moved into place
    <path>/_earlier/                         archived partition versions, never deleted

Readers skip folders that begin with an underscore, so they never see a row twice. An interrupted
overwrite can leave the partition missing until it is rewritten. Concurrent writers are not
supported. Each partition is published atomically on file systems with atomic folder renames.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from anchorline.sources import files
from anchorline.sources.tables import small_table

_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A Parquet table at `path`, partitioned by an integer `column`."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._column = column

    def read(self, schema: StructType) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return small_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._path).select(schema.names)

    def replace(self, df: DataFrame, partition_values: Iterable[int | None]) -> None:
        """Overwrite the given partitions from `df`, clearing any that have no rows in it."""
        with self._staging() as staging_path:
            df.write.parquet(staging_path, partitionBy=self._column)
            for value in partition_values:
                self._move_in(staging_path, value)

    def replace_one(self, df: DataFrame, value: int) -> None:
        """Overwrite one partition with `df`, which must not include the partition column."""
        with self._staging() as staging_path:
            df.write.parquet(f"{staging_path}/{self._name(value)}")
            self._move_in(staging_path, value)

    def mark_complete(self, partition_values: Iterable[int | None]) -> None:
        """Write completion markers so later runs can skip these partitions."""
        for value in partition_values:
            files.publish_text(
                self._spark, f"{self._path}/_complete/{self._name(value)}", ""
            )

    def pending(self, partition_values: Iterable[int | None]) -> list[int | None]:
        """Return the partition values that have not been marked complete."""
        completed = set(files.list_names(self._spark, f"{self._path}/_complete"))
        return [
            value for value in partition_values if self._name(value) not in completed
        ]

    def _name(self, value: int | None) -> str:
        return f"{self._column}={_NULL_VALUE if value is None else value}"

    @contextmanager
    def _staging(self) -> Iterator[str]:
        staging_path = f"{self._path}/_staging/{uuid4().hex}"
        fs, hadoop_path = files.get_fs_and_path(self._spark, staging_path)
        try:
            yield staging_path
        finally:
            fs.delete(hadoop_path, True)

    def _move_in(self, staging_path: str, value: int | None) -> None:
        name = self._name(value)
        target_path = f"{self._path}/{name}"
        if files.exists(self._spark, target_path):
            files.move(
                self._spark, target_path, f"{self._path}/_earlier/{uuid4().hex}/{name}"
            )
        if files.exists(self._spark, f"{staging_path}/{name}"):
            files.move(self._spark, f"{staging_path}/{name}", target_path)

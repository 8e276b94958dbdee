"""Test helpers for comparing tables, simulating job failures and loading sample data."""

import math
import os
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from anchorline.sources import files
from anchorline.sources.tables import TABLE_SCHEMAS, table_path
from anchorline.sources.workspace import settings


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the samples in {scale}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(f"FROM {table_name}").fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as `sql` run in DuckDB."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order, counting duplicates. Only fractional floats get tolerance."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def count_table_scans(
    spark: SparkSession, table_name: str, action: Callable[[], object]
) -> int:
    """Count the file scans of a table triggered by `action`. A reused shuffle counts once."""
    converters = spark._jvm.scala.jdk.javaapi.CollectionConverters
    listener_bus = spark._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_execution_ids() -> set[int]:
        listener_bus.waitUntilEmpty()
        return {
            execution.executionId()
            for execution in converters.asJava(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        action()
    return sum(
        node.name().startswith("Scan") and f"/{table_name}.parquet" in node.desc()
        for execution_id in get_execution_ids() - previous_ids
        for node in converters.asJava(status_store.planGraph(execution_id).allNodes())
    )


def get_file_stats(directory: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every data or commit file under `directory`."""
    paths = (
        path
        for path in Path(directory).rglob("*")
        if path.suffix in (".parquet", ".json")
    )
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in paths}


@contextmanager
def stopped_before_commit(path_pattern: str = ""):
    """Interrupt a job after it writes data but before it publishes a matching commit file."""
    original_publish = files.publish_text

    def publish_or_raise(spark, path: str, text: str) -> None:
        if re.search(path_pattern, path):
            raise InterruptedError
        original_publish(spark, path, text)

    with mock.patch.object(files, "publish_text", publish_or_raise), pytest.raises(
        InterruptedError
    ):
        yield


def _normalize_and_sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_normalize_value, rows), key=_sort_key)


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if (
        isinstance(a, float)
        and isinstance(b, float)
        and not (a.is_integer() and b.is_integer())
    ):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b

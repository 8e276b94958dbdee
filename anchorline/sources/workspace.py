"""Temporary storage under the shared checkpoint directory, where it survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from anchorline.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors."""
    return f"{_get_shared_root(spark).rstrip('/')}/anchorline/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are deleted on application exit.

    This truncates the lineage and gives the optimizer accurate size statistics for later joins.
    """
    temp_path = new_temp_path(df.sparkSession, prefix)
    materialized_df = write_table(df, temp_path)
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, temp_path)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def temporary(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, for long-running applications."""
    temp_path = new_temp_path(df.sparkSession, prefix)
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, temp_path)
    materialized_df = write_table(df, temp_path)
    try:
        yield materialized_df
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch(prefix: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames, and delete all their files on context exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary(df, prefix))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the previous values on context exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="anchorline-")

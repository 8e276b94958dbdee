"""File utilities for any storage configured in Spark, using the Hadoop FileSystem API."""

import json
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_present(spark: SparkSession, *paths: str) -> None:
    """Raise `FileNotFoundError` if any path or glob pattern has no matches."""
    for path in paths:
        fs, hadoop_path = get_fs_and_path(spark, path)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"Input path does not exist: {path}")


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any path already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output path already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The path must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")


def record_or_validate_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Save a job's settings on its first run, and raise `ValueError` if they change later."""
    if not exists(spark, path):
        publish_text(spark, path, json.dumps(settings))
    elif (saved_settings := json.loads(read_text(spark, path))) != settings:
        raise ValueError(f"The job behind {path} was begun with {saved_settings}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder. The target must not already exist."""
    require_absent(spark, target)
    fs, target_path = get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

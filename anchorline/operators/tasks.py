"""Shuffle sizing that scales the task count with the input to bound per-task memory.

Adaptive query execution sizes tasks by compressed bytes and never splits an aggregation. That is
too coarse for rows that expand significantly after the shuffle, such as exploded id lists.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_IDS_SETTING = "spark.anchorline.idsPerTask"
DEFAULT_TASK_IDS = 3_000_000

# Approximate memory footprint of a row and its measures, in units of exploded ids.
_ROW_SIZE = 8


def estimate_task_count(spark: SparkSession, rows: int = 0, ids: int = 0) -> int:
    """Estimate how many tasks are needed for the given number of rows and exploded ids."""
    ids_per_task = int(spark.conf.get(TASK_IDS_SETTING, str(DEFAULT_TASK_IDS)))
    return max(math.ceil((rows * _ROW_SIZE + ids) / ids_per_task), 1)


def needs_more_tasks(spark: SparkSession, num_tasks: int) -> bool:
    """Return whether Spark's default shuffle sizing could use fewer than `num_tasks` tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def deal(rows: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by `keys` into `num_tasks` partitions, or let Spark choose for small inputs."""
    if needs_more_tasks(rows.sparkSession, num_tasks):
        return rows.repartition(num_tasks, *keys)
    return rows.repartition(*keys)

"""Arithmetic on integer day numbers, using 64 bits so that sentinel values cannot overflow."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor


def days_between(end_col: str, start_col: str) -> Column:
    """Return the number of days from `start_col` to `end_col`."""
    return col(end_col).cast("long") - col(start_col)


def period_index(day: Column, period_days: int) -> Column:
    """Return the period index of `day`. Period 0 starts on day 0; day -1 is in period -1."""
    return floor(day / period_days)

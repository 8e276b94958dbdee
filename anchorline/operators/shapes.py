"""Other shapes of a flat feature table, and comparing two of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    inline,
    lit,
    map_from_arrays,
    struct,
)

from anchorline.schemas import ANCHOR_KEY


def nest(table: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Pack each named group of columns into a struct, which `select("<name>.*")` expands."""
    structs = [struct(*columns).alias(name) for name, columns in groups.items()]
    packed = {column for columns in groups.values() for column in columns}
    return table.select(
        *[column for column in table.columns if column not in packed], *structs
    )


def as_map(table: DataFrame, names: Sequence[str], column: str = "result") -> DataFrame:
    """Replace the named columns by one map from name to value."""
    entries = map_from_arrays(lit(list(names)), array(*names))
    return table.withColumn(column, entries).drop(*names)


def differences(
    old: DataFrame, new: DataFrame, key: Sequence[str] = ANCHOR_KEY
) -> DataFrame:
    """One row per cell in which two feature tables differ.

    Both need the same columns and one row per non-null key. Where a key is missing from one
    table, its values there count as null.
    """
    if set(old.columns) != set(new.columns):
        raise ValueError(
            f"Columns in only one table: {sorted({*old.columns} ^ {*new.columns})}"
        )
    names = [column for column in old.columns if column not in key]
    before = old.select(*key, array(*names).alias("old_value"))
    after = new.select(*key, array(*names).alias("new_value"))
    return (
        before.join(after, list(key), "full")
        .filter("NOT old_value <=> new_value")
        .withColumn("feature_name", lit(names))
        .withColumn("old_value", coalesce("old_value", array()))
        .withColumn("new_value", coalesce("new_value", array()))
        .select(*key, inline(arrays_zip("feature_name", "old_value", "new_value")))
        .filter("NOT old_value <=> new_value")
    )

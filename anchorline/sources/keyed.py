"""Stored tables optimized for lookups and upserts of a few keys, regardless of table size.

Rows are sorted by a hash `bucket` of their key, so Parquet can skip row groups that contain none of
the requested buckets. The scanned rows then pass through a broadcast filter of bounded size. Only
the rows that pass are shuffled, never the full table.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from anchorline.sources.store import Changes, TableStore

NUM_BUCKETS = 1 << 12

# Lookup keys are hashed into this many slots, which caps the broadcast filter's row count.
_FILTER_SLOTS = 1 << 23


def hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("int")


def partition_by_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `bucket` column and repartition by it, splitting oversized buckets."""
    return df.withColumn("bucket", hash_bucket(keys)).hint("rebalance", "bucket")


def prune_by_keys(
    stored_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stored rows whose keys occur in `lookup_df`. May include false positives."""
    buckets = lookup_df.agg(collect_set(hash_bucket(keys))).first()[0]
    return apply_hash_filter(
        stored_df.filter(in_list_sql("bucket", buckets)), lookup_df, keys
    )


def apply_hash_filter(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    num_slots: int = _FILTER_SLOTS,
) -> DataFrame:
    """Keep rows whose keys share a hash slot with a key in `lookup_df`, without shuffling `df`."""
    slot = pmod(F.hash(*keys), lit(num_slots))
    lookup_slots = broadcast(lookup_df.select(slot.alias("wanted_slot")).distinct())
    return df.join(lookup_slots, slot == lookup_slots.wanted_slot, "semi")


def in_list_sql(column: str, values: Sequence[int]) -> str:
    """Build a SQL `IN` predicate for a list of integers, which may be long or empty."""
    return f"{column} IN ({', '.join(map(str, values))})" if values else "false"


class KeyedTable:
    """A merge-on-read `TableStore` table with primary key `keys` and lookup key `found_by`.

    An upsert writes only its own rows, which supersede older rows with the same keys. Updates are
    compacted after `compact_after` upserts, and the base table is rewritten only once the updates
    have at least as many rows as it does.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        found_by: Sequence[str] | None = None,
        compact_after: int = 32,
    ):
        self._store = store
        self._base = name
        self._updates = f"{name}_updates"
        self._keys = list(keys)
        self._found_by = list(found_by or keys)
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self._base in self._store

    def read(self) -> DataFrame:
        df = self._store.read(self._base)
        if self._updates in self._store:
            updates = self._newest(self._store.read(self._updates))
            df = self._without(df, updates).unionByName(updates)
        return df.drop("bucket", "version")

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows matching `lookup_df` on the lookup key. May include false positives."""
        base_df = self._store.read(self._base)
        if self._updates not in self._store:
            return prune_by_keys(base_df, lookup_df, self._found_by).drop(
                "bucket", "version"
            )
        versions = base_df.unionByName(self._store.read(self._updates))
        return self._newest(prune_by_keys(versions, lookup_df, self._found_by)).drop(
            "bucket", "version"
        )

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys are not in the table."""
        return self._without(df, self.find(df)) if self.exists() else df

    def upsert(self, changes: Changes, df: DataFrame) -> DataFrame:
        """Upsert rows with unique keys and return them as stored. Call at most once per commit."""
        if self._updates in self._store:
            if len(self._store.live_folders(self._updates)) >= self._compact_after:
                self._compact(changes)
        name = self._updates if self.exists() else self._base
        written_df = changes.append(name, self._laid_out(df, self._store.version + 1))
        return written_df.drop("bucket", "version")

    def _compact(self, changes: Changes) -> None:
        updates = self._store.read(self._updates)
        version = self._store.version
        if updates.count() < self._store.read(self._base).count():
            changes.replace(
                self._updates, self._laid_out(self._newest(updates), version)
            )
        else:
            changes.replace(self._base, self._laid_out(self.read(), version))
            changes.drop(self._updates)

    def _laid_out(self, df: DataFrame, version: int) -> DataFrame:
        bucketed_df = partition_by_bucket(
            df.withColumn("version", lit(version)), self._found_by
        )
        return bucketed_df.sortWithinPartitions("bucket", *self._keys)

    def _newest(self, versions: DataFrame) -> DataFrame:
        row_no = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("version"))
        )
        return versions.withColumn("age", row_no).filter("age = 1").drop("age")

    def _without(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        other_df = other_df.select(
            [col(key).alias(f"other_{key}") for key in self._keys]
        )
        keys_match = reduce(
            and_, (col(k).eqNullSafe(col(f"other_{k}")) for k in self._keys)
        )
        return df.join(other_df, keys_match, "left_anti")


class AppendOnlyTable(KeyedTable):
    """A `KeyedTable` that allows duplicate keys: new rows never supersede existing ones."""

    def read(self) -> DataFrame:
        df = self._store.read(self._base)
        if self._updates in self._store:
            df = df.unionByName(self._store.read(self._updates))
        return df.drop("bucket", "version")

    def append(self, changes: Changes, df: DataFrame) -> DataFrame:
        """Append rows and return them as stored. Call at most once per commit."""
        return self.upsert(changes, df)

    def _newest(self, versions: DataFrame) -> DataFrame:
        return versions

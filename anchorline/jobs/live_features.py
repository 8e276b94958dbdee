"""An incrementally updated feature table for fixed anchors. Sessions may arrive out of order.

PRE features are sums over a timeline, so new sessions are added to the stored values without
rereading old sessions. The only additional state is each ID's first-seen day: when an earlier
occurrence arrives late, the ID is counted on that day and retracted from the previous one.
First-seen state is stored as ID arrays per customer and day; an ID's earliest day takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from anchorline import schemas
from anchorline.jobs.deliveries import apply_new_deliveries
from anchorline.operators.features import (
    aggregate_daily_measures,
    filter_dated_sessions,
    read_features,
    split_relevant_sessions,
)
from anchorline.operators.measures import (
    DAY_RANGES,
    PAGES,
    ROWS,
    VIEWS,
    feature_grid,
    get_feature_names,
)
from anchorline.operators.sightings import find_first_seen_changes
from anchorline.operators.skew import SkewSplit, compute_customer_sizes
from anchorline.operators.timeline import distinct_anchors, union_by_name
from anchorline.schemas import ANCHOR_KEY
from anchorline.sources.keyed import AppendOnlyTable, KeyedTable
from anchorline.sources.store import Changes, TableStore
from anchorline.sources.tables import as_table
from anchorline.sources.workspace import scratch


class LiveFeatureTable:
    """Feature table with one row per distinct anchor. `updated` flags rows changed since creation.

    Each update is an atomic commit: after a failure, readers see either the old or the new table.
    Only affected anchors and first-seen records are written. See `KeyedTable` for `compact_after`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ranges: Sequence[int] = DAY_RANGES,
        compact_after: int = 32,
    ):
        self.store = TableStore(spark, path)
        self._ranges = list(ranges)
        if self.store.notes.get("ranges", self._ranges) != self._ranges:
            raise ValueError(
                f"{path} was created for the ranges {self.store.notes['ranges']}"
            )
        self._features = feature_grid(ranges)
        self._table = KeyedTable(
            self.store, "features", ANCHOR_KEY, ["cid"], compact_after
        )
        self._first_seen = AppendOnlyTable(
            self.store, "first_seen_lists", ["cid"], compact_after=compact_after
        )

    def exists(self) -> bool:
        return self._table.exists()

    def read(self) -> DataFrame:
        return self._table.read()

    def create(self, anchors: DataFrame, sessions: DataFrame | None = None) -> None:
        """Create the table for `anchors`, computing initial features from `sessions` if given."""
        if self.exists():
            raise FileExistsError(f"{self.store.path} already holds a feature table")
        spark = self.store.spark
        anchors = distinct_anchors(as_table(spark, anchors, schemas.EVENTS))
        sessions = as_table(
            spark, [] if sessions is None else sessions, schemas.SESSIONS
        )
        split = self._within_reach(sessions, anchors, known=sessions.limit(0))
        with self.store.commit(ranges=self._ranges) as changes:
            first_seen = self._remember(changes, find_first_seen_changes(split))
            new_ids = first_seen.groupBy("cid", "day").agg(
                expr("sum(size(sessionids)) new_ids")
            )
            timeline = union_by_name([_compute_daily_totals(split), new_ids])
            features = read_features(timeline, anchors, self._features, split.tasks)
            self._table.upsert(changes, features.withColumn("updated", lit(False)))

    def add_sessions(self, sessions: DataFrame, **metadata) -> None:
        """Update features with new sessions. `metadata` records progress in the same commit."""
        with self.store.commit(**metadata) as changes:
            self._absorb(
                changes, as_table(self.store.spark, sessions, schemas.SESSIONS)
            )

    def add_deliveries(self, deliveries: DataFrame) -> None:
        """Apply deliveries idempotently, skipping any `delivery_id` already processed."""
        apply_new_deliveries(self.store, deliveries, self._absorb)

    def _within_reach(
        self,
        sessions: DataFrame,
        anchors: DataFrame,
        known: DataFrame,
        customer_sizes: DataFrame | None = None,
    ) -> SkewSplit:
        """Return a skew split of sessions and `known` first-seen rows relevant to the anchors."""
        combined = union_by_name(
            [
                sessions.withColumn("known", lit(False)),
                known.withColumn("known", lit(True)),
            ]
        )
        return split_relevant_sessions(
            combined, self._features, anchors, customer_sizes
        )

    def _remember(self, changes: Changes, first_seen_updates: DataFrame) -> DataFrame:
        """Append the updates to the first-seen table and return the stored records."""
        first_seen = first_seen_updates.selectExpr(
            "cid", "int(day) AS sessiondate", "* EXCEPT (cid, day)"
        )
        return filter_dated_sessions(self._first_seen.append(changes, first_seen))

    def _absorb(self, changes: Changes, sessions: DataFrame) -> None:
        with scratch("feature-update") as materialize:
            # Every scan of a micro-batch decodes the ID arrays, even if it needs only `cid`.
            customer_sizes = materialize(
                compute_customer_sizes(filter_dated_sessions(sessions))
            )
            anchors = materialize(self._table.find(customer_sizes))
            known = self._first_seen.find(anchors)
            split = self._within_reach(
                sessions, anchors, known, _merge_customer_sizes(customer_sizes, known)
            )
            first_seen_updates = find_first_seen_changes(split)
            if "former_day" in known.columns:
                first_seen_updates = self._remember(changes, first_seen_updates)
            else:
                # The updates cannot be read back from a store created without `former_day`.
                first_seen_updates = materialize(first_seen_updates)
                self._remember(changes, first_seen_updates.drop("former_day"))
            timeline = union_by_name(
                [
                    _compute_daily_totals(split),
                    _compute_new_id_deltas(first_seen_updates),
                ]
            )
            self._table.upsert(changes, self._raised(anchors, timeline, split.tasks))

    def _raised(
        self, anchors: DataFrame, timeline: DataFrame, num_tasks: int
    ) -> DataFrame:
        """Return the stored rows affected by the timeline, with its feature deltas applied."""
        deltas = read_features(timeline, anchors, self._features, num_tasks)
        deltas = deltas.filter(f"`PRE_{max(self._ranges)}_ROW_COUNT` > 0")
        sum_exprs = [
            f"old.`{name}` + gain.`{name}` AS `{name}`"
            for name in get_feature_names(self._features)
        ]
        joined = anchors.alias("old").join(deltas.alias("gain"), ANCHOR_KEY)
        return joined.selectExpr(*ANCHOR_KEY, *sum_exprs, "true AS updated")


def _merge_customer_sizes(customer_sizes: DataFrame, known: DataFrame) -> DataFrame:
    """Add the row and ID counts of the `known` first-seen records to `customer_sizes`."""
    combined = union_by_name(
        [
            customer_sizes,
            known.selectExpr("cid", "1 AS rows", "size(sessionids) AS ids"),
        ]
    )
    return combined.groupBy("cid").agg(
        F.sum("rows").alias("rows"), F.sum("ids").alias("ids")
    )


def _compute_daily_totals(split: SkewSplit) -> DataFrame:
    dfs = [df for df, _ in split] if split.whole is None else [split.whole]
    return union_by_name(
        aggregate_daily_measures(df.filter("NOT known"), [PAGES, VIEWS, ROWS])
        for df in dfs
    )


def _compute_new_id_deltas(first_seen_updates: DataFrame) -> DataFrame:
    """Compute the net change in `new_ids` per customer and day from first-seen updates."""
    return (
        first_seen_updates.withColumn("ids", size("sessionids"))
        .selectExpr("cid", "stack(2, day, ids, former_day, -ids) AS (day, change)")
        .filter("day IS NOT NULL")
        .groupBy("cid", "day")
        .agg(F.sum("change").alias("new_ids"))
    )

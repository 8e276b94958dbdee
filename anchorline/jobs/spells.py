"""Incrementally maintain per-customer activity spells from sessions that may arrive out of order.

A spell is a period of activity that ends at a long inactivity gap. The end of a spell (lapse) and
the start of the next (reactivation) are both useful anchors for churn features.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
)

from anchorline.sources.keyed import KeyedTable
from anchorline.sources.store import TableStore
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import temporary

_COUNT_COLUMNS = ["row_count", "page_count", "view_count"]
_SCHEMA = """cid bigint, spells array<struct<
    days: array<int>, row_count: bigint, page_count: bigint, view_count: bigint>>"""


class ActivitySpellTable:
    """Table of activity spells whose consecutive active days are at most `max_pause` days apart.

    Each customer is stored as one row, bounded in size by the number of calendar days, and upserts
    replace the whole row. A late-arriving session can therefore start a spell, extend one or merge
    two without leaving stale spells behind.
    """

    def __init__(self, spark: SparkSession, path: str, max_pause: int = 28):
        self.store = TableStore(spark, path)
        if self.store.notes.get("max_pause", max_pause) != max_pause:
            raise ValueError(
                f"{path} was begun with max_pause={self.store.notes['max_pause']}"
            )
        self._max_pause = max_pause
        self._customers = KeyedTable(self.store, "spells", ["cid"])

    def read(self) -> DataFrame:
        """Return one row per spell, with `days_away` since the previous spell ended, if any."""
        table = self._customers
        stored_df = (
            table.read()
            if table.exists()
            else small_table(self.store.spark, [], _SCHEMA)
        )
        spell_expr = """struct(
            int(array_min(s.days)) AS first_day, int(array_max(s.days)) AS last_day,
            bigint(size(s.days)) AS active_days, s.row_count, s.page_count, s.view_count,
            bigint(array_min(s.days)) - array_max(get(spells, i - 1).days) AS days_away)"""
        return stored_df.selectExpr(
            "cid", f"inline(transform(spells, (s, i) -> {spell_expr}))"
        )

    def add_sessions(self, sessions: DataFrame, **notes) -> None:
        """Merge new sessions into the stored spells and commit `notes` as metadata.

        Rows with a null customer ID or session date are dropped.
        """
        daily_df = (
            sessions.dropna(subset=["cid", "sessiondate"])
            .groupBy(
                expr("bigint(cid) AS cid"), expr("array(int(sessiondate)) AS days")
            )
            .agg(
                count("*").alias("row_count"),
                expr("coalesce(sum(pagecount), 0) AS page_count"),
                expr("coalesce(sum(viewcount), 0) AS view_count"),
            )
        )
        with temporary(daily_df, "active-days") as spells_df:
            if self._customers.exists():
                existing_df = self._customers.find(spells_df).join(
                    spells_df, "cid", "semi"
                )
                spells_df = spells_df.unionByName(
                    existing_df.selectExpr("cid", "inline(spells)")
                )
            with self.store.commit(max_pause=self._max_pause, **notes) as changes:
                self._customers.upsert(
                    changes, _merge_spells(spells_df, self._max_pause)
                )


def _merge_spells(spells_df: DataFrame, max_pause: int) -> DataFrame:
    """Merge spells that overlap or are at most `max_pause` days apart into one row per customer."""
    window = Window.partitionBy("cid").orderBy(array_min("days"))
    prev_end = F.max(array_max("days")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        spells_df.withColumn("pause", array_min("days").cast("long") - prev_end)
        .withColumn("spell", count_if(col("pause") > max_pause).over(window))
        .groupBy("cid", "spell")
        .agg(
            expr("sort_array(array_distinct(flatten(collect_list(days)))) AS days"),
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
        )
    )
    sorted_spells = sort_array(collect_list(struct("days", *_COUNT_COLUMNS)))
    return merged_df.groupBy("cid").agg(sorted_spells.alias("spells"))

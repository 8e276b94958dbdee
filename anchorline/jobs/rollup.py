"""A daily rollup of customer activity with incremental merges of late-arriving sessions.

Sums are additive but distinct counts are not, so the store also tracks the IDs seen on each day
and counts a late ID only if it is new for that day. IDs are shuffled and stored as arrays, and a
day may have several disjoint arrays. Previously processed sessions are never reread.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from anchorline import schemas
from anchorline.jobs.deliveries import apply_new_deliveries
from anchorline.operators.id_lists import pack_ids
from anchorline.operators.skew import split_by_skew
from anchorline.operators.timeline import union_by_name
from anchorline.sources.keyed import AppendOnlyTable, KeyedTable
from anchorline.sources.store import Changes, TableStore
from anchorline.sources.tables import as_table

_KEY_COLUMNS = ["cid", "sessiondate"]
_METRIC_COLUMNS = ["distinct_ids", "page_count", "view_count", "row_count"]


def create_rollup(sessions: DataFrame, path: str) -> DataFrame:
    """Write the daily rollup of `sessions` to a new path and return it."""
    store = TableStore(sessions.sparkSession, path)
    daily_table, id_table = _open_tables(store)
    if daily_table.exists():
        raise FileExistsError(f"{path} already holds a daily table")
    sessions = as_table(store.spark, sessions, schemas.SESSIONS).dropna(
        subset=_KEY_COLUMNS
    )
    with store.commit() as changes:
        new_ids = id_table.append(
            changes, _find_new_session_ids(sessions, known=sessions.limit(0))
        )
        metrics = _aggregate_daily_metrics(sessions, new_ids)
        daily_table.upsert(changes, metrics.withColumn("merge_action", lit("kept")))
    return daily_table.read()


def merge_deliveries(deliveries: DataFrame, path: str) -> DataFrame:
    """Idempotently merge new deliveries into the daily rollup and return it.

    Only the affected days are written. `merge_action` records whether a row was unchanged (`kept`),
    `updated` or `inserted` by late-arriving data.
    """
    store = TableStore(deliveries.sparkSession, path)
    daily_table, id_table = _open_tables(store)
    if not daily_table.exists():
        raise FileNotFoundError(f"{path} holds no daily table")

    def merge(changes: Changes, new_deliveries: DataFrame) -> None:
        late_rows = new_deliveries.dropna(subset=_KEY_COLUMNS)
        deltas = _aggregate_daily_metrics(
            late_rows,
            id_table.append(
                changes, _find_new_session_ids(late_rows, id_table.find(late_rows))
            ),
        )
        joined = deltas.alias("gain").join(
            daily_table.find(late_rows).alias("old"), _KEY_COLUMNS, "left"
        )
        merged = joined.selectExpr(
            *_KEY_COLUMNS,
            *[
                f"gain.{name} + coalesce(old.{name}, 0) AS {name}"
                for name in _METRIC_COLUMNS
            ],
            "if(merge_action != 'inserted', 'updated', 'inserted') AS merge_action",
        )
        daily_table.upsert(changes, merged)

    apply_new_deliveries(store, deliveries, merge)
    return daily_table.read()


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    daily_table, _ = _open_tables(TableStore(spark, path))
    return daily_table.read()


def _open_tables(store: TableStore) -> tuple[KeyedTable, AppendOnlyTable]:
    return KeyedTable(store, "daily", _KEY_COLUMNS), AppendOnlyTable(
        store, "daily_id_lists", _KEY_COLUMNS
    )


def _find_new_session_ids(sessions: DataFrame, known: DataFrame) -> DataFrame:
    """Return arrays of distinct `sessionids` per customer and day, minus that day's `known` IDs."""
    id_arrays = union_by_name(
        df.select(*_KEY_COLUMNS, "sessionids", lit(is_known).alias("known"))
        for df, is_known in ((sessions, False), (known, True))
    )
    split = split_by_skew(id_arrays)

    def deduplicate_arrays(df: DataFrame) -> DataFrame:
        ids_sql = "flatten(collect_list(sessionids) FILTER (WHERE {}))".format
        new_ids = expr(
            f"array_except({ids_sql('NOT known')}, {ids_sql('known')}) AS sessionids"
        )
        return df.groupBy(_KEY_COLUMNS).agg(new_ids).filter("size(sessionids) > 0")

    def deduplicate_exploded(df: DataFrame) -> DataFrame:
        exploded = df.selectExpr(
            *_KEY_COLUMNS, "known", "explode(sessionids) AS session_id"
        )
        distinct_ids = exploded.groupBy(*_KEY_COLUMNS, "session_id").agg(
            expr("any(known) AS known")
        )
        return pack_ids(distinct_ids.filter("NOT known"), _KEY_COLUMNS, split.tasks)

    return union_by_name(
        deduplicate_exploded(df) if is_skewed else deduplicate_arrays(df)
        for df, is_skewed in split
    )


def _aggregate_daily_metrics(sessions: DataFrame, id_arrays: DataFrame) -> DataFrame:
    metric_exprs = [
        "pagecount AS page_count",
        "viewcount AS view_count",
        "1 AS row_count",
    ]
    id_counts = id_arrays.selectExpr(*_KEY_COLUMNS, "size(sessionids) AS distinct_ids")
    combined = union_by_name(
        [sessions.selectExpr(*_KEY_COLUMNS, *metric_exprs), id_counts]
    )
    return combined.groupBy(_KEY_COLUMNS).agg(
        *[expr(f"coalesce(sum({n}), 0) AS {n}") for n in _METRIC_COLUMNS]
    )

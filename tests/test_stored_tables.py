"""Jobs that maintain a table are safe to interrupt and rerun, and write incrementally."""

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from anchorline import schemas
from anchorline.jobs import backfill, rollup, snapshots
from anchorline.jobs.history_store import (
    filter_history_for_anchors,
    serve_features,
    write_history,
)
from anchorline.jobs.live_features import LiveFeatureTable
from anchorline.jobs.new_anchors import append_new_anchors
from anchorline.plans.stored_tables import MERGED_ROLLUP_SQL, UPDATED_FEATURES_SQL
from anchorline.sources import files
from anchorline.sources.store import TableStore
from anchorline.sources.tables import as_table
from tests import brute_force
from tests.odd_tables import ANCHORS, DELIVERIES, SESSIONS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_stats,
    count_table_scans,
    stopped_before_commit,
)


def assert_matches_parquet(result, path: str) -> None:
    """Assert that reading `path` as plain Parquet matches the job's result."""
    parquet_df = result.sparkSession.read.parquet(path)
    assert sorted(parquet_df.columns) == sorted(result.columns)
    assert_same_rows(parquet_df.select(result.columns), result)
    assert pq.read_table(path, partitioning=None).num_rows == result.count()


def count_parquet_rows(path: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet")
    )


def test_stored_history_serves_arbitrary_ranges(spark, anchors, sessions, out):
    write_history(sessions, out)
    actual = serve_features(anchors, spark.read.parquet(out), [-8, 1000])
    assert_same_rows(actual, brute_force.features(ANCHORS, SESSIONS, ranges=[-8, 1000]))


def test_small_batch_prunes_history_partitions(spark, sessions, out, capsys):
    history = write_history(sessions, out)
    rows = [(1, 19_700)]
    target_shard = f"shard={history.filter('cid = 1').first().shard}"
    other_shard_files = [
        path
        for path in Path(out).rglob("*.parquet")
        if path.parent.name != target_shard
    ]
    for path in other_shard_files:
        path.write_text("deliberately corrupted for the test")
    batch = as_table(spark, rows, schemas.EVENTS)
    assert other_shard_files
    assert_same_rows(
        serve_features(batch, history), brute_force.features(rows, SESSIONS)
    )
    filter_history_for_anchors(batch, history, 7).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(day,19707)" in plan and "EqualTo(bucket," in plan


def test_snapshot_rerun_overwrites_only_requested_days(spark, sessions, out):
    first = snapshots.write_snapshots(
        sessions, [19_600, 19_700, 19_800], out, [28]
    ).collect()
    stats_before = get_file_stats(f"{out}/snapshot_day=19600")
    corrected = as_table(spark, [(7, 19_699, [1, 2], 3, 4)], schemas.SESSIONS)
    second = snapshots.write_snapshots(corrected, [19_700, 19_800], out, [28])

    unchanged_rows = [row for row in first if row.snapshot_day == 19_600]
    assert len({row.snapshot_day for row in first}) == 3
    assert_same_rows(second, [*unchanged_rows, (7, 19_700, 2, 3, 4, 1)])
    assert_matches_parquet(second, out)
    assert get_file_stats(f"{out}/snapshot_day=19600") == stats_before
    archived = pq.read_table(f"{out}/_earlier", partitioning=None)
    assert archived.num_rows == len(first) - len(unchanged_rows)


def test_backfill_resumes_after_partially_written_period(spark, sessions, out):
    rows = [(1, 19_700), (1, 19_700), (1, -1), (1, None)]
    anchors = as_table(spark, rows, schemas.EVENTS)
    partial_result = backfill.backfill(
        anchors, sessions, out, [7], history_steps=1, back_to_day=0
    )
    assert partial_result.count() == 2
    completed_period_stats = get_file_stats(f"{out}/period_no=53")
    with stopped_before_commit():
        backfill.backfill(anchors, sessions, out, [7])
    assert files.list_names(spark, f"{out}/_complete") == ["period_no=53"]

    result = backfill.backfill(anchors, sessions.limit(0), out, [7])
    assert_same_rows(
        result.drop("period_no"), brute_force.features(rows, SESSIONS, ranges=[7])
    )
    assert_same_rows(result.select("period_no"), [(53,), (53,), (-1,), (None,)])
    assert_matches_parquet(result, out)
    assert get_file_stats(f"{out}/period_no=53") == completed_period_stats

    final_stats = get_file_stats(out)
    backfill.backfill(anchors, sessions, out, [7])
    assert get_file_stats(out) == final_stats
    with pytest.raises(ValueError, match="was begun with"):
        backfill.backfill(anchors, sessions, out, [7], period_days=30)


def test_backfill_reuses_completed_history_shards(spark, anchors, sessions, out):
    options = {"history_steps": 2, "periods_per_commit": 20}
    with stopped_before_commit("shard=8"):
        backfill.backfill(anchors, sessions, out, [7], **options)
    (history_dir,) = Path(out, "_history").iterdir()
    completed_shard_stats = {
        n: get_file_stats(history_dir / f"shard={n}") for n in range(8)
    }

    result = backfill.backfill(anchors, sessions, out, [7], **options)
    assert_same_rows(
        result.drop("period_no"), brute_force.features(ANCHORS, SESSIONS, ranges=[7])
    )
    assert any(completed_shard_stats.values())
    assert {
        n: get_file_stats(history_dir / f"shard={n}") for n in range(8)
    } == completed_shard_stats
    assert set(pq.read_table(history_dir)["cid"].to_pylist()) <= {
        cid for cid, _ in ANCHORS
    }


def test_appending_anchors_preserves_existing_results(spark, sessions, out):
    initial_anchors, all_anchors = (
        as_table(spark, rows, schemas.EVENTS) for rows in ([(1, 19_700)], ANCHORS)
    )
    first = append_new_anchors(initial_anchors, sessions, out, 1).collect()
    stats_before = get_file_stats(out)
    second = append_new_anchors(all_anchors, sessions.limit(0), out, 2)
    assert_same_rows(second.filter("run_no = 1"), first)
    assert_same_rows(second.select(schemas.ANCHOR_KEY), brute_force.distinct(ANCHORS))
    stats_after = get_file_stats(out)
    unreadable_sessions = sessions.filter("assert_true(cid IS NULL) IS NULL")
    assert_same_rows(
        append_new_anchors(all_anchors, unreadable_sessions, out, 3), second
    )
    assert (
        stats_before.items() < stats_after.items()
        and get_file_stats(out) == stats_after
    )


def test_deliveries_are_applied_exactly_once_across_failures_and_retries(
    spark, odd_dir, anchors, sessions, deliveries, out
):
    def open_table():
        return LiveFeatureTable(spark, out, compact_after=1)

    open_table().create(anchors, sessions)
    open_table().add_deliveries(deliveries.filter("delivery_id < 60"))
    committed_rows = open_table().read().collect()
    with stopped_before_commit():
        open_table().add_deliveries(deliveries)
    assert_same_rows(open_table().read(), committed_rows)

    open_table().add_deliveries(deliveries)
    assert_matches_sql(open_table().read(), UPDATED_FEATURES_SQL, odd_dir)
    stats_after_merge = get_file_stats(out)
    open_table().add_deliveries(deliveries)
    assert get_file_stats(out) == stats_after_merge
    with pytest.raises(FileExistsError):
        open_table().create(anchors, sessions)


def test_late_sessions_across_years_rewrite_only_affected_anchors(spark, out):
    anchors = [(cid, day) for cid in range(50) for day in (0, 500, 1000)]
    initial = [(cid, 900, [5, 6], 1, 1) for cid in range(50)]
    late = [
        (1, 507, [5], 2, 3),
        (2, 7, [7], 1, 1),
        (3, 1007, [6], 1, 1),
        (4, 1008, [8], 1, 1),
    ]
    table = LiveFeatureTable(spark, out, [7])
    table.create(
        as_table(spark, anchors, schemas.EVENTS),
        as_table(spark, initial, schemas.SESSIONS),
    )
    stats_before = get_file_stats(out)
    table.add_sessions(as_table(spark, late, schemas.SESSIONS))

    expected = brute_force.features(anchors, initial + late, ranges=[7])
    assert_same_rows(table.read().drop("updated"), expected)
    affected_anchors = [(1, 500), (1, 1000), (2, 0), (2, 500), (2, 1000), (3, 1000)]
    assert_same_rows(
        table.read().filter("updated").select(schemas.ANCHOR_KEY), affected_anchors
    )
    new_files = [
        path
        for path in get_file_stats(out).keys() - stats_before
        if path.suffix == ".parquet"
    ]
    num_first_seen_changes = 2
    assert (
        sum(pq.read_metadata(path).num_rows for path in new_files)
        == len(affected_anchors) + num_first_seen_changes
    )


def test_first_seen_ids_are_stored_as_arrays_and_can_be_backdated_twice(
    spark, skewed, out
):
    anchors = [(cid, day) for cid in (1, 2) for day in (0, 100, 200)]
    initial = [
        (1, 200, [*range(4000), None], 1, 1),
        (2, 200, [*range(1000), None], 1, 1),
    ]
    first_batch = [(cid, 100, [5, None, -1, -1], 1, 1) for cid in (1, 2)]
    second_batch = [
        (cid, day, ids, 1, 1)
        for cid in (1, 2)
        for day, ids in ((0, [None, 6]), (150, [5]))
    ]
    table = LiveFeatureTable(spark, out, [7])
    table.create(
        as_table(spark, anchors, schemas.EVENTS),
        as_table(spark, initial, schemas.SESSIONS),
    )
    for rows in (first_batch, second_batch):
        table.add_sessions(as_table(spark, rows, schemas.SESSIONS))
    expected = brute_force.features(
        anchors, initial + first_batch + second_batch, ranges=[7]
    )
    assert_same_rows(table.read().drop("updated"), expected)
    assert count_parquet_rows(out) < 30


def test_initial_load_scans_once_for_heavy_customer_session_ids(
    spark, odd_dir, anchors, sessions, deliveries, skewed, large, out
):
    table = LiveFeatureTable(spark, out)
    assert (
        count_table_scans(
            spark, "customer_sessions", lambda: table.create(anchors, sessions)
        )
        == 4
    )
    table.add_deliveries(deliveries)
    assert_matches_sql(table.read(), UPDATED_FEATURES_SQL, odd_dir)


def test_add_sessions_handles_empty_batches_null_keys_and_missing_ids(
    spark, skewed, out
):
    anchors = [(1, 0), (1, 0), (1, 100), (2, 0), (3, 0), (None, 0), (4, None)]
    unmatched_rows = [(None, 0, [1], 1, 1), (3, None, [1], 1, 1), (4, 0, [1], 1, 1)]
    edge_case_rows = (
        [(1, 50, None, 2, None), (1, 0, [], None, 3)] * 20
        + [(2, 7, [], 1, 1)] * 2
        + unmatched_rows
    )
    table = LiveFeatureTable(spark, out, [7])
    table.create(as_table(spark, anchors, schemas.EVENTS))
    for rows in ([], edge_case_rows):
        table.add_sessions(as_table(spark, rows, schemas.SESSIONS))
    updated_rows = [
        (1, 0, 0, 0, 60, 20, True),
        (1, 100, 0, 40, 60, 40, True),
        (2, 0, 0, 2, 2, 2, True),
    ]
    assert_same_rows(table.read(), [*updated_rows, (3, 0, 0, 0, 0, 0, False)])


def test_first_seen_rows_without_former_day_column_can_be_backdated(spark, out):
    anchors = [(1, 0), (1, 100)]
    initial = [(1, 100, [5, 6], 1, 1)]
    late = [(1, 0, [5, 7], 1, 1)]
    table = LiveFeatureTable(spark, out, [7])
    table.create(
        as_table(spark, anchors, schemas.EVENTS),
        as_table(spark, initial, schemas.SESSIONS),
    )
    first_seen = table.store.read("first_seen_lists").select(
        "cid", "sessiondate", "sessionids"
    )
    with table.store.commit() as txn:
        txn.replace(
            "first_seen_lists", table.store.read("first_seen_lists").drop("former_day")
        )
    table.add_sessions(as_table(spark, late, schemas.SESSIONS))
    assert_same_rows(
        table.read(), [(1, 0, 2, 1, 1, 1, True), (1, 100, 3, 2, 2, 2, True)]
    )
    updates = table.store.read("first_seen_lists_updates")
    assert updates.drop("bucket", "version").dtypes == first_seen.dtypes


def test_incremental_rollup_matches_full_rebuild(
    spark, odd_dir, sessions, deliveries, out
):
    rollup.create_rollup(sessions, out)
    committed_rows = rollup.merge_deliveries(
        deliveries.filter("delivery_id < 60"), out
    ).collect()
    with stopped_before_commit():
        rollup.merge_deliveries(deliveries, out)
    assert_same_rows(rollup.read_rollup(spark, out), committed_rows)

    result = rollup.merge_deliveries(deliveries, out)
    assert_matches_sql(result, MERGED_ROLLUP_SQL, odd_dir)
    rows_by_key = defaultdict(list)
    for row in [*SESSIONS, *{row[0]: row[2:] for row in DELIVERIES}.values()]:
        rows_by_key[row[:2]].append(row)
    rebuilt = [
        (*key, *brute_force.compute_measures(rows))
        for key, rows in rows_by_key.items()
        if None not in key
    ]
    assert_same_rows(result.drop("merge_action"), rebuilt)
    stats_after_merge = get_file_stats(out)
    rollup.merge_deliveries(deliveries, out)
    assert get_file_stats(out) == stats_after_merge


def test_rollup_merge_writes_only_changed_days(spark, out):
    initial = [(1, 10, [5, None], 1, 2), (1, 11, [6], 1, 1), (2, 10, [6], 1, 1)]
    late = [(1, 99, 1, 10, [5, 6, None], 10, None), (2, 99, 1, 12, None, None, 3)] * 2
    rollup.create_rollup(as_table(spark, initial, schemas.SESSIONS), out)
    result = rollup.merge_deliveries(as_table(spark, late, schemas.DELIVERIES), out)
    changed = [(1, 10, 3, 11, 2, 2, "updated"), (1, 12, 0, 0, 3, 1, "inserted")]
    assert_same_rows(
        result, [*changed, (1, 11, 1, 1, 1, 1, "kept"), (2, 10, 1, 1, 1, 1, "kept")]
    )
    assert_same_rows(
        TableStore(spark, out).read("daily_updates").select(result.columns), changed
    )


def test_rollup_stores_ids_as_arrays_for_regular_and_heavy_customers(
    spark, skewed, out
):
    initial = [(1, 10, [*range(4000), None], 1, 1), (2, 10, [*range(1000), 5], 1, 1)]
    late = [(cid, 99, cid, 10, [5, None, -1, -1], 1, 1) for cid in (1, 2)]
    rollup.create_rollup(as_table(spark, initial, schemas.SESSIONS), out)
    result = rollup.merge_deliveries(as_table(spark, late, schemas.DELIVERIES), out)
    assert_same_rows(
        result, [(1, 10, 4002, 2, 2, 2, "updated"), (2, 10, 1002, 2, 2, 2, "updated")]
    )
    assert count_parquet_rows(out) == 10

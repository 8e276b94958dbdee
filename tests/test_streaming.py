"""Test streaming jobs on two batches of edge-case rows, with a restart between them and a replay."""

from collections import defaultdict
from pathlib import Path

import pytest

from anchorline.jobs.history_store import write_history
from anchorline.jobs.live_features import LiveFeatureTable
from anchorline.jobs.spells import ActivitySpellTable
from anchorline.sources.store import TableStore
from anchorline.sources.tables import TABLE_SCHEMAS
from anchorline.sources.workspace import settings
from anchorline.streaming import activity, features, ingest
from tests import brute_force
from tests.brute_force import SESSION_FIELDS
from tests.odd_tables import ANCHORS, DELIVERIES, SESSIONS, TABLES, write_parquet_table
from tests.support import assert_same_rows


class StreamingSourceDir:
    """A streaming source directory that receives half of a table's rows per batch."""

    def __init__(self, spark, folder: Path, table_name: str):
        self.folder = folder / table_name
        self.table = table_name
        self.folder.mkdir()
        self.stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
            str(self.folder)
        )

    def land(self, batch_index: int) -> None:
        rows = TABLES[self.table][batch_index::2]
        staging_path = self.folder / "_incomplete"
        if self.table.endswith("_lines"):
            staging_path.write_text(
                "".join(f"{line}\n" for *_, line in rows), encoding="utf-8"
            )
        else:
            write_parquet_table(self.table, rows, staging_path)
        staging_path.rename(self.folder / f"wave-{batch_index}")


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table_name: StreamingSourceDir(spark, tmp_path, table_name)


def run_with_crash_recovery(
    start_query, out: str, *sources: StreamingSourceDir
) -> None:
    for batch_index in (0, 1):
        for source in sources:
            source.land(batch_index)
        start_query().awaitTermination()
    # Simulate a crash after the last batch was written but before Spark checkpointed its commit.
    for commit_file in ("1", ".1.crc"):
        Path(out, "_checkpoint", "commits", commit_file).unlink()
    replay_query = start_query()
    replay_query.awaitTermination()
    assert replay_query.recentProgress[0]["batchId"] == 1


def test_lines_are_ingested_exactly_once(spark, inbox, out):
    source = inbox("session_lines")
    run_with_crash_recovery(
        lambda: ingest.ingest_arriving_files(spark, str(source.folder), out),
        out,
        source,
    )
    ingested = ingest.read_intake(spark, out)
    lines = [line for *_, line in TABLES["session_lines"]]
    assert_same_rows(
        ingested.accepted(), brute_force.parse_records(lines, SESSION_FIELDS, ["ok"])
    )
    classified = [
        (line, brute_force.classify_line(line, SESSION_FIELDS)[0]) for line in lines
    ]
    rejected = [row for row in classified if row[1] not in ("ok", "blank")]
    assert_same_rows(ingested.quarantined().drop("file_name"), rejected)


def test_deliveries_are_deduplicated(spark, inbox, out):
    source = inbox("late_sessions")
    run_with_crash_recovery(
        lambda: ingest.deduplicate_deliveries(source.stream, out), out, source
    )
    unique = {row[0]: row for row in DELIVERIES}.values()
    expected = [(*row, None if row[3] is None else row[1] - row[3]) for row in unique]
    assert_same_rows(spark.read.parquet(out), expected)
    assert "RocksDB" in Path(out, "_checkpoint", "offsets", "0").read_text()


def test_features_are_updated_from_session_stream(spark, inbox, anchors, out):
    source = inbox("customer_sessions")
    run_with_crash_recovery(
        lambda: features.update_from_sessions(source.stream, anchors, out), out, source
    )
    expected = brute_force.features(brute_force.distinct(ANCHORS), SESSIONS)
    assert_same_rows(LiveFeatureTable(spark, out).read().drop("updated"), expected)


def test_skewed_batch_is_not_rescanned_by_every_step(
    spark, inbox, anchors, skewed, large, out
):
    source = inbox("customer_sessions")
    for batch_index in (0, 1):
        source.land(batch_index)
        query = features.update_from_sessions(source.stream, anchors, out)
        query.awaitTermination()
        assert query.recentProgress[0]["numInputRows"] == 4 * len(
            SESSIONS[batch_index::2]
        )
    expected = brute_force.features(brute_force.distinct(ANCHORS), SESSIONS)
    assert_same_rows(LiveFeatureTable(spark, out).read().drop("updated"), expected)


def test_features_are_zero_before_any_session_arrives(spark, inbox, anchors, out):
    source = inbox("customer_sessions")
    features.update_from_sessions(source.stream, anchors, out).awaitTermination()
    expected = brute_force.features(brute_force.distinct(ANCHORS), [])
    assert_same_rows(LiveFeatureTable(spark, out).read().drop("updated"), expected)


def test_features_are_served_for_anchor_stream(spark, inbox, sessions, tmp_path, out):
    source = inbox("anchor_events")
    history = write_history(sessions, str(tmp_path / "history"))
    run_with_crash_recovery(
        lambda: features.serve_arriving_anchors(source.stream, history, out),
        out,
        source,
    )
    actual = spark.read.parquet(out).drop("batch_id")
    assert_same_rows(actual, brute_force.features(ANCHORS, SESSIONS))


def test_weekly_totals_include_late_rows(spark, inbox, out):
    source = inbox("customer_sessions")
    run_with_crash_recovery(
        lambda: activity.track_weekly_totals(source.stream, out), out, source
    )
    rows_by_week = defaultdict(list)
    for row in SESSIONS:
        if row[1] is not None:
            rows_by_week[row[1] // 7 * 7].append(row)
    expected = []
    for week_start, rows in rows_by_week.items():
        _, pages, views, count = brute_force.compute_measures(rows)
        expected.append(
            (week_start, len({row[0] for row in rows} - {None}), count, pages, views)
        )
    assert_same_rows(TableStore(spark, out).read(activity.WEEKS_TABLE), expected)


def test_stream_stream_join_is_independent_of_arrival_order(
    spark, inbox, sessions, skewed, out
):
    sources = inbox("anchor_events"), inbox("customer_sessions")
    streams = [source.stream for source in sources]
    # Only the first run has the history to detect heavy customers, so restarts must reuse its salts.
    histories = iter([sessions, sessions.limit(0), sessions.limit(0)])
    run_with_crash_recovery(
        lambda: activity.match_sessions_to_anchors(*streams, next(histories), out),
        out,
        *sources,
    )
    expected = [
        (*anchor, day, day - anchor[1], day - anchor[1] <= 5, pages, views)
        for anchor in ANCHORS
        for _, day, _, pages, views in brute_force.matching_sessions(
            anchor, SESSIONS, lambda gap: 0 <= gap <= 15
        )
    ]
    assert_same_rows(spark.read.parquet(out), expected)


@pytest.mark.parametrize("partitions", [3, 12])
def test_hot_key_salting_scales_with_shuffle_partitions(
    spark, inbox, sessions, skewed, out, partitions
):
    anchor_source = inbox("anchor_events")
    session_source = inbox("customer_sessions")
    rows = [(1, 19_700, None, pages, 1) for pages in range(1200)]
    write_parquet_table(session_source.table, rows, session_source.folder / "burst")
    write_parquet_table(
        anchor_source.table,
        [(cid, 19_690) for cid in (1, 10, 11, 12)],
        anchor_source.folder / "all",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        query = activity.match_sessions_to_anchors(
            anchor_source.stream, session_source.stream, sessions, out
        )
        query.awaitTermination()

    rows_per_task = (
        spark.read.parquet(out).groupBy("_metadata.file_name").count().collect()
    )
    assert sum(count for _, count in rows_per_task) == len(rows)
    assert max(count for _, count in rows_per_task) < 2.5 * len(rows) / partitions
    num_anchor_state_rows = query.recentProgress[0]["stateOperators"][0][
        "numRowsTotal"
    ] - len(rows)
    assert num_anchor_state_rows == 4 * partitions + 3


def test_late_rows_create_extend_and_merge_activity_spells(spark, inbox, out):
    source = inbox("customer_sessions")
    assert ActivitySpellTable(spark, out, 9).read().collect() == []
    run_with_crash_recovery(
        lambda: activity.track_spells(source.stream, out, max_pause=9), out, source
    )
    spells = []
    for row in sorted(
        (row for row in SESSIONS if None not in row[:2]), key=lambda row: row[:2]
    ):
        prev_row = spells[-1][1][-1] if spells else (None, None)
        gap_days = row[1] - prev_row[1] if row[0] == prev_row[0] else None
        if gap_days is None or gap_days > 9:
            spells.append((gap_days, []))
        spells[-1][1].append(row)
    expected = []
    for gap_days, rows in spells:
        days, (_, pages, views, count) = {
            row[1] for row in rows
        }, brute_force.compute_measures(rows)
        expected.append(
            (rows[0][0], min(days), max(days), len(days), count, pages, views, gap_days)
        )
    assert_same_rows(ActivitySpellTable(spark, out, 9).read(), expected)
    with pytest.raises(ValueError, match="max_pause=9"):
        ActivitySpellTable(spark, out)


def test_query_stays_active_with_trigger_interval(spark, inbox, out):
    source = inbox("late_sessions")
    query = ingest.deduplicate_deliveries(
        source.stream, out, interval="100 milliseconds"
    )
    try:
        for batch_index in (0, 1):
            source.land(batch_index)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(out).count() == len({row[0] for row in DELIVERIES})

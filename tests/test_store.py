import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from anchorline.sources import workspace
from anchorline.sources.keyed import AppendOnlyTable, KeyedTable
from anchorline.sources.partitions import PartitionedTable
from anchorline.sources.store import TableStore
from anchorline.sources.tables import small_table
from tests.support import assert_same_rows


@pytest.fixture
def table(spark):
    return lambda *rows: small_table(spark, rows, "part int, value string")


def test_replace_overwrites_only_specified_partitions(spark, table, out):
    partitioned = PartitionedTable(spark, out, "part")
    partitioned.replace(
        table((1, "a"), (-1, "b"), (11, "c"), (None, "d")), [1, -1, 11, None]
    )
    with pytest.raises(Exception, match="stopped"):
        partitioned.replace(
            table((1, "x")).selectExpr("part", "string(raise_error('stopped'))"), [1]
        )
    partitioned.replace(table((1, "new")), [1, None])
    assert_same_rows(spark.read.parquet(out), [("new", 1), ("b", -1), ("c", 11)])


def test_readers_have_snapshot_isolation(spark, table, out):
    store = TableStore(spark, out)
    with store.commit() as txn:
        snapshot = txn.replace("t", table((1, "a")))
    with store.commit() as txn:
        txn.replace("t", table((1, "new")))
    assert_same_rows(TableStore(spark, out).read("t"), [(1, "new")])
    assert_same_rows(snapshot, [(1, "a")])


def test_upserts_supersede_older_rows_and_trigger_compaction(spark, table, out):
    store = TableStore(spark, out)
    expected = {}
    base_dirs = set()
    keyed = KeyedTable(store, "t", ["part"], compact_after=2)
    for step, keys in enumerate(
        [[None, 1, 2, 3], [None], [1], [1, 4], [5, 6], [None], [2]]
    ):
        rows = dict.fromkeys(keys, f"step {step}")
        with store.commit() as txn:
            keyed.upsert(txn, table(*rows.items()))
        expected |= rows
        base_dirs.update(store.live_folders("t"))
        assert_same_rows(keyed.read(), expected.items())
    assert len(base_dirs) == 2 and len(store.live_folders("t_updates")) <= 2
    lookup_keys = table((None, ""), (3, ""), (9, ""))
    assert_same_rows(keyed.find(lookup_keys), [(None, "step 5"), (3, "step 0")])
    assert_same_rows(keyed.unknown(lookup_keys), [(9, "")])


def test_append_only_table_preserves_rows_across_compactions(spark, table, out):
    store = TableStore(spark, out)
    rows = [(1, "a"), (1, "b"), (1, "a")]
    append_only = AppendOnlyTable(store, "t", ["part"], compact_after=1)
    for row in rows:
        with store.commit() as txn:
            append_only.append(txn, table(row))
    assert_same_rows(append_only.read(), rows)
    assert_same_rows(append_only.find(table((1, ""))), rows)


def test_key_lookup_does_not_shuffle_stored_rows(
    spark, table, out, no_broadcasts, capsys
):
    store = TableStore(spark, out)
    keyed = KeyedTable(store, "t", ["part"])
    with store.commit() as txn:
        keyed.upsert(txn, table((1, "a"), (2, "b")))
    keyed.find(table((1, ""), (3, ""))).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["wanted_slot"]
    assert "PushedFilters: [In(bucket" in plan


def test_failed_commit_leaves_tables_unchanged(spark, table, out):
    store = TableStore(spark, out)
    with store.commit(step=1) as txn:
        txn.append("t", table((1, "a")))
    with pytest.raises(RuntimeError), store.commit(step=2) as txn:
        txn.append("t", table((2, "b")))
        txn.replace("u", table((3, "c")))
        raise RuntimeError("stopped")
    for reader in (store, TableStore(spark, out)):
        assert_same_rows(reader.read("t"), [(1, "a")])
        assert "u" not in reader and reader.notes == {"step": 1}


def test_commit_from_stale_writer_is_rejected(spark, table, out):
    writer = TableStore(spark, out)
    stale_writer = TableStore(spark, out)
    with writer.commit() as txn:
        txn.append("t", table((1, "a")))
    with pytest.raises(FileExistsError), stale_writer.commit() as txn:
        txn.append("t", table((2, "b")))
    assert_same_rows(TableStore(spark, out).read("t"), [(1, "a")])


def test_append_rejects_schema_mismatch(spark, table, out):
    with pytest.raises(ValueError), TableStore(spark, out).commit() as txn:
        txn.append("t", table((1, "a")))
        txn.append("t", table((1, "a")).drop("value"))


def test_temporary_table_is_deleted_on_context_exit(table):
    with workspace.temporary(table((1, "a")), "test") as df:
        temp_dir = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert temp_dir.exists()
    assert not temp_dir.exists() and temp_dir.parent.exists()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {workspace.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert workspace.new_temp_path(configured_session, "test").startswith(
        "hdfs:///shared/anchorline/test-"
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.new_temp_path(make_cluster_session({}), "test")

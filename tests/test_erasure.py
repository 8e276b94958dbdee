from pathlib import Path

import pytest

from anchorline import schemas
from anchorline.jobs.erasure import erase_customers
from anchorline.operators.lanes import BROADCAST_BYTES_SETTING
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import settings
from tests.odd_tables import ANCHORS, SESSIONS
from tests.support import assert_same_rows, get_file_stats, stopped_before_commit


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_erasure_is_resumable_and_idempotent(
    spark, anchors, sessions, tmp_path, out, broadcast_bytes
):
    input_dirs = {
        name: str(tmp_path / "given" / name) for name in ("anchors", "sessions")
    }
    anchors.repartition(3).write.parquet(input_dirs["anchors"])
    sessions.write.parquet(input_dirs["sessions"], partitionBy="viewcount")
    input_stats = get_file_stats(tmp_path / "given")
    requests = small_table(spark, [(1,), (1,), (15,), (None,), (999,)], "cid int")

    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        with stopped_before_commit("anchors.json"):
            erase_customers(requests, input_dirs, out)
        receipt = erase_customers(requests, input_dirs, out)

    expected = []
    for name, rows in (("anchors", ANCHORS), ("sessions", SESSIONS)):
        retained_rows = [row for row in rows if row[0] not in (1, 15)]
        assert_same_rows(spark.read.parquet(f"{out}/{name}"), retained_rows)
        expected.append(
            (name, input_dirs[name], len(rows) - len(retained_rows), len(retained_rows))
        )
    assert_same_rows(receipt, expected)
    assert_same_rows(
        spark.read.json(f"{out}/_receipt/*.json").select(receipt.columns), expected
    )
    assert Path(out, "sessions", "viewcount=1").is_dir()

    output_stats = get_file_stats(out)
    assert_same_rows(
        erase_customers(requests.union(requests), input_dirs, out), expected
    )
    assert (
        get_file_stats(out) == output_stats
        and get_file_stats(tmp_path / "given") == input_stats
    )
    with pytest.raises(ValueError, match="was begun with"):
        erase_customers(
            small_table(spark, [(2, None)], schemas.EVENTS), input_dirs, out
        )

"""Skew handling preserves results, and query plans avoid unnecessary scans and shuffles."""

import re
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from anchorline import (
    LOOKBACK_FEATURES,
    STANDARD_FEATURES,
    feature_grid,
    features_at,
    schemas,
)
from anchorline.operators import skew
from anchorline.operators.distinct_ids import count_distinct_ids, get_first_occurrences
from anchorline.operators.features import filter_dated_sessions
from anchorline.operators.history import build_history_blocks, unpack_history
from anchorline.operators.linking import compute_group_features
from anchorline.sources.tables import as_table
from anchorline.sources.workspace import settings
from tests import brute_force
from tests.odd_tables import ANCHORS, SESSIONS
from tests.support import assert_same_rows, count_table_scans


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return re.sub(r"#\d+L?", "", capsys.readouterr().out)


def parse_shuffles(plan: str) -> list[tuple[list[str], list[str]]]:
    """Return the input columns and partition keys of each hash shuffle in the plan."""
    pattern = (
        r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)"
    )
    return [
        (columns.split(", "), keys.split(", "))
        for columns, keys in re.findall(pattern, plan)
    ]


def test_split_by_skew_assigns_each_keyed_row_to_one_split(sessions, skewed):
    regular, heavy = skew.split_by_skew(sessions)
    assert_same_rows(heavy.rows, [row for row in SESSIONS if row[0] in (1, 2)])
    assert_same_rows(
        regular.rows, [row for row in SESSIONS if row[0] not in (1, 2, None)]
    )


def test_skew_detection_scans_sessions_once(spark, sessions, skewed):
    assert (
        count_table_scans(
            spark,
            "customer_sessions",
            lambda: skew.split_by_skew(filter_dated_sessions(sessions)),
        )
        == 1
    )


def test_skew_detection_counts_duplicates_and_skips_null_keys(spark, skewed):
    rows = (
        [(1, 0, None, 1, 1)] * 31
        + [(2, 0, [], 1, 1)] * 30
        + [(None, 0, [1], 1, 1)] * 40
    )
    sessions = as_table(
        spark, [*rows, (3, None, [None] * 3001, 1, 1)], schemas.SESSIONS
    )
    assert_same_rows(skew.find_heavy_customers(sessions), [(1, 31), (3, 31)])
    empty_split = skew.split_by_skew(sessions.limit(0))
    assert [part.heavy for part in empty_split] == [False] and empty_split.tasks == 1


def test_heavy_customers_are_limited_by_share_not_rank(
    anchors, sessions, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "SMALLEST_HEAVY_SHARE", 0.2)
    assert [customer.cid for customer in skew.find_heavy_customers(sessions)] == [1]
    expected = brute_force.features(brute_force.distinct(ANCHORS), SESSIONS)
    assert_same_rows(features_at(anchors, sessions), expected)


def test_large_id_arrays_are_distributed_across_partitions(spark):
    sessions = spark.range(3000).selectExpr(
        "7L AS cid",
        "int(id % 2) AS sessiondate",
        "sequence(id * 900, id * 900 + 999) AS sessionids",
        "1 AS pagecount",
        "1 AS viewcount",
    )
    regular, heavy = skew.split_by_skew(filter_dated_sessions(sessions))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            get_first_occurrences(heavy.rows)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        regular.rows.isEmpty()
        and max(size for _, size in partition_sizes) < 2_700_100 / 7
    )

    anchors = as_table(spark, [(7, 0)], schemas.EVENTS)
    actual = features_at(anchors, sessions, feature_grid([0, 1], ["PRE_%_sessions"]))
    assert_same_rows(actual, [(7, 0, 1_500_000, 2_700_100)])


def test_distinct_id_counts_are_exact_for_regular_and_heavy_customers(sessions, skewed):
    pairs = {
        (row[0], id_) for row in SESSIONS if row[0] is not None for id_ in row[2] or []
    }
    counts = count_distinct_ids(sessions, ["cid"]).filter("ids > 0")
    assert_same_rows(counts, Counter(cid for cid, _ in pairs).items())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(
    anchors, sessions, skewed, no_broadcasts, how
):
    without_hot_key = anchors.filter("NOT cid <=> 1")
    for left, right in [
        (anchors, sessions),
        (sessions, anchors),
        (sessions, without_hot_key),
    ]:
        assert_same_rows(
            skew.salted_join(left, right, how), left.join(right, "cid", how)
        )


@pytest.mark.parametrize(
    "cid, left_rows, right_rows",
    [(1, 3000, 1), (1, 1, 3000), (1, 100, 100), (None, 3000, 1)],
)
def test_salted_join_distributes_hot_key(
    spark, skewed, no_broadcasts, cid, left_rows, right_rows
):
    left, right = (
        spark.range(num_rows).select(
            lit(cid).cast("long").alias("cid"), col("id").alias(name)
        )
        for num_rows, name in ((left_rows, "a"), (right_rows, "b"))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_ids = (
            skew.salted_join(left, right, "left").select(spark_partition_id()).collect()
        )
    assert len(partition_ids) == left_rows * right_rows
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 3


@pytest.mark.parametrize("features", [STANDARD_FEATURES, LOOKBACK_FEATURES])
def test_id_arrays_are_shuffled_once_without_exploding(
    anchors, sessions, no_broadcasts, capsys, features
):
    shuffles = parse_shuffles(
        get_query_plan(features_at(anchors, sessions, features), capsys)
    )
    assert sum("sessionids" in columns for columns, _ in shuffles) == 1
    assert not any("session_id" in columns for columns, _ in shuffles)


@pytest.mark.parametrize("features", [STANDARD_FEATURES, LOOKBACK_FEATURES])
@pytest.mark.usefixtures("skewed", "no_broadcasts")
def test_heavy_customers_are_partitioned_by_session_id(
    anchors, sessions, capsys, features
):
    shuffles = parse_shuffles(
        get_query_plan(features_at(anchors, sessions, features), capsys)
    )
    assert sum("sessionids" in columns for columns, _ in shuffles) == 1
    exploded_shuffle_keys = [
        keys for columns, keys in shuffles if "session_id" in columns
    ]
    assert exploded_shuffle_keys and all(
        "session_id" in keys for keys in exploded_shuffle_keys
    )


def test_unskewed_sessions_are_scanned_and_shuffled_once(
    anchors, sessions, no_broadcasts, capsys
):
    plan = get_query_plan(features_at(anchors, sessions), capsys)
    assert len(re.findall("ReadSchema: .*sessiondate", plan)) == 1
    assert (
        sum(
            bool({"sessionids", "pagecount"} & {*columns})
            for columns, _ in parse_shuffles(plan)
        )
        == 1
    )


def test_linked_sessions_are_regrouped_once(anchors, sessions, skewed, capsys):
    plan = get_query_plan(compute_group_features(anchors, sessions), capsys)
    assert "customer_sessions" not in plan and "regrouped" in plan


def test_unused_columns_are_pruned(anchors, sessions, capsys):
    plan = get_query_plan(
        features_at(anchors, sessions, feature_grid([7], ["PRE_%_PAGE_COUNT"])), capsys
    )
    assert "IsNotNull(sessiondate)" in plan
    assert "sessionids" not in plan and "viewcount" not in plan


def test_standard_features_avoid_python_udfs_and_unscalable_operators(
    anchors, sessions, skewed, capsys
):
    plan = get_query_plan(features_at(anchors, sessions), capsys)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_history_is_deduplicated_once_and_not_copied_per_day(anchors, sessions, capsys):
    plan = get_query_plan(features_at(anchors, sessions), capsys)
    assert len(re.findall(r"array_distinct\(flatten\(.*?\) AS items", plan)) == 1
    assert re.search(r"Arguments: inline\(transform\(days.*\), \[cid\], ", plan)


@pytest.mark.parametrize("block_rows", [1, 7])
def test_history_blocks_are_ordered_and_complete(sessions, skewed, block_rows):
    def nulls_first(value):
        if isinstance(value, list):
            return (1, [nulls_first(element) for element in value])
        return (0,) if value is None else (1, value)

    expected = []
    for cid in {row[0] for row in SESSIONS} - {None}:
        rows = [row[1:] for row in SESSIONS if row[0] == cid]
        rows.sort(key=lambda row: [nulls_first(row[i]) for i in (0, 2, 3, 1)])
        expected += [(cid, *block) for block in enumerate(batched(rows, block_rows))]

    blocks = build_history_blocks(sessions, block_rows)
    assert_same_rows(blocks, expected)
    assert_same_rows(
        unpack_history(blocks), [row for row in SESSIONS if row[0] is not None]
    )

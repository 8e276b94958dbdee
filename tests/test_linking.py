import random
from unittest import mock

import pytest

from anchorline import feature_grid, schemas
from anchorline.operators import linking
from anchorline.operators.lanes import BROADCAST_BYTES_SETTING
from anchorline.operators.linking import (
    find_connected_components,
    assign_customer_groups,
)
from anchorline.sources import workspace
from anchorline.sources.tables import as_table, small_table
from anchorline.sources.workspace import settings
from tests.support import assert_same_rows
from tests.test_skew import get_query_plan, parse_shuffles


def test_linking_requires_valid_session_and_customer_ids(spark):
    customer_session_ids = [
        (1, [7, 0]),
        (2, [7, 8]),
        (3, [8]),
        (4, [0, None, 9]),
        (5, [None, 10]),
        (6, None),
    ]
    rows = [
        (cid, None, ids, 1, 1) for cid, ids in [*customer_session_ids, (None, [9, 10])]
    ]
    groups = assign_customer_groups(as_table(spark, rows, schemas.SESSIONS))
    assert_same_rows(
        groups, [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    )


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_connected_components_of_chain_star_and_cycle_graphs(
    spark, no_broadcasts, broadcast_bytes
):
    chain = random.Random(1).sample(range(-200, 200), 400)
    star = range(1000, 1300)
    cycle = range(2000, 2030)
    pair_starts = range(3000, 3040, 2)
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], node) for node in star],
        *zip(cycle, [*cycle[1:], cycle[0]]),
        *[
            edge
            for node in pair_starts
            for edge in ((node, node + 1), (node + 1, node))
        ],
    ]
    components = [chain, star, cycle, *[(node, node + 1) for node in pair_starts]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        result = find_connected_components(small_table(spark, edges, "a long, b long"))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("broadcast_bytes, shuffled", [("0", True), ("1000000", False)])
def test_sessions_use_salted_join_only_if_groups_exceed_broadcast_threshold(
    spark, no_broadcasts, broadcast_bytes, shuffled
):
    customer_session_ids = [(1, [7, 0]), (2, [7, 8, 7]), (3, [7]), (4, [0, 9])]
    sessions = as_table(
        spark,
        [(cid, 5, ids, 1, 1) for cid, ids in customer_session_ids],
        schemas.SESSIONS,
    )
    anchors = as_table(spark, [(1, 5), (2, 5), (4, 5), (5, 5)], schemas.EVENTS)
    with (
        settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}),
        mock.patch.object(
            linking, "salted_join", wraps=linking.salted_join
        ) as join_spy,
    ):
        result = linking.compute_group_features(
            anchors, sessions, feature_grid([0], ["PRE_%_sessions"])
        )
    assert_same_rows(result, [(1, 5, 1, 3), (2, 5, 1, 3), (4, 5, 4, 2), (5, 5, 5, 0)])
    assert join_spy.called == shuffled


def test_linking_shuffles_session_ids_once(spark, no_broadcasts, capsys):
    rows = [(cid, 5, [7, 100 + cid], 1, 1) for cid in (1, 2, 3)]
    with mock.patch.object(
        workspace, "write_table", wraps=workspace.write_table
    ) as write_spy:
        groups = assign_customer_groups(as_table(spark, rows, schemas.SESSIONS))
    plans = "".join(
        get_query_plan(call.args[0], capsys) for call in write_spy.call_args_list
    )
    assert sum("session_id" in columns for columns, _ in parse_shuffles(plans)) == 1
    assert_same_rows(groups, [(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_session_ids_are_shuffled_as_arrays_and_not_joined_back(spark):
    rows = [
        (cid, 5, list(range(1000 * cid, 1000 * cid + 1001)), 1, 1)
        for cid in range(1, 9)
    ]
    with (
        settings(spark, {BROADCAST_BYTES_SETTING: "0"}),
        mock.patch.object(linking, "deal", wraps=linking.deal) as shuffle_spy,
        mock.patch.object(
            linking, "spread_join", wraps=linking.spread_join
        ) as join_spy,
    ):
        groups = assign_customer_groups(as_table(spark, rows, schemas.SESSIONS))
    assert_same_rows(groups, [(cid, 1, 8) for cid in range(1, 9)])
    assert shuffle_spy.call_args.args[0].count() <= 40
    assert not join_spy.called


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_hot_session_id_links_all_customers_without_shuffling_them_to_one_partition(
    spark, broadcast_bytes
):
    cids_by_session_id = {
        -(2**63): range(16),
        2**63 - 1: range(100, 117),
        7: range(1000, 1500),
    }
    rows = [
        (cid, 5, [session_id, 0, session_id], 1, 1)
        for session_id, cids in cids_by_session_id.items()
        for cid in cids
    ]
    with (
        settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}),
        mock.patch.object(linking, "deal", wraps=linking.deal) as shuffle_spy,
    ):
        groups = assign_customer_groups(
            as_table(spark, rows, schemas.SESSIONS).coalesce(1)
        )
    expected = [
        (cid, cids[0], len(cids))
        for cids in cids_by_session_id.values()
        for cid in cids
    ]
    assert_same_rows(groups, expected)
    assert (
        sum(len(row.cid) for row in shuffle_spy.call_args.args[0].collect())
        == 16 + 17 + 17
    )


def test_customers_without_valid_session_ids_form_singleton_groups(spark):
    rows = [
        (cid, 5, ids, 1, 1)
        for cid, ids in enumerate([None, [], [None], [0], [0, None]])
    ]
    groups = assign_customer_groups(as_table(spark, rows, schemas.SESSIONS))
    assert_same_rows(groups, [(cid, cid, 1) for cid in range(5)])

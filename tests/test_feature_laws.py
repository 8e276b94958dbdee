"""Feature invariants, tested on random histories dense enough that ids recur in every window."""

import random

import pytest

from anchorline import feature_grid, features_at, schemas
from anchorline.operators.as_known import compute_point_in_time_features
from anchorline.operators.distinct_ids import STRATEGIES
from anchorline.operators.measures import standard_templates
from anchorline.operators.range_analysis import split_into_bands
from anchorline.sources.tables import as_table, small_table
from tests import brute_force
from tests.support import assert_same_rows

RANGES = (0, 1, 3, 8)
IDS = (None, 0, 1, 2, 3)

_rng = random.Random(11)
ANCHORS = [(cid, day) for cid in range(40) for day in _rng.sample(range(-16, 17), 6)]
SESSIONS = [
    (cid, _rng.randint(-12, 12), _rng.choices(IDS, k=2), _rng.randint(-2, 9), 1)
    for cid in range(40)
    for _ in range(cid)
]

pytestmark = pytest.mark.usefixtures("skewed")


def tables(spark, anchors=ANCHORS, sessions=SESSIONS):
    return as_table(spark, anchors, schemas.EVENTS), as_table(
        spark, sessions, schemas.SESSIONS
    )


@pytest.mark.parametrize(
    "prefix, in_window",
    [("BACK", lambda gap, r: -r <= gap <= 0), ("POST", lambda gap, r: 1 <= gap <= r)],
)
def test_recurring_id_is_counted_once_per_window(spark, prefix, in_window):
    result = features_at(
        *tables(spark), feature_grid(RANGES, standard_templates(prefix))
    )
    assert_same_rows(result, brute_force.features(ANCHORS, SESSIONS, in_window, RANGES))


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_features_are_independent_of_row_and_array_order(spark, strategy):
    reversed_sessions = [
        (cid, day, ids[::-1], *counters) for cid, day, ids, *counters in SESSIONS[::-1]
    ]
    result = features_at(
        *tables(spark, ANCHORS, reversed_sessions),
        feature_grid(RANGES),
        strategy=strategy,
    )
    assert_same_rows(result, brute_force.features(ANCHORS, SESSIONS, ranges=RANGES))


def test_duplicate_rows_are_ignored_when_count_repeats_is_false(spark):
    original_inputs = tables(spark)
    duplicated_inputs = tables(spark, ANCHORS * 2, SESSIONS * 2)
    assert_same_rows(
        features_at(*duplicated_inputs, feature_grid(RANGES), count_repeats=False),
        features_at(*original_inputs, feature_grid(RANGES), count_repeats=False),
    )


def test_bands_sum_to_widest_range(spark):
    bands = split_into_bands(*tables(spark), RANGES).groupBy(schemas.ANCHOR_KEY)
    expected = [
        row for row in brute_force.features(ANCHORS, SESSIONS, ranges=[8]) if row[-1]
    ]
    assert_same_rows(
        bands.sum("new_ids", "page_count", "view_count", "row_count"), expected
    )


def test_point_in_time_features_exclude_late_arriving_sessions(spark):
    delays = random.Random(12).choices([None, -2, 0, 1, 2, 3, 5, 8, 9], k=len(SESSIONS))
    rows = [
        (*row, None if delay is None else row[1] + delay)
        for row, delay in zip(SESSIONS, delays)
    ]

    def compute_expected_row(anchor):
        arrived_rows = [row for row in rows if row[5] is None or row[5] <= anchor[1]]
        (feature_row,) = brute_force.features(
            [anchor], arrived_rows, lambda gap, r: -r <= gap <= 0, RANGES
        )
        window_rows = brute_force.matching_sessions(
            anchor, rows, lambda gap: -8 <= gap <= 0
        )
        return (*feature_row, len(window_rows) - feature_row[-1])

    sessions = small_table(spark, rows, f"{schemas.SESSIONS.toDDL()}, arrivalday int")
    assert_same_rows(
        compute_point_in_time_features(tables(spark)[0], sessions, RANGES),
        map(compute_expected_row, ANCHORS),
    )

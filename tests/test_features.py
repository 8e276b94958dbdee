import pytest
from pyspark.sql.functions import lag

from anchorline import (
    PAGES,
    ROWS,
    SESSION_IDS,
    VIEWS,
    DailyMeasure,
    DayWindow,
    Feature,
    Total,
    add_features,
    feature_grid,
    features_at,
    lookback,
    schemas,
    through,
)
from anchorline.operators import gaps, shapes
from anchorline.operators.distinct_ids import STRATEGIES
from anchorline.operators.specs import evaluate_specs
from anchorline.plans.features import SPECIFIED_FEATURES_SQL
from anchorline.sources.tables import as_table, read_table, small_table
from tests import brute_force
from tests.odd_tables import ANCHORS, INT_MAX, INT_MIN, LONG_MIN, SESSIONS
from tests.support import assert_matches_sql, assert_same_rows

# A worked example, small enough to check by hand.
EXAMPLE_EVENTS = [(8, 10), (9, 20), (10, 30), (11, 40)]
EXAMPLE_SESSIONS = [
    (8, 10, [1, 2, 3], 5, 6),
    (8, 20, [2, 3, 4, 2], 15, 16),
    (8, 30, [1, 2, 3, 4, 5, 6], 10, 10),
    (9, 10, [1, 2], 5, 5),
    (10, 11, [1], 1, 1),
    (10, 12, [2], 1, 1),
    (10, 13, [3], 1, 1),
    (10, 14, [4], 1, 1),
    (10, 15, [5], 1, 1),
    (1, 10, [1], 1, 1),
]


def tables(spark, events, sessions):
    return as_table(spark, events, schemas.EVENTS), as_table(
        spark, sessions, schemas.SESSIONS
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_worked_example_features(spark, strategy):
    result = add_features(
        *tables(spark, EXAMPLE_EVENTS, EXAMPLE_SESSIONS), strategy=strategy
    )
    assert result.columns[2:7] == [
        "PRE_7_sessions",
        "PRE_7_PAGE_COUNT",
        "PRE_7_VIEW_COUNT",
        "PRE_7_ROW_COUNT",
        "PRE_28_sessions",
    ]
    expected = [
        (8, 10, 3, 5, 6, 1, *[6, 30, 32, 3] * 5),
        (9, 20, *[2, 5, 5, 1] * 6),
        (10, 30, *[5, 5, 5, 5] * 6),
        (11, 40, *[0, 0, 0, 0] * 6),
    ]
    assert_same_rows(result, expected)


def test_worked_example_gaps(spark):
    inputs = tables(spark, EXAMPLE_EVENTS, EXAMPLE_SESSIONS)
    assert gaps.join_anchors_to_sessions(*inputs).count() == 10
    assert_same_rows(gaps.summarize_pairs(*inputs), [(7, 15, 16)])
    assert_same_rows(gaps.summarize_pairs(*inputs, max_gap=-50), [(0, None, None)])
    expected_buckets = [
        (8, True, True, 1),
        (8, False, True, 1),
        (8, False, False, 1),
        (9, True, True, 1),
        (10, True, True, 5),
        (11, None, None, 0),
    ]
    assert_same_rows(gaps.bucket_pairs(*inputs), expected_buckets)


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_nulls_and_range_boundaries(spark, strategy):
    second_row_and_features = [
        ((10, None, 5, 5), (1, 6, 6, 2)),
        ((10, [1, None, None], 5, 5), (3, 6, 6, 2)),
        ((10, [0, None], 5, 5), (3, 6, 6, 2)),
        ((10, [1], None, 5), (2, 1, 6, 2)),
        ((None, [1], 5, 5), (1, 1, 1, 1)),
        ((27, [1], INT_MAX, 5), (2, INT_MAX + 1, 6, 2)),
        ((28, [1], 5, 5), (1, 1, 1, 1)),
    ]
    cases = list(enumerate(second_row_and_features))
    sessions = [
        (cid, *row)
        for cid, (second_row, _) in cases
        for row in ((9, [7], 1, 1), second_row)
    ]
    inputs = tables(spark, [(cid, 20) for cid, _ in cases], sessions)
    result = add_features(*inputs, feature_grid([7]), strategy=strategy)
    assert_same_rows(result, [(cid, 20, *expected) for cid, (_, expected) in cases])


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_null_and_empty_session_id_arrays(spark, strategy):
    inputs = tables(spark, [(1, 5)], [(1, 5, None, 2, 3), (1, 6, [], 2, 3)])
    result = add_features(*inputs, feature_grid([7]), strategy=strategy)
    assert_same_rows(result, [(1, 5, 0, 4, 6, 2)])


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_ids_and_days_at_integer_limits(spark, strategy):
    days = (INT_MIN, -1, 0, INT_MAX)
    ids = [LONG_MIN + offset for offset in (0, 2**31 - 1, 2**31, 2**32 - 1, 2**32)]
    sessions = [
        (cid, day, [session_id, None, day], 1, 1)
        for cid, session_id in enumerate(ids)
        for day in days
    ]
    events = [row[:2] for row in sessions]
    result = add_features(
        *tables(spark, events, sessions), feature_grid([0]), strategy=strategy
    )
    assert_same_rows(result, brute_force.features(events, sessions, ranges=[0]))


def test_mixed_window_bounds(anchors, sessions, skewed, no_broadcasts):
    bounds = [
        (0, 0),
        (-28, 7),
        (-365, -6),
        (8, 28),
        (5, 4),
        (9, 2),
        (-INT_MAX, INT_MAX),
    ]
    features = [
        Feature(
            f"{measure.name} {start}.{end}", measure, DayWindow(start, end), "bigint"
        )
        for start, end in bounds
        for measure in (SESSION_IDS, PAGES, VIEWS, ROWS)
    ]
    expected = brute_force.features(
        ANCHORS, SESSIONS, lambda gap, b: b[0] <= gap <= b[1], bounds
    )
    assert_same_rows(add_features(anchors, sessions, features), expected)


def test_custom_measures(anchors, sessions, skewed):
    def days_since_previous(_value, day, window_spec):
        return day - lag(day).over(window_spec)

    features = [
        Feature("bounces", Total("bounces", "int(pagecount = 1)"), lookback(28)),
        Feature("busiest", DailyMeasure("load", "count(*)", "max"), lookback(28)),
        Feature(
            "pause",
            DailyMeasure("pause", "max(1)", "max", days_since_previous),
            through(0),
        ),
    ]

    def compute_expected_row(anchor):
        recent_sessions = brute_force.matching_sessions(
            anchor, SESSIONS, lambda gap: -28 <= gap <= 0
        )
        recent_days = [row[1] for row in recent_sessions]
        days = sorted(
            {
                row[1]
                for row in brute_force.matching_sessions(
                    anchor, SESSIONS, lambda gap: gap <= 0
                )
            }
        )
        return (
            *anchor,
            sum(row[3] == 1 for row in recent_sessions),
            max(map(recent_days.count, recent_days), default=0),
            max((day - prev_day for prev_day, day in zip(days, days[1:])), default=0),
        )

    assert_same_rows(
        add_features(anchors, sessions, features), map(compute_expected_row, ANCHORS)
    )


@pytest.mark.parametrize(
    "options, message",
    [
        ({"features": []}, "At least one"),
        ({"features": feature_grid([7, 7])}, "Feature names"),
        (
            {"features": [Feature(n, Total("x", n), through(1)) for n in "12"]},
            "Measure names",
        ),
        ({"strategy": "guess"}, "strategy"),
        ({"how": "full"}, "how"),
    ],
)
def test_rejects_invalid_arguments(anchors, sessions, options, message):
    with pytest.raises(ValueError, match=message):
        add_features(anchors, sessions, **options)


@pytest.mark.parametrize("template", ["PRE_%_DWELL", "MID_%_sessions", "PRE_sessions"])
def test_rejects_unknown_templates(template):
    with pytest.raises(ValueError, match="Unknown feature"):
        feature_grid([7], [template])


def test_long_spec_lists_are_evaluated_in_batches(spark, odd_dir, anchors, sessions):
    specs = read_table(spark, odd_dir, "feature_specs")
    result = evaluate_specs(anchors, sessions, specs, specs_per_pass=3)
    assert_matches_sql(result, SPECIFIED_FEATURES_SQL, odd_dir)


def test_flattening_structs_restores_original_table(spark):
    flat_df = features_at(
        *tables(spark, EXAMPLE_EVENTS, EXAMPLE_SESSIONS), feature_grid([7])
    )
    expanded_df = shapes.nest_columns(flat_df, {"week": flat_df.columns[2:]}).select(
        "cid", "eventdate", "week.*"
    )
    assert expanded_df.columns == flat_df.columns
    assert_same_rows(expanded_df, flat_df)


def test_diff_reports_nulls_and_missing_anchors(spark):
    key_ddl = "cid long, eventdate int"
    old_rows = [(1, 1, 5, None), (2, 1, 1, 2), (3, 1, 7, None)]
    old_df = small_table(spark, old_rows, f"{key_ddl}, a int, b int")
    new_df = small_table(
        spark, [(1, 1, 6, 5), (2, 1, 2, 1)], f"{key_ddl}, b int, a int"
    )
    assert_same_rows(
        shapes.diff_tables(old_df, new_df), [(1, 1, "b", None, 6), (3, 1, "a", 7, None)]
    )
    with pytest.raises(ValueError, match="only one table"):
        shapes.diff_tables(old_df, new_df.drop("a"))

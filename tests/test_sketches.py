from collections import Counter

import numpy as np
import pytest

from anchorline.operators import sketches
from anchorline.plans import estimates
from anchorline.plans.sql_text import DISTINCT_ANCHORS, RANGE_ROWS, features_sql
from anchorline.sources.workspace import settings
from tests.support import connect_duckdb, read_table_rows

EXACT_REACH_SQL = f"""
    WITH windows AS (
        SELECT DISTINCT sessiondate AS as_of_day, day_range FROM customer_sessions, {RANGE_ROWS})
    SELECT as_of_day, day_range, count(*), count(DISTINCT cid),
           coalesce(list_unique(flatten(list(sessionids))), 0)
    FROM windows JOIN customer_sessions
      ON sessiondate BETWEEN as_of_day::BIGINT - day_range AND as_of_day
    GROUP BY 1, 2"""


def assert_estimates_close(
    actual: list, expected: list, num_exact_columns: int
) -> None:
    actual, expected = sorted(map(tuple, actual)), sorted(expected)
    assert [row[:num_exact_columns] for row in actual] == [
        row[:num_exact_columns] for row in expected
    ]
    estimate, exact = (
        np.array([row[num_exact_columns:] for row in rows])
        for rows in (actual, expected)
    )
    assert (np.abs(estimate - exact) <= np.maximum(2, 0.05 * exact)).all()
    assert ((estimate == 0) == (exact == 0)).all()


def assert_frequent_items(actual: list, counts: Counter, one_in: int) -> None:
    actual = dict(actual)
    threshold = counts.total() / one_in
    assert {key for key, count in counts.items() if count > threshold} <= set(actual)
    for key, estimate in actual.items():
        assert counts[key] > threshold * 3 / 4
        assert 0 <= counts[key] - estimate <= threshold / 4


def test_estimated_session_features(spark, data_dir, skewed):
    exact = (
        connect_duckdb(data_dir)
        .sql(features_sql(DISTINCT_ANCHORS, suffixes=["sessions"]))
        .fetchall()
    )
    assert_estimates_close(
        estimates.estimated_session_features(spark, data_dir).collect(), exact, 2
    )


def test_trailing_reach(spark, odd_dir):
    exact = connect_duckdb(odd_dir).sql(EXACT_REACH_SQL).fetchall()
    assert_estimates_close(estimates.trailing_reach(spark, odd_dir).collect(), exact, 3)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, out):
    sessions = spark.range(300_000).selectExpr(
        "id DIV 2 AS cid",
        "int(id DIV 100000) AS sessiondate",
        "array(id, -id - 1) AS sessionids",
    )
    summaries = sketches.write_daily_summaries(sessions, out)
    assert all(
        len(row.ids) < 9_000 and len(row.customers) < 9_000
        for row in summaries.collect()
    )
    exact = [
        (
            day,
            r,
            *[(min(day, r) + 1) * per_day for per_day in (100_000, 50_000, 200_000)],
        )
        for day in range(3)
        for r in (0, 1, 5)
    ]
    assert_estimates_close(
        sketches.compute_trailing_reach(summaries, [0, 1, 5]).collect(), exact, 3
    )


def test_frequent_ids(spark, data_dir):
    id_arrays = [row[2] or [] for row in read_table_rows(data_dir, "customer_sessions")]
    counts = Counter(
        element for ids in id_arrays for element in ids if element is not None
    )
    assert_frequent_items(
        estimates.frequent_session_ids(spark, data_dir).collect(), counts, 10_000
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark, partitions):
    sessions = spark.range(1, 20_000, numPartitions=partitions).selectExpr(
        "array(-id, 20000 DIV (1 + pmod(id * 7919, 20000))) AS sessionids"
    )
    counts = Counter(
        element for row in sessions.collect() for element in row.sessionids
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        assert_frequent_items(
            sketches.find_frequent_ids(sessions, one_in=100).collect(), counts, 100
        )

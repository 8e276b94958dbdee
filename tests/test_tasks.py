"""Task count scales with input size, keeping task size bounded and results unchanged."""

from unittest import mock

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from anchorline import feature_grid, features_at
from anchorline.operators import controls
from anchorline.operators.as_known import compute_point_in_time_features
from anchorline.operators.customers import compute_id_lifetimes
from anchorline.operators.lanes import BROADCAST_BYTES_SETTING
from anchorline.operators.tasks import TASK_IDS_SETTING
from anchorline.sources.workspace import settings
from tests.support import assert_same_rows
from tests.test_skew import get_query_plan, parse_shuffles


@pytest.fixture(autouse=True)
def small_tasks(spark, no_broadcasts):
    """Size each task to fit ten customers from `make_daily_sessions`."""
    with settings(spark, {TASK_IDS_SETTING: "600"}):
        yield


def make_daily_sessions(spark, num_customers: int):
    """Build one row per customer per day (0-4) with four IDs, two shared with the previous day."""
    return spark.range(5 * num_customers).selectExpr(
        "id DIV 5 AS cid",
        "int(id % 5) AS sessiondate",
        "sequence(2 * id, 2 * id + 3) AS sessionids",
        "1 AS pagecount",
        "1 AS viewcount",
    )


def make_anchors(spark, day: int, num_customers: int):
    return spark.range(num_customers).selectExpr("id AS cid", f"{day} AS eventdate")


@pytest.mark.parametrize("customers, broadcast_bytes", [(120, "1000000"), (240, "0")])
def test_trailing_features(spark, capsys, customers, broadcast_bytes):
    anchors = make_anchors(spark, 4, customers)
    sessions = make_daily_sessions(spark, customers)
    features = feature_grid([1], ["BACK_%_sessions", "BACK_%_ROW_COUNT"])
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = features_at(anchors, sessions, features)
    assert (
        sum(
            "sessionids" in columns
            for columns, _ in parse_shuffles(get_query_plan(actual, capsys))
        )
        == 1
    )
    assert_same_rows(actual, [(cid, 4, 6, 2) for cid in range(customers)])
    assert actual.rdd.getNumPartitions() == customers // 10


@pytest.mark.parametrize("customers", [120, 480])
def test_id_lifetimes(spark, customers):
    lifetimes = compute_id_lifetimes(make_daily_sessions(spark, customers))
    partition_sizes = [
        size for _, size in lifetimes.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12 * customers and max(partition_sizes) < 12 * 25


@pytest.mark.parametrize("weeks", [120, 480])
def test_id_lifetimes_for_heavy_customer(spark, skewed, weeks):
    ids = expr("concat(sessionids, array(-1L, NULL, -1L))")
    sessions = make_daily_sessions(spark, weeks).withColumns(
        {"cid": expr("1L"), "sessionids": ids}
    )
    lifetimes = compute_id_lifetimes(sessions)
    partition_sizes = [
        size for _, size in lifetimes.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10 * weeks + 3 and max(partition_sizes) < 140
    assert_same_rows(
        lifetimes.filter("session_id IN (-1, 0, 4, 10)"),
        [
            (1, -1, 0, 4, 5 * weeks, 10 * weeks),
            (1, 0, 0, 0, 1, 1),
            (1, 4, 1, 2, 2, 2),
            (1, 10, 0, 4, 2, 2),
        ],
    )


def test_point_in_time_features(spark):
    arrival_day = expr("if(sessiondate = 3, 9, NULL)")
    sessions = make_daily_sessions(spark, 120).withColumn("arrivalday", arrival_day)
    actual = compute_point_in_time_features(make_anchors(spark, 4, 120), sessions, [1])
    assert_same_rows(actual, [(cid, 4, 4, 1, 1, 1, 1) for cid in range(120)])
    assert actual.rdd.getNumPartitions() == 12


def test_comparison_with_controls(spark):
    anchors = make_anchors(spark, 2, 150)
    sessions = make_daily_sessions(spark, 240)
    with mock.patch.object(
        controls, "materialize", wraps=controls.materialize
    ) as materialize_spy:
        actual = controls.compare_with_controls(anchors, sessions)
    assert_same_rows(actual, [(cid, 2, 2, 2, 90, 2.0, 0.0) for cid in range(150)])
    states = materialize_spy.call_args_list[0].args[0]
    assert states.rdd.getNumPartitions() == 18

import numpy as np
import pytest
from pyspark.sql.functions import col

from anchorline.operators import statistics
from anchorline.plans import statistics as plans
from anchorline.plans.inputs import FEATURE_NAMES
from anchorline.sources.tables import small_table
from tests import brute_force
from tests.odd_tables import ANCHORS, SESSIONS
from tests.support import assert_same_rows

EDGE_CASE_FEATURES = brute_force.features(brute_force.distinct(ANCHORS), SESSIONS)


def assert_percentile(values: np.ndarray, pct: int, estimate: float) -> None:
    assert estimate in values
    assert (values < estimate).sum() <= (pct / 100 + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (pct / 100 - 0.001) * len(values) - 1


def test_feature_percentiles(spark, odd_dir):
    columns = dict(
        zip(FEATURE_NAMES, np.array([row[2:] for row in EDGE_CASE_FEATURES]).T)
    )
    rows = plans.feature_percentiles(spark, odd_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 24 * 6
    for name, pct, estimate in rows:
        assert_percentile(columns[name], pct, estimate)


def test_percentiles_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr("double(pmod(id * 7919, 200000)) AS x")
    for _, pct, estimate in statistics.approximate_percentiles(df, ["x"]).collect():
        assert_percentile(np.arange(200_000), pct, estimate)


def test_principal_components_are_leading_eigenvectors(spark, odd_dir):
    covariance = np.cov(brute_force.log_scale_features(EDGE_CASE_FEATURES).T)
    rows = sorted(plans.feature_components(spark, odd_dir).collect())
    assert [row.component for row in rows] == [1, 2, 3]
    assert [row.eigenvalue for row in rows] == pytest.approx(
        np.linalg.eigvalsh(covariance)[:-4:-1]
    )
    loadings = np.array([row.loadings for row in rows])
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    for row, vector in zip(rows, loadings):
        assert covariance @ vector == pytest.approx(row.eigenvalue * vector, abs=1e-8)
        assert row.variance_share == pytest.approx(row.eigenvalue / covariance.trace())


def test_constant_features_have_null_correlation_and_no_components(spark):
    rows = [(0.1, x, -2 * x) for x in (1.0, 2.0, 4.0)]
    df = small_table(spark, rows, "flat double, up double, down double")
    expected = [("flat", "up", None), ("flat", "down", None), ("up", "down", -1.0)]
    assert_same_rows(statistics.compute_correlations(df, df.columns), expected)
    assert statistics.compute_principal_components(df, ["flat"]).isEmpty()


def test_auc_and_drift_are_null_when_class_is_missing(spark):
    df = small_table(spark, [(1.0, 1), (2.0, 1), (3.0, None)], "x double, label int")
    assert_same_rows(statistics.auc(df, ["x"], "label"), [("x", 2, 0, None)])
    assert_same_rows(
        statistics.compute_drift(df, ["x"], col("x") > 0), [("x", 3, 0, None)]
    )


def test_empty_input_returns_one_row_per_feature(spark):
    df = small_table(spark, [], "x double, y double")
    assert_same_rows(statistics.profile_features(df, ["x"]), [("x", 0, 0, *[None] * 5)])
    assert_same_rows(statistics.auc(df, ["x"], "y"), [("x", 0, 0, None)])
    assert_same_rows(
        statistics.approximate_percentiles(df, ["x"], [50]), [("x", 50, None)]
    )
    assert_same_rows(
        statistics.compute_correlations(df, ["x", "y"]), [("x", "y", None)]
    )

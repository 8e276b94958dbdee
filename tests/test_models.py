import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from anchorline import schemas
from anchorline.models import conversion, segments
from anchorline.models.linear import LinearModel
from anchorline.models.logistic import ModelSpec, fit_logistic
from anchorline.models.views import forecast_views
from anchorline.operators.features import features_at
from anchorline.plans.inputs import (
    FEATURE_NAMES,
    read_anchors_and_sessions,
    read_labels_and_sessions,
)
from anchorline.plans.sql_text import DISTINCT_ANCHORS, features_sql
from anchorline.sources.tables import as_table, small_table
from tests import brute_force
from tests.odd_tables import ANCHORS, SESSIONS
from tests.support import assert_same_rows, connect_duckdb, get_sample_dir

CUTOFF = 19_700


def build_expected_features(data_dir: str, anchors_sql: str, order_by: str):
    """Return the anchors with their SQL-computed features, and the log-scaled feature matrix."""
    table = connect_duckdb(data_dir).sql(
        f"FROM ({features_sql(anchors_sql)}) ORDER BY {order_by}"
    )
    table = table.to_arrow_table().to_pandas()
    return table, np.log1p(table[FEATURE_NAMES].to_numpy().clip(min=0))


def get_model_weights(model: LinearModel) -> np.ndarray:
    return np.array(list(model.weights.values()))


def test_logistic_model_converges_to_optimum(spark, data_dir, out):
    scored = conversion.fit_and_score(
        *read_labels_and_sessions(spark, data_dir), out, CUTOFF
    )
    scored = scored.orderBy("label_id").toPandas()
    labels, feature_matrix = build_expected_features(
        data_dir, "anchor_labels", "label_id"
    )
    train_mask = (
        (labels.eventdate <= CUTOFF) & labels.converted.isin([0, 1])
    ).to_numpy()
    assert list(scored.label_id) == list(labels.label_id)
    assert list(scored.in_training) == list(train_mask)

    model = LinearModel.load(spark, out)
    assert list(model.weights) == FEATURE_NAMES
    probs = 1 / (
        1 + np.exp(-feature_matrix @ get_model_weights(model) - model.intercept)
    )
    assert scored.probability.to_numpy() == pytest.approx(probs)
    residuals = (probs - labels.converted.to_numpy())[train_mask]
    gradient = feature_matrix[
        train_mask
    ].T @ residuals / train_mask.sum() + 2 * 0.005 * get_model_weights(model)
    assert np.abs([*gradient, residuals.mean()]).max() < 1e-8


def test_cross_validation_loss_matches_per_fold_fits(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=90)
    fold = rng.integers(2, size=90)
    y = (x + rng.normal(size=90) > 0).astype(int)
    df = small_table(spark, zip(x, y, fold), "x double, y int, fold int")
    candidates = [ModelSpec(("x",), 0.01)]
    losses = []
    for held_out in (0, 1):
        model = fit_logistic(df.where(col("fold") != held_out), "y", candidates)[
            0
        ].model
        logits = model.weights["x"] * x + model.intercept
        losses += list((np.logaddexp(0, logits) - y * logits)[fold == held_out])
    fit = fit_logistic(df, "y", candidates, col("fold"))[0]
    assert fit.validation_loss == pytest.approx(np.mean(losses), abs=1e-5)


def test_fit_converges_on_separable_and_collinear_data(spark):
    rows = [(0.0, 0.0, 3.0, 0)] * 50 + [(40.0, 40.0, 3.0, 1)]
    df = small_table(spark, rows, "a double, b double, flat double, y int")
    model = fit_logistic(df, "y", [ModelSpec(("a", "b", "flat"), 0.0005)])[0].model
    assert (
        model.weights["a"] == pytest.approx(model.weights["b"])
        and model.weights["a"] > 0
    )
    assert model.weights["flat"] == pytest.approx(0, abs=1e-8)


def test_tuned_model_generalizes_to_out_of_time_test_set(spark, out):
    data_dir = get_sample_dir("sf0.01")
    scored = conversion.tune_and_score(
        *read_labels_and_sessions(spark, data_dir), out, CUTOFF
    )
    scored = scored.orderBy("label_id").toPandas()
    labels, feature_matrix = build_expected_features(
        data_dir, "anchor_labels", "label_id"
    )
    test_mask = ((labels.eventdate > CUTOFF) & labels.converted.isin([0, 1])).to_numpy()
    assert (
        list(scored.split == "test") == list(test_mask)
        and scored.score.between(0, 1).all()
    )

    outcomes = labels.converted.to_numpy()[test_mask]
    test_auc = brute_force.auc(scored.score.to_numpy()[test_mask], outcomes)
    best_feature_auc = max(
        brute_force.auc(column, outcomes) for column in feature_matrix[test_mask].T
    )
    assert test_auc >= best_feature_auc - 1 / np.sqrt(
        min(outcomes.sum(), (1 - outcomes).sum())
    )
    assert spark.read.parquet(f"{out}/quality").first().test_auc == pytest.approx(
        test_auc
    )
    best_trial = (
        spark.read.parquet(f"{out}/settings").orderBy("validation_loss").first()
    )
    assert (
        best_trial.chosen
        and best_trial.penalty == LinearModel.load(spark, f"{out}/model").penalty
    )


def test_labels_after_cutoff_do_not_leak_into_scores(spark, odd_dir, out):
    labels, sessions = read_labels_and_sessions(spark, odd_dir)
    flip_expr = expr(f"if(eventdate > {CUTOFF}, 1 - converted, converted)")
    flipped_labels = labels.withColumn("converted", flip_expr)
    assert_same_rows(
        conversion.tune_and_score(flipped_labels, sessions, f"{out}/flipped", CUTOFF),
        conversion.tune_and_score(labels, sessions, f"{out}/original", CUTOFF),
    )


def test_single_class_training_set(spark, sessions, out):
    labels = as_table(
        spark, [(1, 1, 5, 1), (2, 1, CUTOFF + 1, 0), (3, 1, None, 0)], schemas.LABELS
    )
    probabilities = conversion.fit_and_score(
        labels, sessions, f"{out}/a", CUTOFF
    ).collect()
    assert sorted(probabilities) == [
        (1, True, None),
        (2, False, None),
        (3, False, None),
    ]
    scores = conversion.tune_and_score(labels, sessions, f"{out}/b", CUTOFF).collect()
    assert sorted(scores) == [(1, "train", 0.5), (2, "test", 0.5), (3, "unused", 0.5)]
    assert conversion.select_ranges(labels, sessions, CUTOFF).isEmpty()


def test_range_search_selects_predictive_ranges(spark):
    """Conversion depends on page counts in days 8-28, so both ranges 7 and 28 are needed."""
    rng, labels, sessions = random.Random(2), [], []
    for cid in range(500):
        day, converted = rng.choice([100, 100, 200]), rng.randint(0, 1)
        early_pages = rng.randint(1, 400)
        noise = 2 ** rng.randint(5, 16)
        labels.append((cid, cid, day, converted))
        pages_by_gap = {
            -5: rng.randint(1, 9),
            3: early_pages,
            20: 3 * early_pages * converted,
            50: noise,
        }
        sessions += [
            (cid, day + gap, [], count, count) for gap, count in pages_by_gap.items()
        ]
    inputs = as_table(spark, labels, schemas.LABELS), as_table(
        spark, sessions, schemas.SESSIONS
    )
    trials = conversion.select_ranges(*inputs, 150, ranges=[0, 7, 28, 61]).collect()
    (selected_trial,) = [row for row in trials if row.chosen]
    assert (selected_trial.step, selected_trial.day_ranges) == (2, [7, 28])
    assert selected_trial.gain_share >= 0.97 and selected_trial.test_auc > 0.95


def test_view_forecast_matches_ridge_regression_solution(spark, anchors, sessions, out):
    keys = brute_force.distinct(ANCHORS)
    lookback_features = brute_force.features(
        keys, SESSIONS, lambda gap, r: -r <= gap <= 0
    )
    outcome_features = brute_force.features(
        keys, SESSIONS, lambda gap, r: 1 <= gap <= r, [28]
    )
    next_views = np.array([row[4] for row in outcome_features])
    design_matrix = np.column_stack(
        [brute_force.log_scale_features(lookback_features), np.ones(len(keys))]
    )
    train_mask = np.array([day <= CUTOFF for _, day in keys])
    penalty_rows = np.sqrt(0.01 * train_mask.sum()) * np.eye(24, 25)
    targets = np.append(np.log1p(next_views.clip(min=0))[train_mask], np.zeros(24))
    weights = np.linalg.lstsq(
        np.vstack([design_matrix[train_mask], penalty_rows]), targets, rcond=None
    )[0]

    rows = sorted(forecast_views(anchors, sessions, out, CUTOFF).collect())
    assert [row[:3] for row in rows] == [
        (*key, views) for key, views in zip(keys, next_views)
    ]
    assert [row.predicted for row in rows] == pytest.approx(
        np.exp(design_matrix @ weights)
    )
    assert get_model_weights(LinearModel.load(spark, out)) == pytest.approx(
        weights[:-1], abs=1e-8
    )


def test_forecast_is_null_without_training_anchors(anchors, sessions, out):
    rows = forecast_views(anchors.where("eventdate > 0"), sessions, out, 0).collect()
    assert rows and all(row.predicted is None for row in rows)


def test_segments_are_a_k_means_solution(spark, data_dir, out):
    features_df = features_at(*read_anchors_and_sessions(spark, data_dir))
    assignments = (
        segments.segment(features_df, FEATURE_NAMES, out)
        .orderBy("cid", "eventdate")
        .toPandas()
    )
    _, feature_matrix = build_expected_features(
        data_dir, DISTINCT_ANCHORS, "cid, eventdate"
    )
    assert set(assignments.segment) == set(range(8))
    centroids = np.array(
        [
            feature_matrix[assignments.segment == segment_id].mean(axis=0)
            for segment_id in range(8)
        ]
    )
    distances = np.linalg.norm(feature_matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(feature_matrix)), assignments.segment]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert (assigned_distances**2).sum() <= 1.01 * (distances.min(axis=1) ** 2).sum()
    saved_centroids = (
        spark.read.parquet(out)
        .toPandas()
        .pivot(index="segment", columns="feature_name")
    )
    assert saved_centroids["mean"][FEATURE_NAMES].to_numpy() == pytest.approx(centroids)


@pytest.mark.parametrize("different", [0, 1, 3, 9])
def test_segment_count_is_capped_by_distinct_point_count(spark, out, different):
    values = [0.0] * 500 * bool(different) + [
        float(value) for value in range(different)
    ]
    df = small_table(
        spark, [(value, value) for value in values], "key double, x double"
    )
    assignments = set(
        segments.segment(df, ["x"], out).select("key", "segment").collect()
    )
    assert len(assignments) == different
    assert {row.segment for row in assignments} == set(range(min(different, 8)))

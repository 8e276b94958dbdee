import numpy as np
import pytest

from anchorline.models.backtest import backtest
from anchorline.plans.inputs import read_labels_and_sessions
from tests import brute_force
from tests.support import read_table_rows

CUTOFFS = [-(2**31), 0, 19_400, 19_650, 19_700, 25_000]


def fit_reference_weights(
    design_matrix: np.ndarray, outcomes: np.ndarray
) -> np.ndarray:
    """Fit L2 logistic regression with damped Newton steps. The last column is the intercept."""
    weights = np.zeros(design_matrix.shape[1])
    l2_penalty = np.append(np.full(24, 0.01), 0)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = (
            design_matrix.T @ (probs - outcomes) / len(design_matrix)
            + l2_penalty * weights
        )
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix / len(
            design_matrix
        ) + np.diag(l2_penalty)
        weights -= np.linalg.solve(hessian, gradient) / 4
    return weights


def log_loss(probs: np.ndarray | float, outcomes: np.ndarray) -> float:
    return -np.log(np.where(outcomes == 1, probs, 1 - probs)).mean()


def test_each_cutoff_matches_independently_fitted_model(spark, data_dir):
    labels = read_table_rows(data_dir, "anchor_labels")
    labels = [row[1:] for row in labels if row[2] is not None and row[3] in (0, 1)]
    sessions = read_table_rows(data_dir, "customer_sessions")
    anchors = [row[:2] for row in labels]
    lookback_features = brute_force.features(
        anchors, sessions, lambda gap, r: 0 <= -gap <= r
    )
    design_matrix = np.column_stack(
        [brute_force.log_scale_features(lookback_features), np.ones(len(labels))]
    )
    days, outcomes = np.array([row[1:] for row in labels]).T

    result = backtest(
        *read_labels_and_sessions(spark, data_dir), CUTOFFS[::-1], 120
    ).collect()
    assert sorted(row.cutoff_day for row in result) == CUTOFFS
    assert sum(row.model_loss is not None for row in result) >= 2
    for cutoff, *metrics in result:
        train_mask, test_mask = days <= cutoff, (days > cutoff) & (days <= cutoff + 120)
        losses = [None, None]
        if test_mask.any() and len(set(outcomes[train_mask])) == 2:
            weights = fit_reference_weights(
                design_matrix[train_mask], outcomes[train_mask]
            )
            probs = 1 / (1 + np.exp(-design_matrix[test_mask] @ weights))
            losses = [
                log_loss(p, outcomes[test_mask])
                for p in (probs, outcomes[train_mask].mean())
            ]
        assert metrics == pytest.approx([train_mask.sum(), test_mask.sum(), *losses])

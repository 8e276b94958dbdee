"""Fit multiple logistic regressions in a few shared passes over the data.

Nested day ranges make the features nearly collinear, so MLlib's L-BFGS needs over a hundred passes
per model. With a few dozen features, Newton's method needs about seven. Each task aggregates the
gradients and Hessians of all candidates at once, so a full cross-validated search takes the same
seven passes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from anchorline.models.linear import LinearModel

_MAX_ITERATIONS = 100
_NO_FOLD = -1

# Convergence is quadratic, so after a step this small the weights are accurate to about 1e-10.
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class ModelSpec:
    """A model that minimizes mean log loss plus `penalty` times the sum of squared weights."""

    names: tuple[str, ...]
    penalty: float


@dataclass(frozen=True)
class FitResult:
    """A model fitted on all examples and its mean cross-validation log loss, if available."""

    model: LinearModel
    validation_loss: float | None


def fit_logistic(
    examples: DataFrame,
    label_col: str,
    candidates: Sequence[ModelSpec],
    fold: Column | None = None,
) -> list[FitResult] | None:
    """Fit all candidates on the rows labelled 0 or 1. Return None if either class is missing.

    `fold` assigns rows to a few cross-validation folds, numbered from 0. A fold is held out only
    if the remaining folds contain both classes. `examples` is scanned once per iteration, so it
    should be materialized.
    """
    feature_names = list(
        dict.fromkeys(name for candidate in candidates for name in candidate.names)
    )
    train_df = _select_training_rows(
        examples, label_col, lit(0) if fold is None else fold, feature_names
    )
    fold_outcomes = train_df.select("fold", "outcome").distinct().collect()
    held_out = [
        fold_id
        for fold_id in sorted({_NO_FOLD, *(row.fold for row in fold_outcomes)})
        if len({row.outcome for row in fold_outcomes if row.fold != fold_id}) == 2
    ]
    if not held_out:
        return None

    solvers = [
        [_NewtonSolver(c, feature_names, [fold_id]) for fold_id in held_out]
        for c in candidates
    ]
    _run_solvers(train_df, [solver for group in solvers for solver in group])
    return [
        FitResult(full_solver.model(), _compute_validation_loss(fold_solvers))
        for full_solver, *fold_solvers in solvers
    ]


def fit_expanding_windows(
    examples: DataFrame,
    label_col: str,
    candidate: ModelSpec,
    cutoff_col: str,
    cutoffs: Sequence[int],
) -> list[LinearModel]:
    """Fit one model per cutoff on the rows where `cutoff_col` is at most that cutoff.

    `cutoffs` must be ascending, and each window must contain both classes. All models are fitted
    in the same passes over the data.
    """
    if not cutoffs:
        return []
    fold_expr = F.size(
        F.filter(lit(list(cutoffs)), lambda cutoff: cutoff < col(cutoff_col))
    )
    feature_names = list(candidate.names)
    train_df = _select_training_rows(
        examples.filter(col(cutoff_col) <= cutoffs[-1]),
        label_col,
        fold_expr,
        feature_names,
    )
    folds = list(range(len(cutoffs)))
    solvers = [
        _NewtonSolver(candidate, feature_names, folds[fold + 1 :]) for fold in folds
    ]
    _run_solvers(train_df, solvers)
    return [solver.model() for solver in solvers]


def _select_training_rows(
    examples: DataFrame, label_col: str, fold: Column, feature_names: list[str]
) -> DataFrame:
    return examples.filter(col(label_col).isin(0, 1)).select(
        col(label_col).cast("double").alias("outcome"),
        fold.alias("fold"),
        *feature_names,
    )


class _NewtonSolver:
    """Newton solver for one candidate, excluding held-out folds. The last weight is the intercept."""

    def __init__(
        self, candidate: ModelSpec, all_feature_names: list[str], held_out: list[int]
    ):
        self.candidate = candidate
        self.held_out = held_out
        self.columns = [
            *map(all_feature_names.index, candidate.names),
            len(all_feature_names),
        ]
        self.weights = np.zeros(len(self.columns))
        self.finished = False
        self.held_out_rows = self.held_out_loss = 0.0
        self._objective = np.inf
        self._step = np.zeros(len(self.columns))

    def advance(self, sums: np.ndarray) -> None:
        size = len(self.weights)
        num_rows, loss, self.held_out_rows, self.held_out_loss = sums[:4]
        gradient = sums[4 : 4 + size]
        hessian = sums[4 + size :].reshape(size, size)
        l2_diagonal = np.append(np.full(size - 1, 2 * self.candidate.penalty), 0)
        objective = loss / num_rows + l2_diagonal @ self.weights**2 / 2
        if objective > self._objective + 1e-12:
            # The last step increased the objective, so backtrack by halving it.
            self._step /= 2
            self.weights += self._step
            return
        self._objective = objective
        self._step = np.linalg.solve(
            hessian / num_rows + np.diag(l2_diagonal),
            gradient / num_rows + l2_diagonal * self.weights,
        )
        self.weights -= self._step
        self.finished = np.abs(self._step).max() < _STEP_TOLERANCE

    def model(self) -> LinearModel:
        *weights, intercept = self.weights.tolist()
        weights_by_name = dict(zip(self.candidate.names, weights))
        return LinearModel(weights_by_name, intercept, self.candidate.penalty)


def _run_solvers(train_df: DataFrame, solvers: list[_NewtonSolver]) -> None:
    for _ in range(_MAX_ITERATIONS):
        for solver, sums in zip(solvers, _sum_derivatives(train_df, solvers)):
            solver.advance(sums)
        solvers = [solver for solver in solvers if not solver.finished]
        if not solvers:
            return
    raise RuntimeError(
        f"No convergence within {_MAX_ITERATIONS} passes: {solvers[0].candidate}"
    )


def _compute_validation_loss(fold_solvers: list[_NewtonSolver]) -> float | None:
    num_rows = sum(solver.held_out_rows for solver in fold_solvers)
    return (
        float(sum(solver.held_out_loss for solver in fold_solvers) / num_rows)
        if num_rows
        else None
    )


def _sum_derivatives(
    train_df: DataFrame, solvers: list[_NewtonSolver]
) -> list[np.ndarray]:
    """Sum each solver's training and held-out counts and losses, gradient and Hessian in one pass."""
    states = [(solver.columns, solver.weights, solver.held_out) for solver in solvers]
    lengths = [
        4 + len(solver.columns) * (len(solver.columns) + 1) for solver in solvers
    ]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(sum(lengths))
        for batch in batches:
            outcome, fold, *feature_values = (
                column.to_numpy() for column in batch.columns
            )
            design_matrix = np.column_stack([*feature_values, np.ones(len(outcome))])
            batch_sums = []
            for columns, weights, held_out in states:
                x = design_matrix[:, columns]
                is_train = ~np.isin(fold, held_out)
                logits = x @ weights
                loss = np.logaddexp(0, logits) - outcome * logits
                probability = np.exp(-np.logaddexp(0, -logits))
                batch_sums += [
                    [
                        is_train.sum(),
                        loss[is_train].sum(),
                        (~is_train).sum(),
                        loss[~is_train].sum(),
                    ],
                    x.T @ (is_train * (probability - outcome)),
                    ((x.T * (is_train * probability * (1 - probability))) @ x).ravel(),
                ]
            totals += np.concatenate(batch_sums)
        yield pa.record_batch({"totals": [totals]})

    partial_sums = train_df.mapInArrow(sum_partition, "totals array<double>")
    totals = (
        partial_sums.agg(Summarizer.sum(array_to_vector("totals"))).first()[0].toArray()
    )
    return np.split(totals, np.cumsum(lengths)[:-1])

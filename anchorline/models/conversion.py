"""Predict `converted` from the features of labelled anchors.

Models are trained on anchors up to `last_training_day`; later anchors are used only for evaluation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from anchorline.models.linear import LinearModel
from anchorline.models.logistic import ModelSpec, FitResult, fit_logistic
from anchorline.operators.features import add_features
from anchorline.operators.measures import (
    STANDARD_FEATURES,
    Feature,
    feature_grid,
    get_feature_names,
)
from anchorline.operators.statistics import auc, log_scale
from anchorline.sources import files
from anchorline.sources.tables import small_table
from anchorline.sources.workspace import materialize

DEFAULT_PENALTY = 0.005
PENALTIES = (0.0005, 0.002, 0.01, 0.05, 0.25)
CANDIDATE_RANGES = (0, 7, 14, 28, 61, 92, 182, 365)

_NUM_FOLDS = 3


def build_labelled_examples(
    labels: DataFrame,
    sessions: DataFrame,
    features: Sequence[Feature],
    last_training_day: int,
) -> DataFrame:
    """Add log-scaled features and a `split` column (train, test or unused) to the label rows."""
    split_sql = f"""CASE WHEN converted IN (0, 1) AND eventdate <= {last_training_day} THEN 'train'
                     WHEN converted IN (0, 1) AND eventdate > {last_training_day} THEN 'test'
                     ELSE 'unused' END"""
    scaled = log_scale(
        add_features(labels, sessions, features), get_feature_names(features)
    )
    return materialize(scaled.withColumn("split", expr(split_sql)), "examples")


def fit_and_score(
    labels: DataFrame,
    sessions: DataFrame,
    model_path: str,
    last_training_day: int,
    features: Sequence[Feature] = STANDARD_FEATURES,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit and save a logistic model, then reload it to predict a `probability` for each label row.

    If the training set is missing a class, no model is saved and all probabilities are null.
    """
    spark = labels.sparkSession
    files.require_absent(spark, model_path)
    examples = build_labelled_examples(labels, sessions, features, last_training_day)
    candidate = ModelSpec(tuple(get_feature_names(features)), penalty)
    fits = fit_logistic(examples.filter("split = 'train'"), "converted", [candidate])
    probability = lit(None).cast("double")
    if fits:
        fits[0].model.save(spark, model_path)
        probability = LinearModel.load(spark, model_path).probability()
    in_training = expr("split = 'train' AS in_training")
    return examples.select("label_id", in_training, probability.alias("probability"))


def tune_and_score(
    labels: DataFrame,
    sessions: DataFrame,
    output_path: str,
    last_training_day: int,
    features: Sequence[Feature] = STANDARD_FEATURES,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Tune the L2 penalty by cross-validation on the training set and `score` every label row.

    Writes the best `model`, the evaluated `settings` and the test AUC (`quality`) under
    `output_path`. If the training set is missing a class, every score is 0.5.
    """
    spark = labels.sparkSession
    files.require_absent(spark, output_path)
    examples = build_labelled_examples(labels, sessions, features, last_training_day)
    candidates = [
        ModelSpec(tuple(get_feature_names(features)), penalty) for penalty in penalties
    ]
    fits = _cross_validate(examples, candidates) or [
        FitResult(LinearModel({}, 0.0, 0.0), None)
    ]
    best_fit = min(fits, key=lambda fit: (fit.validation_loss or 0, -fit.model.penalty))

    best_fit.model.save(spark, f"{output_path}/model")
    cv_results = [
        (fit.model.penalty, fit.validation_loss, fit is best_fit) for fit in fits
    ]
    schema = "penalty double, validation_loss double, chosen boolean"
    small_table(spark, cv_results, schema).write.parquet(f"{output_path}/settings")
    scored = examples.withColumn("score", best_fit.model.probability())
    metrics = auc(scored.filter("split = 'test'"), ["score"], "converted").drop(
        "feature_name"
    )
    metrics.withColumnRenamed("auc", "test_auc").write.parquet(f"{output_path}/quality")
    return scored.select("label_id", "split", "score")


def select_ranges(
    labels: DataFrame,
    sessions: DataFrame,
    last_training_day: int,
    ranges: Sequence[int] = CANDIDATE_RANGES,
    min_gain_share: float = 0.97,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Run greedy forward selection over day ranges and return one row per evaluated subset.

    Each `step` adds the range that lowers the cross-validated log loss most. `gain_share` is the
    improvement over an intercept-only model, as a fraction of the full model's improvement; step 0
    reports these two baselines. The first subset to reach `min_gain_share` is `chosen`. `test_auc`
    does not affect selection. The result is empty if there are too few labels to cross-validate.
    """
    spark, ranges = labels.sparkSession, tuple(sorted(set(ranges)))
    schema = (
        "step int, day_ranges array<int>, validation_loss double, gain_share double, "
        "test_auc double, chosen boolean"
    )
    examples = build_labelled_examples(
        labels, sessions, feature_grid(ranges), last_training_day
    )
    fits: dict[tuple[int, ...], FitResult] = {}

    def evaluate_subsets(subsets: list[tuple[int, ...]]) -> None:
        pending = [subset for subset in dict.fromkeys(subsets) if subset not in fits]
        candidates = [
            ModelSpec(tuple(get_feature_names(feature_grid(subset))), penalty)
            for subset in pending
        ]
        if candidates:
            fits.update(zip(pending, _cross_validate(examples, candidates) or []))

    def expand_subset(subset: tuple[int, ...]) -> list[tuple[int, ...]]:
        return [
            tuple(sorted((*subset, day_range)))
            for day_range in ranges
            if day_range not in subset
        ]

    def compute_gain(subset: tuple[int, ...]) -> float:
        return fits[()].validation_loss - fits[subset].validation_loss

    evaluate_subsets([(), ranges, *expand_subset(())])
    if not fits or fits[()].validation_loss is None:
        return small_table(spark, [], schema)
    best_subset = ()
    while best_subset != ranges and compute_gain(
        best_subset
    ) < min_gain_share * compute_gain(ranges):
        evaluate_subsets(expand_subset(best_subset))
        best_subset = max(expand_subset(best_subset), key=compute_gain)

    score_columns = {
        f"set_{i}": fit.model.output() for i, fit in enumerate(fits.values())
    }
    test_examples = examples.filter("split = 'test'").withColumns(score_columns)
    metrics = auc(test_examples, list(score_columns), "converted")
    test_auc = {row.feature_name: row.auc for row in metrics.collect()}
    rows = [
        (
            0 if subset == ranges else len(subset),
            list(subset),
            fit.validation_loss,
            (
                compute_gain(subset) / compute_gain(ranges)
                if compute_gain(ranges) > 0
                else None
            ),
            test_auc[name],
            subset == best_subset,
        )
        for name, (subset, fit) in zip(score_columns, fits.items())
    ]
    return small_table(spark, rows, schema)


def _cross_validate(
    examples: DataFrame, candidates: Sequence[ModelSpec]
) -> list[FitResult] | None:
    # A customer's anchors share session history, so keep them in one fold to avoid leakage.
    fold = pmod(xxhash64("cid"), lit(_NUM_FOLDS))
    return fit_logistic(
        examples.filter("split = 'train'"), "converted", candidates, fold
    )

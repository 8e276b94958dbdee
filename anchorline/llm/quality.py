"""Document quality filtering with two fixed rules and an isolation forest over text statistics.

Instead of using a hand-tuned threshold for each statistic, the forest learns which combinations
are typical of good documents. Labelled documents calibrate the anomaly score threshold.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr

from anchorline.llm.columns import add_text_columns
from anchorline.llm.isolation import IsolationForest
from anchorline.llm.sampling import sample_rows
from anchorline.llm.words import (
    Words,
    to_code_points,
    splitmix64,
    split_words,
    hash_windows,
)
from anchorline.operators.lanes import spread_join
from anchorline.sources.workspace import temporary

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Isolation forest features. All are rates, so length alone does not make a document an outlier.
# The smoothing term of 20 keeps a single symbol or line from dominating a very short document.
RATE_EXPRESSIONS = (
    "word_chars / greatest(n_words, 1)",
    "n_symbols / (n_words + 20)",
    "n_marks / (n_words + 20)",
    "n_capitals / (n_words + 20)",
    "n_dup_lines / (n_lines + 20)",
)

_WHITE_SPACE = " \t\n\v\f\r"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_marks",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_SCORE_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A fitted isolation forest and the anomaly score `threshold` above which documents fail."""

    forest: IsolationForest
    threshold: float


def add_rule_statistics(
    docs: DataFrame,
    text_col: str = "text",
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add counts over each row's full text, and flag short or repetitive texts as `base_failed`.

    `n_words` counts words delimited by ASCII whitespace, and `word_chars` their code points.
    `n_symbols` counts the `SYMBOLS`, `n_marks` all punctuation and symbols, and `n_capitals`
    uppercase letters. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts words in 5-grams that occur more than once. Null or empty
    text gets 0 for every count and fails.
    """

    def compute_counts(texts: pa.Array) -> dict:
        words = split_words(texts)
        return {
            "n_words": np.bincount(words.owners, minlength=len(texts)),
            "n_repeat_words": np.bincount(
                words.owners[_flag_repeated_words(words)], minlength=len(texts)
            ),
            **_count_characters(texts),
            **_count_lines(texts),
        }

    stats_df = add_text_columns(
        docs, text_col, compute_counts, ", ".join(f"{n} long" for n in _COUNT_COLUMNS)
    )
    is_repetitive = (
        100 * stats_df.n_repeat_words > max_repeat_percent * stats_df.n_words
    )
    return stats_df.withColumn(
        "base_failed", (stats_df.n_words < max(min_words, 1)) | is_repetitive
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    label_col: str = "quality",
    trees: int = 100,
    tree_size: int = 2048,
    max_training_rows: int = 20_000,
    default_threshold: float = 0.7,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the rows from `add_rule_statistics` that pass the base rules.

    `statistics` is read more than once, so it is best materialized first.

    `labels` marks ids as good (1) or bad (0); conflicting labels resolve to bad. The forest is
    trained on at most `max_training_rows` good rows, because low-quality documents are too common
    to be outliers in the full data. If no row is labelled good, all passing rows are sampled
    instead. The threshold minimizes classification error on all labelled rows, and falls back to
    `default_threshold` unless both classes are present.
    """
    features_df = statistics.filter(~statistics.base_failed).select(
        col(id_col).alias("id"), _rate_features().alias("rates")
    )
    resolved_labels = (
        labels.select(col(id_col).alias("id"), col(label_col).cast("int").alias("good"))
        .filter("good IN (0, 1)")
        .groupBy("id")
        .agg(F.min("good").alias("good"))
    )
    with temporary(
        spread_join(features_df, resolved_labels, ["id"], "rates"), "marked-rates"
    ) as labelled_df:
        training_df = (
            features_df
            if labelled_df.filter("good = 1").isEmpty()
            else labelled_df.filter("good = 1")
        )
        sample = sample_rows(training_df.select("id", "rates"), max_training_rows, seed)
        forest = IsolationForest.grow(
            _to_matrix(sample.toArrow()["rates"]), trees, tree_size, seed
        )
        score_bin = ceil(_anomaly_score(forest, col("rates")) * _SCORE_BINS)
        histogram_rows = labelled_df.groupBy("good", score_bin).count().collect()

    counts = np.zeros((2, _SCORE_BINS + 1), np.int64)
    for label, bin_index, doc_count in histogram_rows:
        counts[label, bin_index] = doc_count
    return QualityModel(forest, _find_best_threshold(*counts) or default_threshold)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add `anomaly_score` and `kept` to the output of `add_rule_statistics`.

    A row is kept if it passes the base rules and its score is at most the threshold. Rows are
    scored independently, so duplicates get the same result and empty input produces empty output.
    """
    scored_df = statistics.withColumn(
        "anomaly_score", _anomaly_score(model.forest, _rate_features())
    )
    is_inlier = scored_df.anomaly_score <= model.threshold
    return scored_df.withColumn("kept", ~scored_df.base_failed & is_inlier)


def _flag_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    word_hashes = splitmix64((words.owners << 32 | words.ids).astype(np.uint64))
    starts, ngram_hashes = hash_windows(word_hashes, words.owners, REPEAT_WINDOW)
    _, ngram_ids, occurrences = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts[occurrences[ngram_ids] > 1, None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    return is_repeated


def _count_characters(texts: pa.Array) -> dict:
    codes, starts = to_code_points(texts)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    predicates = {
        "word_chars": lambda character: character not in _WHITE_SPACE,
        "n_symbols": lambda character: character in SYMBOLS,
        "n_marks": lambda character: unicodedata.category(character)[0] in "PS",
        "n_capitals": str.isupper,
    }
    counts = {}
    for name, predicate in predicates.items():
        lookup = np.zeros(distinct_codes[-1] + 1, np.int32)
        lookup[distinct_codes] = [predicate(chr(code)) for code in distinct_codes]
        counts[name] = np.add.reduceat(lookup[codes], starts[:-1], dtype=np.int32)
    return counts


def _count_lines(texts: pa.Array) -> dict:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim(lines, _WHITE_SPACE), "")
    text_indices = (
        pc.list_parent_indices(lines_per_text).filter(is_non_blank).to_numpy()
    )
    line_ids = lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    total = np.bincount(text_indices, minlength=len(texts))
    distinct = np.bincount(
        np.unique(text_indices << 32 | line_ids) >> 32, minlength=len(texts)
    )
    return {"n_lines": total, "n_dup_lines": total - distinct}


def _rate_features() -> Column:
    return array(*map(expr, RATE_EXPRESSIONS))


def _to_matrix(rates: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(rates).to_numpy().reshape(-1, len(RATE_EXPRESSIONS))


def _anomaly_score(forest: IsolationForest, rates: Column) -> Column:
    @arrow_udf("double")
    def anomaly_score(batch: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_matrix(batch)))

    return anomaly_score(rates)


def _find_best_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray
) -> float | None:
    """Return the threshold that maximizes good minus bad documents kept.

    Ties resolve to the middle of the tied score bins. Return None if either class is empty.
    """
    if not (bad_counts.any() and good_counts.any()):
        return None
    gain = np.cumsum(good_counts - bad_counts)
    best_bins = np.flatnonzero(gain == gain.max())
    return best_bins[len(best_bins) // 2].item() / _SCORE_BINS

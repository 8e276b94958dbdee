import random
from collections import Counter

import numpy as np
import pytest

from anchorline.llm.isolation import IsolationForest
from anchorline.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    add_rule_statistics,
)
from anchorline.llm.saved_models import load_model, save_model
from anchorline.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def example(number: int) -> tuple[int, str]:
    """Generate a (doc_id, text) row, corrupting every tenth document in one of three ways."""
    rng = random.Random(number)
    sentences = [
        generate_text(rng.getrandbits(32), rng.randint(4, 20)) for _ in range(8)
    ]
    text = " ".join(
        s.capitalize() + rng.choice([".", ".", "?", " & Co."]) for s in sentences
    )
    corrupted_texts = [
        text.replace(" ", " | "),
        text.replace(" ", "$$$ "),
        text.upper().replace(" ", "!! "),
    ]
    return number, text if number % 10 else corrupted_texts[number % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, [*map(example, range(900)), *EDGE_CASE_ROWS])
    )
    labels = [(n, int(n % 10 > 0)) for n in range(700)] + [
        (None, 0),
        (1, None),
        (0, 1),
        (2, 1),
    ]
    labels_df = with_conflicting_columns(small_table(spark, labels, LABELS_SCHEMA))
    return fit_quality_model(add_rule_statistics(docs), labels_df)


def test_rule_statistics_match_reference(spark, as_if_large):
    fragments = [
        "a ",
        "a b ",
        "b\n",
        "\n",
        "\r\n",
        " ",
        "é#",
        "<😀>",
        " ",
        "a a a a a\t",
    ]
    rows = [
        (n, "".join(random.Random(n).choices(fragments, k=n % 40))) for n in range(400)
    ]
    rows += [
        (n, "v w x y z " * 2 + " ".join(map(str, range(n)))) for n in (39, 40)
    ] + EDGE_CASE_ROWS
    expected = [(doc_id, *reference_statistics(text)) for doc_id, text in rows]
    assert_same_rows(
        add_rule_statistics(documents(spark, rows)).select("doc_id", *BASE_COLUMNS),
        expected,
    )


def test_isolation_forest_scores_outliers_highest():
    points = np.random.default_rng(1).normal(size=(2000, 3)) * [1, 100, 0]
    forest = IsolationForest.grow(points, trees=100, tree_size=256, seed=1)
    centre_score, edge_score, outlier_score = forest.scores(
        np.array([[0, 0, 0], [2, 0, 0], [6, 600, 0]], float)
    )
    assert (
        0 < centre_score < 0.5
        and centre_score < edge_score < outlier_score < 1
        and outlier_score > 0.7
    )


def test_classifies_unseen_clean_and_corrupted_documents(spark, model):
    stats_df = add_rule_statistics(documents(spark, map(example, range(1000, 1400))))
    scored_rows = score_quality(stats_df, model).collect()
    assert not any(row.base_failed for row in scored_rows)
    assert sum(row.kept != (row.doc_id % 10 > 0) for row in scored_rows) <= 4


def test_edge_case_rows(spark, model):
    scored_df = score_quality(
        add_rule_statistics(with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))),
        model,
    )
    assert_only_replaced(scored_df, "n_words kept")
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row.anomaly_score < 1 and not (row.base_failed and row.kept)
        for row in scored_rows
    )


def test_only_base_rules_apply_without_training_data(spark, model):
    empty_df = add_rule_statistics(documents(spark, []))
    assert score_quality(empty_df, model).collect() == []
    empty_model = fit_quality_model(empty_df, small_table(spark, [], LABELS_SCHEMA))
    scored_df = score_quality(
        add_rule_statistics(documents(spark, [example(0), (1, "short")])), empty_model
    )
    assert_same_rows(scored_df.select("doc_id", "kept"), [(0, True), (1, False)])


def test_reloaded_model_produces_same_scores(spark, model, out):
    save_model(spark, model, out)
    stats_df = add_rule_statistics(documents(spark, map(example, range(1000, 1020))))
    loaded_model = load_model(spark, QualityModel, out)
    assert (
        score_quality(stats_df, loaded_model).collect()
        == score_quality(stats_df, model).collect()
    )

import random
from itertools import accumulate

import pytest

from anchorline.llm.saved_models import load_model, save_model
from anchorline.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from anchorline.sources.tables import small_table
from tests.llm.corpus import (
    INSULTS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    generate_text,
    with_conflicting_columns,
    with_insults,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(number: int) -> tuple[int, str]:
    text = generate_text(number, 60 + number % 200)
    return number, with_insults(text, number) if number % 5 == 0 else text


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data where a third of the examples are near-duplicates of one toxic text."""
    near_duplicates = [
        (n, f"{example(50)[1]} {generate_text(n, 3)}") for n in range(400, 600)
    ]
    docs = documents(
        spark, [*map(example, range(400)), *near_duplicates, *EDGE_CASE_ROWS]
    )
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(600)]
    labels += [
        (0, 1),
        (5, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9000, 0),
        (9001, 0),
        (777, 1),
    ]
    return fit_toxicity_model(
        with_conflicting_columns(docs),
        with_conflicting_columns(small_table(spark, labels, LABELS_SCHEMA)),
    )


def reference_segments(scores: list[int], low: int, high: int) -> list[tuple[int, int]]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    start, end = max(
        candidates, key=lambda s: (sum(scores[slice(*s)]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    left = reference_segments(scores, low, start)
    right = reference_segments(scores, end, high)
    return [*left, (start, end - 1), *right]


def test_maximal_segments_match_reference():
    for seed in range(400):
        scores = random.Random(seed).choices(range(-6, 6), k=seed % 30)
        prefix_sums, positive_indices = [0, *accumulate(scores)], [
            n for n, s in enumerate(scores) if s > 0
        ]
        actual = find_maximal_segments(
            [prefix_sums[n] for n in positive_indices],
            [prefix_sums[n + 1] for n in positive_indices],
        )
        expected = reference_segments(scores, 0, len(scores))
        assert [
            (positive_indices[first], positive_indices[last]) for first, last in actual
        ] == expected


def test_classifies_unseen_documents(spark, model):
    assert set(model.lexicon.words) == set(INSULTS) and model.lexicon.background < 0
    for row in score_toxicity(
        documents(spark, map(example, range(1000, 1200))), model
    ).collect():
        assert (
            row.predicted
            == (row.doc_id % 5 == 0)
            == (row.score >= 0.5)
            == bool(row.passages)
        )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Grumbix, ZONKWIT! kari fleebnor"
    second = "zonkwits grumbixes fleebnor"
    text = f"😀 İ {first} {LONG_TEXT} {second}."
    row = score_toxicity(documents(spark, [(1, text)]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.predicted == 1


def test_same_passage_scores_lower_in_longer_text(spark, model):
    rows = [(n, f"grumbix {generate_text(1, n)}") for n in (10, 1000, 100_000)]
    scored_rows = (
        score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert scored_rows[0].score > scored_rows[1].score > scored_rows[2].score


def test_edge_case_rows(spark, model, as_if_large):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    assert_only_replaced(scored_df, "n_words passages score predicted")
    scored_rows = scored_df.collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and len({row.score for row in scored_rows}) == 1
    )
    assert all(0 <= row.score < 0.5 and row.passages == [] for row in scored_rows)


def test_empty_tables(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
    empty_model = fit_toxicity_model(
        documents(spark, []), small_table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(documents(spark, [example(0)]), empty_model).first().predicted
        == 0
    )


def test_reloaded_model_produces_same_scores(spark, model, out):
    save_model(spark, model, out)
    docs = documents(spark, map(example, range(1000, 1020)))
    loaded_model = load_model(spark, ToxicityModel, out)
    assert (
        score_toxicity(docs, loaded_model).collect()
        == score_toxicity(docs, model).collect()
    )

import pytest

from anchorline.llm.language import LanguageModel, fit_language_model, identify_language
from anchorline.llm.sampling import sample_per_class
from anchorline.llm.saved_models import load_model, save_model
from anchorline.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit on data with `vo` in two scripts, wrong and null labels, and a heavily duplicated text."""
    scripts = [("ka", "ka"), ("vo", "vo"), ("ру", "vo")]
    rows = [
        (generate_text(n, 20 + n, script), lang)
        for n in range(90)
        for script, lang in scripts
    ]
    rows += [(generate_text(n, 50, "ру"), "ka") for n in range(100, 106)]
    rows += [(generate_text(0, 40), "ka")] * 140 + [
        (None, "ka"),
        ("123", "xx"),
        (generate_text(1, 9), None),
    ]
    return fit_language_model(
        with_conflicting_columns(small_table(spark, rows, SCHEMA))
    )


def test_identifies_language_of_unseen_text_in_either_script(spark, model):
    scripts = ["ka", "vo", "ру"] * 30
    rows = [
        (n, generate_text(1000 + n, 5 + n, script)) for n, script in enumerate(scripts)
    ]
    for row in identify_language(documents(spark, rows), model).collect():
        assert row.lang_pred == ("ka" if scripts[row.doc_id] == "ka" else "vo")
        assert 0 < row.score <= 1 and not row.rejected


def test_unknown_languages_are_rejected_but_have_a_prediction(spark, model):
    texts = [
        "Το γρήγορο καφέ σκυλί πηδά πάνω από τον φράχτη κάθε πρωί " * 5,
        "Zażółć gęślą jaźń, pchnąć w tę łódź jeża czy osiem skrzyń fig, myjąc przy tym żyrafę",
    ]
    predictions = identify_language(documents(spark, enumerate(texts)), model).collect()
    assert all(row.rejected and row.lang_pred in ("ka", "vo") for row in predictions)


def test_prediction_uses_full_text(spark, model):
    text = generate_text(5, 500) + " " + generate_text(6, 5000, "vo")
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "vo"
    )


def test_handles_edge_case_rows(spark, model, as_if_large):
    result = identify_language(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    )
    assert_only_replaced(result, "lang_pred score rejected")
    predictions = result.collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    assert len({row.score for row in predictions if row.doc_id == -5}) == 1
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("ka", "vo")
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_handles_empty_input(spark, model):
    assert identify_language(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(small_table(spark, [], SCHEMA))
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "int(id < 10) AS rare")
    first, second = (
        sample_per_class(df.repartition(n), "rare", 50, 1).collect() for n in (2, 7)
    )
    assert set(first) == set(second)
    assert sum(row.rare for row in first) == 10 and 40 <= len(first) <= 60


def test_reloaded_model_returns_same_predictions(spark, model, out):
    save_model(spark, model, out)
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (2, generate_text(2, 30, "ру")),
            (3, "σκυλί"),
            (4, None),
        ],
    )
    loaded = load_model(spark, LanguageModel, out)
    assert (
        identify_language(docs, loaded).collect()
        == identify_language(docs, model).collect()
    )

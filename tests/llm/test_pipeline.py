from collections import Counter

import pytest

import corpus_pipeline
from anchorline.sources.tables import small_table, table_path
from anchorline.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    with_conflicting_columns,
    with_insults,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_each_stage_processes_previous_stage_output(spark, out):
    languages = ["ka", "vo"] * 150
    texts = {
        n: generate_text(n + 50, 80 + n, language)
        for n, language in enumerate(languages)
    }
    toxic_ids = set(range(0, 300, 7))
    rows = [
        (
            n,
            with_insults(text, n) if n in toxic_ids else text,
            languages[n],
            "aaaaabc"[n // 7 % 7],
        )
        for n, text in texts.items()
    ]
    unknown_language_row = (
        400,
        "Το γρήγορο καφέ σκυλί πηδά πάνω από τον φράχτη",
        None,
        "a",
    )
    duplicates = [(401, *rows[1][1:]), (402, texts[2] + " kari", "ka", None), rows[3]]
    edge_cases = [(*row, None, None) for row in EDGE_CASE_ROWS]
    labels = [(n, int(n in toxic_ids)) for n in range(200)]
    small_table(spark, labels, LABELS_SCHEMA).write.parquet(table_path(out, "labels"))

    docs = with_conflicting_columns(
        small_table(
            spark,
            [*rows, unknown_language_row, *duplicates, *edge_cases],
            DOCUMENTS_SCHEMA,
        )
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, out), name)
        per_doc_df = docs.filter("piece = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in per_doc_df.select("doc_id").collect()
        )

    assert {*texts, 401, 402, -5, 9008} <= set(id_counts["language_id"])
    assert not {400, *range(9000, 9005)} & set(id_counts["language_id"])
    assert id_counts["language_id"] - id_counts["toxicity"] == Counter(toxic_ids)
    assert id_counts["toxicity"] - id_counts["near_dedup"] == Counter([401, 402, 3, -5])
    assert (
        id_counts["near_dedup"]
        != id_counts["mixing"]
        <= id_counts["near_dedup"] + id_counts["near_dedup"]
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_tables(spark, out):
    small_table(spark, [], DOCUMENTS_SCHEMA).write.parquet(table_path(out, "documents"))
    small_table(spark, [], LABELS_SCHEMA).write.parquet(table_path(out, "labels"))
    assert corpus_pipeline.run(spark, out).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    input_dir, other_input_dir, output_dir = (
        str(tmp_path / name) for name in ("tables", "others", "output")
    )
    for directory in (input_dir, other_input_dir):
        spark.range(100).toDF("doc_id").write.parquet(
            table_path(directory, "documents")
        )
    calls = []

    def make_filter_stage(condition: str):
        return lambda spark, docs, sf_dir: calls.append(condition) or docs.filter(
            condition
        )

    stages = [("even", make_filter_stage("doc_id % 2 = 0"))]
    failing_stage = make_filter_stage("if(doc_id = 98, raise_error('stopped'), true)")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages, ("small", failing_stage)])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, output_dir)

    calls.clear()
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages, ("small", make_filter_stage("doc_id < 10"))],
    )
    corpus_pipeline.main([input_dir, output_dir])
    assert capsys.readouterr().out.endswith("even\t50\nsmall\t5\n")
    assert corpus_pipeline.run(spark, input_dir, output_dir).count() == 5 and calls == [
        "doc_id < 10"
    ]
    with pytest.raises(ValueError, match="was begun with"):
        corpus_pipeline.run(spark, other_input_dir, output_dir)

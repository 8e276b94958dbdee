"""Evaluate the learned operators on the sample tables against held-out labels or brute force."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from anchorline.llm import queries
from anchorline.sources.tables import table_path
from tests.support import get_sample_dir


def read_sample_column(table: str, column: str) -> dict:
    rows = pq.read_table(
        table_path(get_sample_dir("sf0.01"), table), columns=["doc_id", column]
    )
    return dict(zip(*rows.to_pydict().values()))


def in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


@pytest.fixture(scope="module")
def misleading_dir(tmp_path_factory):
    """Write the sample tables with incorrect labels on held-out rows to detect label leakage."""
    output_dir = str(tmp_path_factory.mktemp("misleading"))
    for table, column, fold, wrong_label in [
        ("documents", "lang", (2, 4), "xx"),
        ("labels", "toxic", (0, 5), 1),
    ]:
        pdf = pq.read_table(table_path(get_sample_dir("sf0.01"), table)).to_pandas()
        pdf.loc[[in_fold(doc_id, *fold) for doc_id in pdf.doc_id], column] = wrong_label
        pdf.to_parquet(table_path(output_dir, table))
    return output_dir


def test_held_out_language_accuracy(spark, misleading_dir):
    labels = read_sample_column("documents", "lang")
    predictions = queries.document_languages(spark, misleading_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: in_fold(n, 2, 4) for n in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        sum(is_correct) >= 0.99 * len(is_correct)
        and sum(row.rejected for row in predictions) <= 2
    )


def test_held_out_toxicity_f1_score(spark, misleading_dir):
    labels = read_sample_column("labels", "toxic")
    predictions = queries.document_toxicity(spark, misleading_dir).collect()
    assert all(row.held_out == in_fold(row.doc_id, 0, 5) for row in predictions)
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in predictions
        if r.held_out and r.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        >= 0.8
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_neighbour_recall(spark, size, record_property):
    table = pq.read_table(table_path(get_sample_dir(size), "embeddings")).sort_by(
        "vec_id"
    )
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {}
    for query_idx in np.flatnonzero(ids % 100 == 0):
        distances = np.linalg.norm(vectors - vectors[query_idx], axis=1)
        distances[query_idx] = np.inf
        nearest_indices = np.argsort(distances, kind="stable")[:10]
        expected |= {
            (ids[query_idx], ids[idx]): distances[idx] for idx in nearest_indices
        }

    actual = queries.embedding_neighbours(spark, get_sample_dir(size)).collect()
    hits = [row for row in actual if (row.query_id, row.vec_id) in expected]
    record_property("recall", len(hits) / len(expected))
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        row.score == pytest.approx(expected[row.query_id, row.vec_id], 1e-12)
        for row in hits
    )

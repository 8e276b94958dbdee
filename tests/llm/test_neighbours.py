import math

import numpy as np
import pytest

from anchorline.llm import neighbours
from anchorline.llm.neighbours import (
    SearchParams,
    Forest,
    build_forest,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
    tune_search_params,
)
from anchorline.llm.saved_models import load_model, save_model
from anchorline.sources.tables import small_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    def find_top_k(query_id: int) -> list[tuple]:
        candidates = (
            (math.dist(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        return sorted(candidates)[:k]

    return [
        (q, rank, n, distance)
        for q in query_ids
        for rank, (distance, n) in enumerate(find_top_k(q), 1)
    ]


@pytest.fixture(scope="module")
def clustered(spark):
    """Build clusters far from the origin, where direction alone barely distinguishes vectors."""
    rng = np.random.default_rng(1)
    points = 50 + 3 * rng.normal(size=(40, 24))[rng.integers(40, size=3000)]
    vectors = dict(
        enumerate((points + rng.normal(size=points.shape)).astype("f4").tolist())
    )
    df = small_table(spark, vectors.items(), SCHEMA)
    return (
        vectors,
        df.filter("vec_id % 50 = 0"),
        build_forest(df, trees=32, shard_size=1500),
    )


def test_exact_search_matches_brute_force(clustered):
    vectors, queries, forest = clustered
    expected = brute_force_neighbours(vectors, list(range(0, 3000, 50)), 10)
    assert_same_rows(
        find_exact_neighbours(forest, queries, 10).drop(*SearchParams._fields), expected
    )


def test_tuned_search_reaches_target_recall_with_few_candidates(clustered):
    _, queries, forest = clustered
    params = tune_search_params(forest, queries, 10, probes=30)
    result = find_nearest_neighbours(forest, queries, 10, params)
    assert params.candidates < 75
    assert measure_recall(result, find_exact_neighbours(forest, queries, 10)) >= 0.9


def test_search_stops_at_first_prefix_length_with_enough_candidates(clustered):
    _, queries, forest = clustered
    exact = find_exact_neighbours(forest, queries, 10).collect()
    approximate = find_nearest_neighbours(
        forest, queries, 10, SearchParams(cells=2, candidates=12)
    ).collect()
    approximate = {(row.query_id, row.neighbour_id) for row in approximate}
    assert {row.candidates <= 12 for row in exact} == {True, False}
    for row in exact:
        assert ((row.query_id, row.neighbour_id) in approximate) == (
            row.candidates <= 12
        )


def test_clustered_queries_probe_few_cells(spark, clustered):
    vectors, queries, _ = clustered
    forest = build_forest(
        small_table(spark, vectors.items(), SCHEMA), trees=8, shard_size=100
    )
    params = tune_search_params(forest, queries, 10, probes=30)
    assert params.cells <= len(forest.centres) / 10
    approximate = find_nearest_neighbours(forest, queries, 10, params).collect()
    exact = {
        (q, n)
        for q, _, n, _ in brute_force_neighbours(vectors, list(range(0, 3000, 50)), 10)
    }
    assert len(
        exact & {(row.query_id, row.neighbour_id) for row in approximate}
    ) >= 0.9 * len(exact)


def test_skewed_cell_is_sharded_and_queried_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 40)
    vectors = {n: [1.0, 1.0] if n < 300 else [float(n), -5.0] for n in range(400)}
    df = small_table(spark, vectors.items(), SCHEMA)
    forest = build_forest(df, trees=2, shard_size=50, max_cells=3)
    sizes = [row.size for row in forest.shards.select("size").collect()]
    assert sum(sizes) == 400 and max(sizes) <= 70
    result = find_nearest_neighbours(
        forest, df, 3, SearchParams(cells=2, candidates=70)
    )
    assert_same_rows(result, brute_force_neighbours(vectors, list(vectors), 3))


def test_handles_edge_case_rows_and_ties(spark, as_if_large):
    valid = {n: [1.0, 2.0] for n in range(30)} | {-1: [0.0, -4.0], 40: [2.0**100, 1.0]}
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [*valid.items(), *enumerate(invalid, 50), (None, [1.0, 2.0])]
    df = with_conflicting_columns(
        small_table(spark, [*rows, (3, [1.0, 2.0]), (4, [9.0, 9.0])], SCHEMA)
    )
    forest = build_forest(df, trees=4, shard_size=12)
    # No cell holds 100 vectors, so queries with k=100 must fall back to searching all other cells.
    for k, cells in [(3, 3), (100, 1)]:
        result = find_nearest_neighbours(
            forest, df, k, SearchParams(cells, candidates=30)
        )
        assert_same_rows(result, brute_force_neighbours(valid, list(valid), k))


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = small_table(spark, rows, SCHEMA)
    forest = build_forest(df)
    assert (
        find_nearest_neighbours(
            forest, df, 5, tune_search_params(forest, df, 5)
        ).collect()
        == []
    )


def test_preserves_double_precision(spark):
    vectors = {n: [1.0 + n * n * 2.0**-40, 1.0] for n in range(20)}
    df = small_table(spark, vectors.items(), "vec_id long, embedding array<double>")
    result = find_nearest_neighbours(
        build_forest(df, trees=2), df, 3, SearchParams(1, candidates=20)
    )
    assert sorted(map(tuple, result.collect())) == brute_force_neighbours(
        vectors, list(vectors), 3
    )


def test_reloaded_forest_returns_same_neighbours(spark, clustered, out):
    _, queries, forest = clustered
    save_model(spark, forest, out)
    first, second = (
        find_nearest_neighbours(
            model, queries, 5, SearchParams(cells=1, candidates=20)
        ).collect()
        for model in (forest, load_model(spark, Forest, out))
    )
    assert len(first) == 300 and sorted(first) == sorted(second)

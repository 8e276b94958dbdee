import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from anchorline.llm import near_duplicates
from anchorline.llm.bagminhash import Banding, build_shingle_bags, compute_signatures
from anchorline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    duplicate_classes,
)
from anchorline.sources import workspace
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def shingle_counts(text: str | None, width: int = 5) -> Counter:
    words = split_words((text or "").lower())
    return Counter(
        tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
    )


def jaccard_similarity(a: Counter, b: Counter) -> float:
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap and overlap / (a.total() + b.total() - overlap)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    bags = {text: shingle_counts(text) for _, text in rows}
    clusters = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        if (
            clusters[a] is not clusters[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    def get_id_and_size(cluster: set) -> tuple:
        ids = [doc_id for doc_id, text in rows if text in cluster]
        return min(set(ids) - {None}, default=None), len(ids)

    return [(doc_id, *get_id_and_size(clusters[text])) for doc_id, text in rows]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_adversarial_rows() -> list[tuple]:
    base = generate_text(1, 120)
    passage = generate_text(2, 80)
    chain_words = generate_text(3, 400).split()
    numbers = [str(n) for n in range(104)]
    texts = [
        *[base] * 90,
        base.upper().replace(" ", "\n "),
        # Near-threshold variants of a text that is itself absent, and a long transitive chain.
        *[apply_random_edits(generate_text(4, 120), n, 1 + n % 3) for n in range(70)],
        *[" ".join(chain_words[n : n + 100]) for n in range(0, 300, 8)],
        # A shared passage with suffixes of varying length, some with their own near duplicate.
        *[f"{passage} {generate_text(100 + n, n)}" for n in range(4, 44)],
        *[f"{passage} {generate_text(100 + n, n)} more" for n in range(24, 44, 4)],
        # Pairs exactly at the similarity threshold and just below it.
        *[" ".join(f"a{n}" for n in numbers[:count]) for count in (104, 84)],
        *[" ".join(f"b{n}" for n in numbers[:count]) for count in (104, 83)],
        # The same shingles with different frequencies.
        *["ha " * count for count in (20, 100, 110)],
        LONG_TEXT + " and an ending",
    ]
    return [*enumerate(random.Random(5).sample(texts, len(texts))), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    "a, b",
    [
        ("x " * 3, "x " * 11),
        ("x " * 1000 + "y " * 5, "x " * 700 + "y " * 90 + "z"),
        (generate_text(1, 300), generate_text(1, 200) + " " + generate_text(2, 150)),
        ("x", "y"),
    ],
    ids=range(4),
)
def test_signature_match_rate_estimates_weighted_jaccard(a, b):
    components = 8192
    expected = jaccard_similarity(shingle_counts(a, 1), shingle_counts(b, 1))
    first, second = compute_signatures(
        build_shingle_bags(pa.array([a, b]), 1), components, seed=3
    )
    std_error = (expected * (1 - expected) / components) ** 0.5
    assert abs(np.mean(first == second) - expected) <= 4 * std_error


def test_signature_is_independent_of_other_rows_in_batch():
    single = compute_signatures(
        build_shingle_bags(pa.array([generate_text(1, 50)]), 5), 64, 0
    )
    batched = compute_signatures(
        build_shingle_bags(
            pa.array(["", generate_text(1, 50), generate_text(2, 900)]), 5
        ),
        64,
        0,
    )
    assert np.isfinite(batched).all() and np.array_equal(single[0], batched[1])


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 0.95, 1.0])
def test_banding_bounds_false_negative_rate(threshold):
    bands, rows_per_band = Banding.for_threshold(threshold, 1e-6)
    assert (1 - threshold**rows_per_band) ** bands <= 1e-6


def test_clusters_match_brute_force(spark, as_if_large):
    rows = make_adversarial_rows()
    small_block_config = SimilarityConfig(block_shingles=12_000)
    result = duplicate_classes(
        with_conflicting_columns(documents(spark, rows)), small_block_config
    )
    assert_only_replaced(result, "class_id")
    assert_same_rows(
        result.select("doc_id", "class_id", "class_size"), brute_force_clusters(rows)
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, generate_text(1, 90)),
        (3, apply_random_edits(generate_text(1, 90), 1, 1)),
        (3, generate_text(1, 90)),
    ]
    result = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert_only_replaced(result)
    expected = [None, -5, 3, 9000, *range(9003, 9009), 2**63 - 1, 2**63 - 1]
    assert Counter(row.doc_id for row in result.select("doc_id").collect()) == Counter(
        expected
    )


def test_large_groups_skip_pairwise_comparison(spark, monkeypatch):
    """Near duplicates match their group's representative; the prefix filter prunes shared passages."""
    base = generate_text(1, 200)
    passage = generate_text(2, 100)
    pool_row_counts = []
    texts = [base, *[apply_random_edits(base, n, 2) for n in range(600)]]
    texts += [f"{passage} {generate_text(100 + n, 40)}" for n in range(600)]
    compare_pools = near_duplicates._links_in_pools

    def count_and_compare(pools, *args):
        pool_row_counts.append(pools.count())
        return compare_pools(pools, *args)

    monkeypatch.setattr(near_duplicates, "_links_in_pools", count_and_compare)
    sizes = (
        duplicate_classes(documents(spark, enumerate(texts)))
        .groupBy("class_size")
        .count()
    )
    assert_same_rows(sizes, [(601, 601), (1, 600)])
    assert pool_row_counts == [0]


def test_shuffle_count_per_step_is_bounded(spark, no_broadcasts, monkeypatch, capsys):
    """The largest step computes group totals over a plain join, using 3 + 2 * 2 shuffles."""
    write_table = workspace.write_table
    shuffle_counts = []

    def count_shuffles_and_write(df, path):
        df.explain()
        shuffle_counts.append(capsys.readouterr().out.count("Exchange"))
        return write_table(df, path)

    monkeypatch.setattr(workspace, "write_table", count_shuffles_and_write)
    rows = [
        (n, apply_random_edits(generate_text(4, 120), n, 1 + n % 3)) for n in range(20)
    ]
    result = duplicate_classes(documents(spark, rows))
    assert max(shuffle_counts) <= 7
    assert_same_rows(
        result.select("doc_id", "class_id", "class_size"), brute_force_clusters(rows)
    )


def test_handles_empty_input(spark):
    assert duplicate_classes(documents(spark, [])).collect() == []

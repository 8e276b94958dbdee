import numpy as np
import pytest

from anchorline.llm.prefix_trees import LABEL_BITS, Shard, compute_hash_labels

PLANES = np.random.default_rng(0).standard_normal((8, 5 * LABEL_BITS))


def grow(vectors: np.ndarray) -> Shard:
    return Shard.grow(np.arange(len(vectors)), vectors, PLANES)


@pytest.mark.parametrize("size", [1, 2, 255, 256, 700])
def test_candidates_have_longest_matching_prefixes(size):
    rng = np.random.default_rng(size)
    shard = grow(rng.normal(size=(size, 8)))
    labels = compute_hash_labels(shard.vectors - shard.centre, PLANES)
    allowed = np.arange(size) != 1
    for query in [labels[0], *compute_hash_labels(rng.normal(size=(10, 8)), PLANES)]:
        heights = np.array(
            [int(diff_bits.min()).bit_length() for diff_bits in labels ^ query]
        )
        required_counts = shard.candidates_needed(query, allowed, np.arange(size))
        for min_candidates in (1, 7, 200, 1000):
            max_height = np.sort(heights[allowed])[:min_candidates][-1]
            expected = np.flatnonzero(allowed & (heights <= max_height)).tolist()
            assert shard.candidates(query, allowed, min_candidates).tolist() == expected
            assert (
                np.flatnonzero(allowed & (required_counts <= min_candidates)).tolist()
                == expected
            )


@pytest.mark.parametrize("scale", [1e-100, 1e-22, 1.0, 1e18, 4e18, 1e19, 1e100])
@pytest.mark.parametrize("spread", [0.0, 1e-12, 1e-4, 1.0])
def test_single_precision_does_not_drop_nearest_neighbours(scale, spread):
    """Results stay exact for clusters too tight, small or large to resolve in single precision."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))[rng.integers(6, size=400)]
    vectors = scale * (centres + spread * rng.normal(size=centres.shape))
    shard = grow(vectors)
    for query in vectors[:25]:
        distances = np.sqrt(np.square(vectors - query).sum(axis=1))
        expected_indices = np.argsort(distances, kind="stable")[:10]
        actual_indices, actual_distances = shard.closest(np.arange(400), query, 10)
        assert actual_indices.tolist() == expected_indices.tolist()
        assert actual_distances.tolist() == distances[expected_indices].tolist()

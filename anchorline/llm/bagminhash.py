"""BagMinHash signatures for multisets of word shingles (Ertl, 2018).

Conceptually, each shingle has a rate-1 Poisson process for every weight level (1, 2, 3, ...), whose
points are assigned to random signature components. A document covers the levels up to the shingle's
count, and each component stores the minimum arrival time over the covered levels. The probability
that two documents match on a component then equals their weighted Jaccard similarity.

Levels are not simulated individually. They form the leaves of a binary tree, and each subtree
({1}, {2}, {3, 4}, {5..8}, ...) runs as a single process that assigns points to levels using random
bits. A process stops once its time exceeds every component of its document's signature.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from anchorline.llm.columns import add_text_columns
from anchorline.llm.words import (
    segmented_arange,
    splitmix64,
    split_words,
    hash_windows,
    hash_words,
)

# Maximum tree depth when assigning a point to a level. Counts above 131,072 are therefore rounded.
_LEVEL_BITS = 16


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for a batch of documents, grouped by document."""

    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, false_negative_rate: float) -> "Banding":
        """Choose LSH bands and rows to meet `false_negative_rate` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the miss chance in (0, 1)"
            )
        rows = max((n for n in range(1, 17) if threshold**n >= 0.3), default=1)
        band_miss_prob = max(1 - threshold**rows, false_negative_rate)
        return cls(math.ceil(math.log(false_negative_rate, band_miss_prob)), rows)


def add_bands(
    docs: DataFrame, banding: Banding, shingle_words: int, seed: int
) -> DataFrame:
    """Add a `bands` column with one LSH key per signature band, computed from the full `text`."""

    def compute_bands(texts: pa.Array) -> dict:
        keys = compute_band_keys(
            build_shingle_bags(texts, shingle_words), banding, seed
        )
        return {
            "bands": pa.FixedSizeListArray.from_arrays(keys.reshape(-1), banding.bands)
        }

    return add_text_columns(docs, "text", compute_bands, "bands array<long>")


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count shingles of `width` lowercased words. Shorter texts are padded to a single shingle."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.bincount(words.owners, minlength=len(texts))
    padded_lens = np.maximum(lengths, width)
    hashes = np.insert(
        hash_words(words), np.repeat(np.cumsum(lengths), padded_lens - lengths), 0
    )
    doc_ids = np.repeat(np.arange(len(texts)), padded_lens)
    positions, shingles = hash_windows(hashes, doc_ids, width)
    doc_ids = doc_ids[positions]

    for doc_shingles in np.split(shingles, np.cumsum(padded_lens - width + 1)[:-1]):
        doc_shingles.sort()
    is_first = np.append(
        True, (shingles[1:] != shingles[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    )
    starts = np.flatnonzero(is_first)
    return ShingleBags(
        doc_ids[starts], shingles[starts], np.diff(starts, append=len(shingles))
    )


def to_occurrence_sets(bags: ShingleBags) -> pa.Array:
    """Expand each bag into a set with one element per occurrence, preserving intersection sizes."""
    elements = np.repeat(bags.shingles, bags.counts).view(np.int64) + segmented_arange(
        bags.counts
    )
    sizes = np.bincount(bags.owners, bags.counts).astype(np.int64)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), elements)


def compute_signatures(bags: ShingleBags, num_components: int, seed: int) -> np.ndarray:
    """Return the minimum arrival time for each signature component, one row per document."""
    doc_ids, streams, rates, cutoffs = _build_poisson_processes(bags, seed)
    signatures = np.full((bags.owners[-1] + 1, num_components), np.inf)
    last_times = np.zeros(len(streams))
    num_sampled = 0
    while len(streams):
        # Sample points for all active processes at once, doubling the total on each iteration.
        counters = np.arange(num_sampled, max(2 * num_sampled, 1), dtype=np.uint64)
        bits = splitmix64(streams + splitmix64(counters)[:, None])
        interarrival_times = np.log(((bits >> np.uint64(32)) + 0.5) * 2.0**-32) / -rates
        times = last_times + np.cumsum(interarrival_times, axis=0)
        level, component = (bits.view("<u2")[:, field::4] for field in (0, 1))
        flat_indices = doc_ids * num_components + (
            component.astype(np.intp) * num_components >> 16
        )
        candidates = np.where(level < cutoffs, times, np.inf)
        np.minimum.at(
            signatures.reshape(-1), flat_indices.reshape(-1), candidates.reshape(-1)
        )

        live = np.flatnonzero(times[-1] < signatures.max(axis=1)[doc_ids])
        doc_ids = doc_ids[live]
        streams = streams[live]
        rates = rates[live]
        cutoffs = cutoffs[live]
        last_times = times[-1, live]
        num_sampled = num_sampled + len(counters)
    # Cast to float32 to mask CPU-dependent differences in the last digit of the logarithm.
    return signatures.astype(np.float32)


def compute_band_keys(bags: ShingleBags, banding: Banding, seed: int) -> np.ndarray:
    """Return the hash of each signature band, one row per document."""
    signatures = compute_signatures(bags, banding.bands * banding.rows, seed).view(
        np.uint32
    )
    keys = splitmix64(np.arange(banding.bands, dtype=np.uint64))
    for row in np.split(signatures, banding.rows, axis=1):
        keys = splitmix64(keys + row)
    return keys.view(np.int64)


def _build_poisson_processes(bags: ShingleBags, seed: int) -> tuple[np.ndarray, ...]:
    """Return the document index, random stream, rate and level cutoff of each covered subtree.

    The cutoff is the fraction of the subtree's levels that the document covers, in fixed point.
    """
    num_subtrees = np.frexp(bags.counts - 1)[1] + 1
    doc_ids, shingles, counts = (np.repeat(column, num_subtrees) for column in bags)
    height = segmented_arange(num_subtrees)
    levels_below = (1 << height) >> 1
    rates = np.maximum(levels_below, 1)
    cutoffs = np.minimum(
        ((counts - levels_below) << _LEVEL_BITS) // rates, 1 << _LEVEL_BITS
    )
    salts = splitmix64(
        splitmix64(np.full(64, seed).astype(np.uint64)) + np.arange(64, dtype=np.uint64)
    )
    return (
        doc_ids,
        shingles ^ salts[height],
        rates.astype(float),
        cutoffs.astype(np.int32),
    )

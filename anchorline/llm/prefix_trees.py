"""In-memory LSH forest prefix trees for one shard of vectors, used within a single task.

Each tree is a sorted array of hash labels, so vectors that share a prefix form a contiguous range.
The *height* of a prefix is the number of trailing label bits that it leaves unconstrained.
"""

import io
from bisect import bisect_left
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa

from anchorline.llm.words import segmented_arange

LABEL_BITS = 32

_ROWS_PER_BATCH = 256


def compute_hash_labels(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return a (points, trees) array of hash labels, with one sign bit per hyperplane."""
    scales = np.abs(points).max(axis=1, keepdims=True)
    points = (points / np.where(scales > 0, scales, 1)).astype(np.float32)
    planes = planes.astype(np.float32)
    batches = np.split(points, range(_ROWS_PER_BATCH, len(points), _ROWS_PER_BATCH))
    bits = np.concatenate(
        [np.packbits(batch @ planes > 0, axis=1) for batch in batches]
    )
    return bits.view(">u4").astype(np.uint32)


@dataclass(frozen=True)
class Shard:
    """One shard's vectors and their prefix trees.

    `labels` has one sorted row per tree, and `order` maps each label to its vector's index.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    labels: np.ndarray
    order: np.ndarray

    @classmethod
    def grow(cls, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray) -> "Shard":
        """Build the trees from vectors sorted by id. The hyperplanes pass through their median."""
        centre = np.median(vectors.astype(np.float64), axis=0)
        labels = np.ascontiguousarray(
            compute_hash_labels(vectors - centre, planes).T, np.uint64
        )
        entries = np.sort(labels << LABEL_BITS | np.arange(len(ids), dtype=np.uint64))
        order = entries.astype(np.min_scalar_type(len(ids)))
        return cls(
            ids, vectors, centre, (entries >> LABEL_BITS).astype(np.uint32), order
        )

    def pack(self) -> dict[str, bytes]:
        """Serialize each array in NumPy's `.npy` format, keyed by field name."""
        buffers = {field.name: io.BytesIO() for field in fields(self)}
        for name, buffer in buffers.items():
            np.save(buffer, getattr(self, name))
        return {name: buffer.getvalue() for name, buffer in buffers.items()}

    @classmethod
    def unpack(cls, row: pa.StructScalar) -> "Shard":
        return cls(
            *(np.load(pa.BufferReader(row[f.name].as_buffer())) for f in fields(cls))
        )

    def candidates(
        self, labels: np.ndarray, allowed: np.ndarray, min_candidates: int
    ) -> np.ndarray:
        """Return the `allowed` indices matching the longest prefix that yields `min_candidates`.

        Matches are pooled across all trees. Heights whose ranges are too small to contain that
        many are skipped.
        """
        min_height = self._descend(labels)
        start_height = bisect_left(
            range(LABEL_BITS),
            min_candidates,
            min_height,
            key=lambda h: self._stretches(labels, h)[1].sum(),
        )
        for height in range(start_height, LABEL_BITS):
            matches = self._under(labels, height) & allowed
            if np.count_nonzero(matches) >= min(
                min_candidates, np.count_nonzero(allowed)
            ):
                return np.flatnonzero(matches)
        return np.flatnonzero(allowed)

    def candidates_needed(
        self, labels: np.ndarray, allowed: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return, per index, the smallest `min_candidates` for which `candidates` includes it."""
        _, heights = np.frexp(
            (self._labels_by_place[:, indices] ^ labels[:, None]).min(axis=0)
        )
        counts_below = {
            height: (
                np.count_nonzero(self._under(labels, height - 1) & allowed)
                if height
                else 0
            )
            for height in set(heights.tolist())
        }
        return np.array([counts_below[height] + 1 for height in heights], np.int64)

    def closest(
        self, indices: np.ndarray, vector: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest of `indices` and their double-precision distances.

        `indices` must be sorted in ascending order.
        """
        if len(indices) > k:
            with np.errstate(over="ignore", invalid="ignore"):
                indices = indices[~self._surely_beaten(indices, vector, k)]
        differences = self.vectors[indices] - vector.astype(np.float64)
        distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        return indices[top_k], distances[top_k]

    def _descend(self, labels: np.ndarray) -> int:
        """Return the height of the query's longest matching prefix in any tree."""
        query_keys = self._trees | labels
        positions = np.searchsorted(self._keys, query_keys)
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        return min(int((adjacent_keys ^ query_keys).min()).bit_length(), LABEL_BITS)

    def _stretches(
        self, labels: np.ndarray, height: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the range matching the query's prefix in each tree."""
        lower_bounds = (self._trees | labels) >> height << height
        starts = np.searchsorted(self._keys, lower_bounds)
        return (
            starts,
            np.searchsorted(self._keys, lower_bounds + (1 << height)) - starts,
        )

    def _under(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return a mask of the vectors that match the query's prefix in any tree."""
        starts, lengths = self._stretches(labels, height)
        matches = np.zeros(len(self.ids), bool)
        matches[
            self.order.take(np.repeat(starts, lengths) + segmented_arange(lengths))
        ] = True
        return matches

    def _surely_beaten(
        self, indices: np.ndarray, vector: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a mask of the candidates that cannot be in the top `k` and are safe to prune.

        Distances are estimated in single precision with a margin for rounding error. An overflow
        makes the margin infinite, which keeps the candidate for the exact comparison.
        """
        points, squared_norms = self._rough
        query = (vector - self.centre).astype(np.float32)
        squared_norms = squared_norms[indices] + query @ query
        estimates = squared_norms - 2 * (points.take(indices, axis=0) @ query)
        float32_info = np.finfo(np.float32)
        margins = (len(query) + 8) * (
            2 * squared_norms * float32_info.eps + float32_info.tiny
        )
        return estimates - margins > np.partition(estimates + margins, k - 1)[k - 1]

    @cached_property
    def _trees(self) -> np.ndarray:
        return np.arange(len(self.labels), dtype=np.uint64) << LABEL_BITS

    @cached_property
    def _keys(self) -> np.ndarray:
        """Labels prefixed with their tree index, so all trees can be searched as one array."""
        return (self._trees[:, None] | self.labels).reshape(-1)

    @cached_property
    def _labels_by_place(self) -> np.ndarray:
        labels = np.empty_like(self.labels)
        np.put_along_axis(labels, self.order, self.labels, axis=1)
        return labels

    @cached_property
    def _rough(self) -> tuple[np.ndarray, np.ndarray]:
        """The centred vectors and their squared norms, in single precision."""
        points = (self.vectors - self.centre).astype(np.float32)
        return points, np.einsum("ij,ij->i", points, points)

"""Language identification with a nearest-centroid classifier.

Each text is encoded as a unit TF-IDF vector over the hashed character 1-, 2- and 3-grams of its
words. Each language has several spherical k-means centroids to cover different scripts or styles.
A text is assigned the language of the centroid with the highest cosine similarity, and is rejected
if that similarity is much lower than for training texts of the same language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from anchorline.llm.columns import (
    add_text_columns,
    limit_arrow_batch_size,
    release_memory,
    slice_texts,
    clean_text,
)
from anchorline.llm.sampling import sample_per_class
from anchorline.llm.words import SPACE, normalise_letters

UNDETERMINED = "und"

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
# A text's length class is the bit length of its distinct n-gram count.
_NUM_LENGTH_CLASSES = _BUCKET_BITS + 2
_COSINE_BINS = 100
_MIN_TEXTS_PER_THRESHOLD = 20
_MIN_TEXTS_PER_CENTROID = 10
_KMEANS_ITERATIONS = 10


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. The entries of text `t` are at `starts[t]:starts[t + 1]`."""

    starts: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.starts) > 0
        sums = np.zeros(len(is_nonempty), values.dtype)
        sums[is_nonempty] = np.add.reduceat(values, self.starts[:-1][is_nonempty])
        return sums

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return cosine similarities, with one row per centroid and one column per text."""
        return np.array(
            [self.sum_by_text(row[self.buckets] * self.weights) for row in centroids]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language identification model.

    `languages`, `centroids` and `floors` are indexed by centroid. `floors` holds the cosine
    similarity rejection threshold for each length class.
    """

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    floors: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    outlier_fraction: float = 0.01,
    threshold_scale: float = 0.6,
    seed: int = 0,
) -> LanguageModel:
    """Fit a language identification model on the rows with a non-null language label.

    Document frequencies and rejection thresholds use all labelled rows, while centroids use at most
    `examples_per_language` distinct texts per language. Each threshold is `threshold_scale` times
    the `outlier_fraction` quantile of cosine similarity for that language and length class. If no
    labelled text contains a letter, the model only predicts `und`.
    """
    labelled_df = docs.filter(col(lang_col).isNotNull()).select(
        col(lang_col).cast("string").alias("lang"), clean_text(text_col).alias("text")
    )
    idf = _compute_idf(labelled_df)
    sample_df = sample_per_class(labelled_df, "lang", examples_per_language, seed)
    model = _build_uncalibrated_model(
        _fit_language_centroids(sample_df, idf, centroids_per_language, seed), idf
    )
    model = _calibrate(model, labelled_df, outlier_fraction, threshold_scale)
    release_memory()
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each row's full text, adding `lang_pred`, a cosine `score` and `rejected`.

    Rejected texts still report the nearest language. Texts that are null or have no letters are
    labelled `und`, score 0 and are rejected. Ties go to the language that sorts first. Rows are
    classified independently, so duplicates get the same result and empty input gives empty output.
    """

    def classify(texts: pa.Array) -> dict:
        nearest, cosine, length_class = _find_nearest_centroids(model, texts)
        has_letters = [
            any(map(str.isalpha, text)) for text in texts.to_numpy(zero_copy_only=False)
        ]
        score = np.where(has_letters, cosine, 0.0)
        return {
            "lang_pred": np.where(has_letters, model.languages[nearest], UNDETERMINED),
            "score": score,
            "rejected": score <= model.floors[nearest, length_class],
        }

    schema = "lang_pred string, score double, rejected boolean"
    return add_text_columns(docs, text_col, classify, schema)


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count hashed n-grams: each letter, the bigram ending at it and the trigram centred on it."""
    letters = normalise_letters(texts)
    positions = np.flatnonzero(letters.codes != SPACE)
    doc_prefixes = letters.owners(positions) << np.uint32(_BUCKET_BITS)
    keys = np.empty((3, len(positions)), np.uint32)
    hashes = np.zeros(len(positions), np.uint32)
    for row, offset in zip(keys, (0, -1, 1)):
        hashes ^= hashes >> np.uint32(15)
        hashes += letters.codes[positions + offset]
        hashes *= np.uint32(0x9E3779B1)
        np.bitwise_or(doc_prefixes, hashes >> np.uint32(32 - _BUCKET_BITS), out=row)
    keys, counts = np.unique(keys, return_counts=True)
    starts = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    return _SparseVectors(
        starts, (keys & (_NUM_BUCKETS - 1)).astype(np.intp), counts.astype(np.float32)
    )


def _compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Return unit TF-IDF vectors, using square-root TF so that a repeated word cannot dominate."""
    counts = _count_ngrams(texts)
    weights = np.sqrt(counts.weights) * idf[counts.buckets]
    norms = np.sqrt(counts.sum_by_text(weights * weights))
    return counts._replace(weights=weights / np.repeat(norms, np.diff(counts.starts)))


def _find_nearest_centroids(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the nearest centroid index, cosine similarity and length class for each text."""
    vectors = _compute_tfidf_vectors(texts, model.idf)
    cosines = vectors.cosines(model.centroids).astype(np.float64)
    _, length_class = np.frexp(np.diff(vectors.starts))
    return cosines.argmax(axis=0), cosines.max(axis=0).clip(0, 1), length_class


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            _NUM_BUCKETS + 1, np.int64
        )  # The last entry is the total document count.
        for batch in batches:
            for texts in slice_texts(batch["text"]):
                counts[:-1] += np.bincount(
                    _count_ngrams(texts).buckets, minlength=_NUM_BUCKETS
                )
                counts[-1] += len(texts)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": counts[nonzero_buckets]}
        )

    limit_arrow_batch_size(labelled_df.sparkSession)
    partials_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "bucket long, texts long"
    )
    totals = partials_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs = np.zeros(_NUM_BUCKETS + 1)
    doc_freqs[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _fit_language_centroids(
    sample_df: DataFrame, idf: np.ndarray, k: int, seed: int
) -> pa.Table:
    """Fit up to `k` centroids per language, clustering each language in a separate task."""

    def vectorize(texts: pa.Array) -> dict:
        starts, buckets, weights = _compute_tfidf_vectors(texts, idf)
        return {
            "buckets": pa.ListArray.from_arrays(starts, buckets.astype(np.int32)),
            "weights": pa.ListArray.from_arrays(starts, weights),
        }

    def cluster_language(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        buckets, weights = (
            group[name].combine_chunks() for name in ("buckets", "weights")
        )
        vectors = _SparseVectors(
            *map(np.asarray, (buckets.offsets, buckets.values, weights.values))
        )
        centroids = [row.tobytes() for row in _spherical_kmeans(vectors, k)]
        return pa.table(
            {"lang": group["lang"][: len(centroids)], "centroid": centroids}
        )

    hashed_df = sample_df.withColumn("draw", xxhash64(lit(seed), "text"))
    vectors_df = add_text_columns(
        hashed_df, "text", vectorize, "buckets array<int>, weights array<float>"
    )
    by_language = vectors_df.filter("size(buckets) > 0").drop("text").groupBy("lang")
    centroids_df = by_language.applyInArrow(
        cluster_language, "lang string, centroid binary"
    )
    return centroids_df.toArrow().sort_by("lang")


def _spherical_kmeans(vectors: _SparseVectors, k: int) -> np.ndarray:
    """Fit up to `k` unit-norm centroids to pre-shuffled vectors, dropping empty clusters."""
    row_nnz = np.diff(vectors.starts)
    labels = np.arange(len(row_nnz)) % k
    for _ in range(_KMEANS_ITERATIONS):
        flat_indices = np.repeat(labels, row_nnz) * _NUM_BUCKETS + vectors.buckets
        sums = np.bincount(flat_indices, vectors.weights, k * _NUM_BUCKETS).reshape(
            k, _NUM_BUCKETS
        )
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        prev_labels = labels
        labels = vectors.cosines(centroids).argmax(axis=0)
        if np.array_equal(prev_labels, labels):
            break
    return centroids


def _build_uncalibrated_model(
    centroid_table: pa.Table, idf: np.ndarray
) -> LanguageModel:
    """Build a model from the output of `_fit_language_centroids`, with all thresholds at zero."""
    languages = np.array(centroid_table["lang"].to_pylist() or [UNDETERMINED], object)
    centroids = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    for row, centroid in zip(centroids, centroid_table["centroid"]):
        row[:] = np.frombuffer(centroid.as_buffer(), np.float32)
    return LanguageModel(
        idf, languages, centroids, np.zeros((len(languages), _NUM_LENGTH_CLASSES))
    )


def _calibrate(
    model: LanguageModel, labelled_df: DataFrame, outlier_fraction: float, scale: float
) -> LanguageModel:
    """Set rejection thresholds and prune centroids with too few net correct predictions.

    A centroid whose correct predictions barely outnumber its errors represents outliers or
    mislabelled texts. The best centroid of each language is always kept.
    """

    def predict(texts: pa.Array) -> dict:
        nearest, cosine, length_class = _find_nearest_centroids(model, texts)
        return {
            "centroid": nearest,
            "length": length_class,
            "step": (cosine * _COSINE_BINS).astype(int),
        }

    pred_df = add_text_columns(
        labelled_df, "text", predict, "centroid int, length int, step int"
    )
    is_correct = col("lang") == lit(model.languages.tolist())[col("centroid")]
    bins = pred_df.filter("length > 0").groupBy(
        is_correct.cast("int"), "centroid", "length", "step"
    )
    counts = np.zeros((2, *model.floors.shape, _COSINE_BINS + 1), np.int64)
    for *bin_index, num_texts in bins.count().collect():
        counts[tuple(bin_index)] = num_texts

    incorrect, correct = counts
    margin = (correct - incorrect).sum(axis=(1, 2))
    keep = margin >= _MIN_TEXTS_PER_CENTROID
    thresholds = model.floors.copy()
    for language in set(model.languages):
        indices = np.flatnonzero(model.languages == language)
        keep[indices[margin[indices].argmax()]] = True
        thresholds[indices] = scale * _compute_cosine_quantiles(
            correct[indices].sum(axis=0), outlier_fraction
        )
    return LanguageModel(
        model.idf, model.languages[keep], model.centroids[keep], thresholds[keep]
    )


def _compute_cosine_quantiles(histograms: np.ndarray, q: float) -> np.ndarray:
    """Return the `q` quantile of cosine similarity for each length class.

    A class with too few samples is pooled with shorter texts, which have lower similarities. If
    there are still too few, its quantile is extrapolated from the next longer class, assuming that
    halving the n-gram count divides the similarity by sqrt(2).
    """
    min_samples = np.clip(histograms.sum(), 1, _MIN_TEXTS_PER_THRESHOLD)
    quantiles = np.zeros(len(histograms) + 1)
    for length_class in reversed(range(len(histograms))):
        quantiles[length_class] = quantiles[length_class + 1] / np.sqrt(2)
        for pooled in np.cumsum(histograms[length_class::-1], axis=0):
            if pooled.sum() >= min_samples:
                bin_index = np.searchsorted(
                    np.cumsum(pooled), q * pooled.sum(), "right"
                )
                quantiles[length_class] = bin_index / _COSINE_BINS
                break
    return quantiles[:-1]

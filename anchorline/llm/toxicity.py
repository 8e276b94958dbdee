"""Detect toxic passages as the maximal scoring segments of a text.

Each word is scored by its log-odds in toxic versus clean text, smoothed by a Dirichlet prior. Words
that are not clearly toxic share a slightly negative score, so a passage extends as long as toxic
words outweigh the rest. All maximal segments are found in linear time (Ruzzo and Tompa, 1999). The
top segment score in clean text follows an extreme value distribution (Karlin and Altschul, 1990),
which gives each segment a p-value adjusted for text length. A text's evidence is based on the sum
of its segments' -ln p, and Platt scaling converts it to a probability.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    expr,
    lit,
    log,
    log1p,
    percentile_approx,
    pmod,
    transform,
    when,
    xxhash64,
)

from anchorline.llm.bagminhash import Banding, add_bands
from anchorline.llm.columns import (
    add_text_columns,
    limit_arrow_batch_size,
    slice_texts,
    clean_text,
)
from anchorline.llm.sampling import apply_bloom_filter, sample_per_class
from anchorline.llm.words import SPACE, Words, normalise_letters, split_words
from anchorline.operators.lanes import spread_join
from anchorline.sources.workspace import scratch

# Word prefixes are also counted as stems, so that unseen forms of a toxic word are recognised.
STEM_LENGTHS = (4, 5, 6, 7, 9)

_FOLDS = (0, 1)
# Texts that share an LSH band are treated as near-duplicates: 90% recall at similarity 0.5.
_NEAR_DUPLICATE_BANDING = Banding(bands=8, rows=2)
_COUNTING_BYTES = 4 << 20
# Exact log-odds have a decay rate of 1. This is the weight of that prior, in observed segments.
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic words and stems. A word gets its highest matching score or `background`."""

    words: dict[str, float]
    stems: dict[str, float]
    background: float


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: `n` clean words average `n * rate * exp(-decay * s)` segments scoring >= `s`."""

    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return -ln P(clean text of this length has a segment scoring at least `log_odds`)."""
        log_expected = log(n_words * self.rate) - log_odds * self.decay
        exact = -log(-expm1(-exp(log_expected)))
        return when(log_expected < -30, -log_expected).otherwise(exact)

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Return log1p of the total surprisal of all segments."""

        def add_surprisal(total: Column, segment: Column) -> Column:
            return total + self.surprise(segment.log_odds, n_words)

        return log1p(aggregate(segments, lit(0.0), add_surprisal))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    law: ExtremeValueDistribution
    slope: float
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    examples_per_class: int = 100_000,
    max_terms: int = 100_000,
    prior_count: float = 1.0,
    min_log_odds: float = 2.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents labelled 0 or 1 in `labels`. Conflicting labels resolve to 1.

    Words are counted in at most `examples_per_class` documents per label, after removing exact and
    near-duplicates. The lexicon keeps the `max_terms` most significant terms that reach
    `min_log_odds`. The extreme value distribution and Platt scaling are fitted on out-of-fold
    scores for all labelled documents. Without toxic examples, every text scores below 0.5.

    `docs` is scanned once; all later steps use only the labelled documents.
    """
    texts = docs.select(col(id_col).alias("id"), clean_text(text_col).alias("text"))
    labelled_id = col(id_col).try_cast(texts.schema["id"].dataType)
    valid_labels = (
        labels.select(
            labelled_id.alias("id"), col(label_col).cast("int").alias("toxic")
        )
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    with scratch("toxicity") as materialise:
        texts = materialise(apply_bloom_filter(texts, valid_labels, "id"))
        texts = texts.withColumn("draw", xxhash64(lit(seed), "text"))
        texts = texts.withColumn("fold", pmod("draw", lit(len(_FOLDS))))

        sampled = broadcast(
            sample_per_class(valid_labels, "toxic", examples_per_class, seed)
        )
        deduped = broadcast(
            materialise(_deduplicate_examples(texts.join(sampled, "id"), seed))
        )
        examples = (
            texts.join(deduped, "draw").select("text", "toxic", "fold").distinct()
        )
        counts = materialise(_count_terms(examples))

        def fit_lexicon(folds: Iterable[int]) -> Lexicon:
            return _select_terms(
                counts, list(folds), prior_count, min_log_odds, max_terms
            )

        scored_folds = [
            _add_passages(
                texts.filter(texts.fold == k), "text", fit_lexicon(set(_FOLDS) - {k})
            )
            for k in _FOLDS
        ]
        scored = materialise(
            reduce(DataFrame.union, scored_folds).select("id", "n_words", "passages")
        )
        labelled = materialise(spread_join(scored, valid_labels, ["id"], "n_words"))
        null_dist = _fit_extreme_value_distribution(
            labelled.filter("toxic = 0"), min_log_odds
        )
        return ToxicityModel(
            fit_lexicon(_FOLDS), null_dist, *_fit_platt_scaling(labelled, null_dist)
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    significance: float = 0.01,
) -> DataFrame:
    """Add `n_words`, `passages`, `score` (0 to 1) and `predicted` (1 if `score` >= 0.5).

    Words are runs of letters in the full text. `passages` lists, in order, every maximal segment
    whose `p_value` is at most `significance`, with `start` and `end` in code points so that
    `text[start:end]` is the passage. Null or empty text has no passages and gets the lowest score.
    Rows are scored independently, so duplicates get the same result and empty input stays empty.
    """
    segments = col("passages")
    n_words = col("n_words")

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", exp(-model.law.surprise(segment.log_odds, n_words))
        )

    logit = model.law.evidence(segments, n_words) * model.slope + model.intercept
    significant = F.filter(
        transform(segments, with_p_value), lambda s: s.p_value <= significance
    )
    return (
        _add_passages(docs, text_col, model.lexicon)
        .withColumns({"passages": significant, "score": 1 / (1 + exp(-logit))})
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def find_maximal_segments(
    before: Sequence[float], after: Sequence[float]
) -> list[tuple[int, int]]:
    """Return the first and last index of every maximal scoring segment (Ruzzo-Tompa).

    `before` and `after` are the cumulative sums before and after each positive score. A segment
    merges with the nearest earlier one that starts lower, provided it ends higher than that one.
    Each segment stores a back pointer to where that search ended, which keeps the scan linear.
    """
    segments: list[tuple[int, int, int]] = []
    for last in range(len(before)):
        first, prev = last, len(segments) - 1
        while True:
            while prev >= 0 and before[segments[prev][0]] >= before[first]:
                prev = segments[prev][2]
            if prev < 0 or after[segments[prev][1]] >= after[last]:
                break
            first, _, back_pointer = segments[prev]
            del segments[prev:]
            prev = back_pointer
        segments.append((first, last, prev))
    return [(first, last) for first, last, _ in segments]


def _extract_word_spans(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the lowercased words (runs of letters) and their per-text start and end offsets."""
    letters = normalise_letters(texts)
    bounds = np.flatnonzero(np.diff(letters.codes != SPACE)) + 1
    text_indices = letters.owners(bounds[::2])
    words = split_words(pa.array([letters.codes.tobytes().decode("utf-32-le")]))
    offsets = letters.starts[text_indices]
    return (
        words._replace(owners=text_indices),
        bounds[::2] - offsets,
        bounds[1::2] - offsets,
    )


def _add_passages(docs: DataFrame, text_col: str, lexicon: Lexicon) -> DataFrame:
    """Add `n_words`, and all maximal segments as `passages`."""
    word_lookup, stem_lookup = (
        (
            pa.array(list(terms), pa.string()),
            np.array([*terms.values(), lexicon.background]),
        )
        for terms in (lexicon.words, lexicon.stems)
    )

    def score_terms(terms: pa.Array, lookup: tuple[pa.Array, np.ndarray]) -> np.ndarray:
        return lookup[1][pc.index_in(terms, lookup[0]).fill_null(-1).to_numpy()]

    def find_segments(texts: pa.Array) -> dict:
        words, starts, ends = _extract_word_spans(texts)
        max_scores = score_terms(words.vocabulary, word_lookup)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(words.vocabulary, 0, length)
            max_scores = np.maximum(max_scores, score_terms(stems, stem_lookup))
        scores = max_scores[words.ids]
        bounds = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        passages = [
            _find_segment_spans(scores[low:high], starts[low:high], ends[low:high])
            for low, high in pairwise(bounds)
        ]
        return {"n_words": np.diff(bounds), "passages": passages}

    schema = (
        "n_words long, passages array<struct<start: long, end: long, log_odds: double>>"
    )
    return add_text_columns(docs, text_col, find_segments, schema)


def _find_segment_spans(
    scores: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[tuple]:
    hits = np.flatnonzero(scores > 0)
    if not len(hits):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    before = prefix_sums[hits].tolist()
    after = prefix_sums[hits + 1].tolist()
    return [
        (starts[hits[first]], ends[hits[last]], after[last] - before[first])
        for first, last in find_maximal_segments(before, after)
    ]


def _deduplicate_examples(examples: DataFrame, seed: int) -> DataFrame:
    """Return `draw` and `toxic` for examples with the lowest `draw` in all of their LSH buckets.

    Counting every near-duplicate of a toxic text would make its harmless words look toxic too.
    """
    return (
        add_bands(examples, _NEAR_DUPLICATE_BANDING, shingle_words=5, seed=seed)
        .select("draw", "toxic", explode("bands").alias("band"))
        .groupBy("band", "toxic")
        .agg(F.min("draw").alias("draw"))
        .groupBy("draw", "toxic")
        .count()
        .filter(col("count") == _NEAR_DUPLICATE_BANDING.bands)
        .drop("count")
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count each word and stem by label and fold. A word counts at most once per document.

    The empty stem holds the totals. Terms with a toxic count below two are never significant.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch["cell"].unique():
                group_texts = batch["text"].filter(pc.equal(batch["cell"], group))
                for texts in slice_texts(group_texts, _COUNTING_BYTES):
                    (vocabulary, ids, text_indices), _, _ = _extract_word_spans(texts)
                    pairs = np.sort(ids.astype(np.int64) << 32 | text_indices)
                    distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
                    doc_freqs = np.bincount(
                        distinct_pairs >> 32, minlength=len(vocabulary)
                    )
                    groups = pa.repeat(group, len(doc_freqs))
                    yield pa.record_batch(
                        {"word": vocabulary, "cell": groups, "uses": doc_freqs}
                    )

    limit_arrow_batch_size(examples.sparkSession)
    cols = [f"{label}_{fold}" for fold in _FOLDS for label in ("clean", "toxic")]
    word_counts = (
        examples.selectExpr("text", "2 * fold + toxic AS cell")
        .mapInArrow(count_words, "word string, cell long, uses long")
        .groupBy("word")
        .agg(
            *[
                expr(f"sum(if(cell = {n}, uses, 0)) AS {name}")
                for n, name in enumerate(cols)
            ]
        )
    )
    term_counts = (
        word_counts.withColumn("letters", explode(lit([None, 0, *STEM_LENGTHS])))
        .filter("letters IS NULL OR letters <= length(word)")
        .groupBy(
            expr("if(letters IS NULL, word, left(word, letters)) AS term"),
            expr("letters IS NOT NULL AS stem"),
        )
        .agg(*[F.sum(name).alias(name) for name in cols])
    )
    return term_counts.filter(sum(col(f"toxic_{fold}") for fold in _FOLDS) >= 2)


def _select_terms(
    counts: DataFrame,
    folds: list[int],
    prior_count: float,
    min_log_odds: float,
    max_terms: int,
) -> Lexicon:
    """Select toxic terms with a likelihood-ratio test, corrected for multiple comparisons."""
    toxic, clean = (
        sum(col(f"{label}_{n}") for n in folds) for label in ("toxic", "clean")
    )
    total_toxic, total_clean = (
        counts.filter("term = ''").agg(F.sum(toxic), F.sum(clean)).first()
    )
    if not (total_toxic and total_clean):
        return Lexicon({}, {}, -1.0)

    # The prior adds `prior_count` pseudocounts to each term, split in proportion to class size.
    base_rate = total_toxic / (total_toxic + total_clean)
    log_odds = log(toxic / base_rate + prior_count) - log(
        clean / (1 - base_rate) + prior_count
    )
    log_ratio = sum(
        when(count > 0, count * log(count / ((toxic + clean) * expected))).otherwise(
            0.0
        )
        for count, expected in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    terms = (
        counts.filter((log_odds >= min_log_odds) & (log_ratio >= math.log(total_toxic)))
        .orderBy(log_ratio.desc(), "term", "stem")
        .select("term", "stem", log_odds.alias("log_odds"), toxic.alias("toxic"))
        .take(max_terms)
    )
    words = {row.term: row.log_odds for row in terms if not row.stem}
    stems = {row.term: row.log_odds for row in terms if row.stem}

    def matches_other_stem(term: str, is_stem: bool) -> bool:
        return any(term[:n] in stems for n in STEM_LENGTHS if n <= len(term) - is_stem)

    n_covered = sum(
        row.toxic for row in terms if not matches_other_stem(row.term, row.stem)
    )
    return Lexicon(words, stems, math.log1p(-(n_covered + 1) / (total_toxic + 2)))


def _fit_extreme_value_distribution(
    clean: DataFrame, min_log_odds: float
) -> ExtremeValueDistribution:
    """Estimate the segment rate and score decay in clean text using peaks over threshold."""
    max_score = array_max("passages.log_odds")
    n_words, n_peaks, median = clean.agg(
        F.sum("n_words"), F.count(max_score), percentile_approx(max_score, 0.5)
    ).first()
    excess = n_peaks * (median - min_log_odds) / math.log(2) if n_peaks else 0.0
    decay = (n_peaks + _PRIOR_WEIGHT) / (excess + _PRIOR_WEIGHT)
    return ExtremeValueDistribution(
        (n_peaks + 1) / (n_words or 1) * math.exp(decay * min_log_odds), decay
    )


def _fit_platt_scaling(
    labelled: DataFrame, null_dist: ExtremeValueDistribution
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept on a histogram of the evidence."""
    evidence_bin = F.round(null_dist.evidence(col("passages"), col("n_words")), 2)
    histogram = labelled.groupBy(evidence_bin, "toxic").count().collect()
    evidence, toxic, weight = np.array(sorted(histogram), float).reshape(-1, 3).T
    positives = weight @ toxic
    negatives = weight @ (1 - toxic)
    intercept_only = np.array([0.0, math.log((positives + 1) / (negatives + 2))])
    if len(set(evidence)) < 2:
        return 0.0, float(intercept_only[1])

    targets = np.where(toxic, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([evidence, np.ones(len(evidence))])
    # Using an upper bound instead of the exact Hessian guarantees that every step improves the fit.
    step = 4 * np.linalg.inv(design.T @ (weight[:, None] * design))
    coefficients = intercept_only
    for _ in range(5000):
        predicted = 0.5 + 0.5 * np.tanh(design @ coefficients / 2)
        coefficients = coefficients + step @ (
            design.T @ (weight * (targets - predicted))
        )
    slope, intercept = coefficients if coefficients[0] > 0 else intercept_only
    return float(slope), float(intercept)

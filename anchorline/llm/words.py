"""Tokenise, normalise and hash batches of texts using flat arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = ord(" ")


class Words(NamedTuple):
    """Dictionary-encoded words in order: `ids` index `vocabulary` and `owners` index the texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


class Characters(NamedTuple):
    """Texts concatenated into one array of code points, with a space before and after each.

    Character `i` of text `t` is at `starts[t] + i`. The last offset is the length of the array.
    """

    codes: np.ndarray
    starts: np.ndarray

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. `positions` must be in ascending order."""
        counts_per_text = np.diff(np.searchsorted(positions, self.starts))
        return np.repeat(
            np.arange(len(counts_per_text), dtype=np.uint32), counts_per_text
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_nonempty)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash for each word in order, deterministic across processes."""
    vocab = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.ids
    ]


def hash_windows(
    hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of every `width`-word n-gram within a single text."""
    count = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(count, np.uint64)
    for offset in range(width):
        window_hashes = splitmix64(window_hashes + hashes[offset : offset + count])
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[width - 1 : width - 1 + count]
    )
    return starts, window_hashes[starts]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64, a pseudorandom bijection on 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def segmented_arange(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(n)` for each `n` in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_code_points(texts: pa.Array) -> Characters:
    strings = texts.to_numpy(zero_copy_only=False)
    codes = np.frombuffer(f" {' '.join(strings)} ".encode("utf-32-le"), "<u4")
    return Characters(
        codes.astype(np.intp), np.cumsum([1, *(len(text) + 1 for text in strings)])
    )


def normalise_letters(texts: pa.Array) -> Characters:
    """Convert to code points, lowercasing letters and marks and replacing the rest with spaces."""
    codes, starts = to_code_points(texts)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup_table = np.full(distinct_codes[-1] + 1, SPACE, "<u4")
    for code in distinct_codes:
        if unicodedata.category(chr(code))[0] in "LM":
            lookup_table[code] = ord(chr(code).lower()[0])
    return Characters(lookup_table[codes], starts)

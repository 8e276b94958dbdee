"""Encode text as token ids, without truncation, using a Hugging Face `tokenizers` file."""

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from anchorline.llm.columns import (
    limit_arrow_batch_size,
    release_memory,
    slice_by_size,
    slice_texts,
    clean_text,
)

ID_TYPE = np.dtype("<u4")
ENCODING_BYTES = 1 << 20

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORD_CACHE_SCHEMA = pa.schema(
    {"word": pa.string(), "slot": pa.uint32(), "ids": _ID_LIST_TYPE}
)
_CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 21
_WORDS_PER_LINE = 64
# UTF-8 lead bytes that cannot start a whitespace character. C2 and E1 to E3 are excluded because
# they start U+0085, U+00A0, U+1680, U+2000 to U+205F and U+3000.
_BEGINS_WORD = np.array(
    [byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_PROBE_TEXT = "It's a  probe ,\n of 12 345 wide  Ünits \t 語 . e ́ "


@dataclass(frozen=True)
class Encoding:
    """Tokenization settings. A document is encoded as its token ids followed by `end_id`.

    `by_word` encodes each distinct word once, which is several times faster. It requires a
    tokenizer that splits at the space before a word, as those with a regex pre-tokenizer do.
    `special_as_text` encodes special token strings as ordinary text.

    `word_ends` lists ASCII characters at which the tokenizer also splits when they follow an ASCII
    letter. `by_word` then encodes a word once, rather than once per trailing punctuation mark.
    """

    tokenizer_file: str
    end_id: int
    by_word: bool = True
    special_as_text: bool = False
    word_ends: str = ""


class Encoder:
    """Applies an `Encoding` in Spark tasks. Only the driver reads the tokenizer file."""

    def __init__(self, spark: SparkSession, encoding: Encoding):
        limit_arrow_batch_size(spark)
        tokenizer = Tokenizer.from_file(encoding.tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if encoding.by_word:
            if not _is_split_invariant(tokenizer, _PROBE_TEXT):
                raise ValueError(f"{encoding.tokenizer_file} needs by_word=False")
            for end in encoding.word_ends:
                if not _is_split_invariant(
                    tokenizer, f"It's{end} a{end}{end}probe{end}", end
                ):
                    raise ValueError(
                        f"{encoding.tokenizer_file} does not end words at {end!r}"
                    )
        self.encoding = encoding
        self.largest_id = max(encoding.end_id, *tokenizer.get_vocab().values())
        self._closing = _build_word_end_mask(tokenizer)
        # Python workers reuse broadcast values, so the word cache persists across tasks.
        cache = SimpleNamespace(
            tokenizer=tokenizer, known=_WORD_CACHE_SCHEMA.empty_table()
        )
        self._memo = spark.sparkContext.broadcast(cache)
        del tokenizer, cache  # No longer needed on the driver.
        release_memory()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the text boundary offsets, starting at 0."""
        release_memory()
        tokenizer = self._memo.value.tokenizer
        tokenizer.encode_special_tokens = self.encoding.special_as_text
        if self.encoding.by_word:
            words, word_offsets = _pretokenize(texts, self.encoding.word_ends)
            words = words.dictionary_encode()
            id_lists = self._encode_distinct(words.dictionary).take(words.indices)
            offsets = id_lists.offsets.to_numpy()[word_offsets]
        else:
            id_lists = _encode(tokenizer, texts)
            offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], self.encoding.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        cache = self._memo.value
        # The cache is much larger than a chunk, so prefilter by hash slot before comparing words.
        slots = _hash_to_slots(words)
        slot_mask = np.zeros(_CACHE_SLOTS, bool)
        slot_mask[slots] = True
        candidates = cache.known.filter(pc.take(slot_mask, cache.known["slot"]))
        matches = pc.index_in(candidates["word"], words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._encode_new(new_words)
        ids = [*candidates["ids"].filter(matches.is_valid()).chunks, new_ids]
        if len(misses) and cache.known.get_total_buffer_size() < _CACHE_BYTES:
            new_entries = pa.table(
                [new_words, slots[misses], new_ids], schema=_WORD_CACHE_SCHEMA
            )
            cache.known = pa.concat_tables([cache.known, new_entries])
        return _reorder_id_lists(ids, [hits, misses])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching alphabetic words into lines if there are end-of-word tokens.

        Batching halves the encoding time. Every batched word has an end-of-word token, so a line
        with exactly one per word can be split after them. Other words are encoded individually.
        """
        tokenizer = self._memo.value.tokenizer
        if len(words) < _WORDS_PER_LINE or not self._closing.any():
            return _encode(tokenizer, words)

        def count_word_ends(id_lists: pa.Array) -> np.ndarray:
            parents = pc.list_parent_indices(id_lists).to_numpy()
            return np.bincount(
                parents[self._closing[id_lists.flatten()]], minlength=len(id_lists)
            )

        suffixes = pc.utf8_slice_codeunits(words, -1).dictionary_encode()
        has_end = (count_word_ends(_encode(tokenizer, suffixes.dictionary)) == 1)[
            suffixes.indices
        ]
        batchable = np.flatnonzero(
            pc.and_(has_end, pc.match_substring_regex(words, r"^ \pL+$"))
        )
        bounds = np.arange(0, len(batchable) + 1, _WORDS_PER_LINE)
        lines = pc.binary_join(
            pa.ListArray.from_arrays(bounds, words.take(batchable)), ""
        )
        line_ids = _encode(tokenizer, lines)
        is_splittable = count_word_ends(line_ids) == _WORDS_PER_LINE

        ids = line_ids.filter(is_splittable).flatten()
        splits = pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self._closing[ids]) + 1), ids
        )
        batched = batchable[: bounds[-1]][np.repeat(is_splittable, _WORDS_PER_LINE)]
        rest = np.delete(np.arange(len(words)), batched)
        return _reorder_id_lists(
            [splits, _encode(tokenizer, words.take(rest))], [batched, rest]
        )


def encode_documents(
    docs: DataFrame, encoding: Encoding, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each document's id as `key` and its untruncated token `ids` as little-endian uint32.

    Null text is treated as empty and encodes to just the end id.
    """
    encoder = Encoder(docs.sparkSession, encoding)

    # Token ids use more memory than the source text, so yield them in chunks.
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), ENCODING_BYTES
            ):
                ids = ids_to_binary(*encoder.encode(batch["text"][rows]))
                yield pa.record_batch({"key": batch["key"][rows], "ids": ids})

    texts = docs.select(col(id_col).alias("key"), clean_text(text_col).alias("text"))
    return texts.mapInArrow(
        tokenize, StructType([texts.schema["key"]]).add("ids", "binary")
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the token ids between each pair of consecutive offsets into one binary value."""
    byte_offsets = pa.array(offsets * ID_TYPE.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(ids.astype(ID_TYPE, copy=False)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has one core.
    id_chunks = []
    for chunk in slice_texts(texts):
        strings = chunk.to_numpy(zero_copy_only=False).tolist()
        encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        id_chunks.append(pa.array([item.ids for item in encoded], _ID_LIST_TYPE))
    return pa.chunked_array(id_chunks, _ID_LIST_TYPE).combine_chunks()


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a mask of end-of-word token ids. All false if added tokens can occur inside words."""
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if suffix and all(
        set(content) & set(string.punctuation) for content in added_tokens
    ):
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask


def _reorder_id_lists(
    id_chunks: list[pa.Array], positions: list[np.ndarray]
) -> pa.Array:
    """Concatenate the chunks and move each token id list to its index in `positions`."""
    id_lists = pa.concat_arrays(id_chunks)
    order = np.empty(len(id_lists), np.intp)
    order[np.concatenate(positions)] = np.arange(len(id_lists))
    return id_lists.take(order)


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a slot in `[0, _CACHE_SLOTS)`."""
    values = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, values), np.uint32, len(words))
        % _CACHE_SLOTS
    )


def _is_split_invariant(tokenizer: Tokenizer, text: str, word_ends: str = "") -> bool:
    full_text = pa.array([text])
    words, _ = _pretokenize(full_text, word_ends)
    return (
        _encode(tokenizer, full_text).flatten() == _encode(tokenizer, words).flatten()
    )


def _pretokenize(texts: pa.Array, word_ends: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space, and between a letter and any of `word_ends`.

    Returns the words and the text boundary offsets into that array.
    """
    texts = pa.concat_arrays([texts.cast(pa.string())])
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[_BEGINS_WORD[data[spaces + 1]]]] = True
    for end in word_ends.encode("ascii"):
        preceding = np.flatnonzero(data[1:] == end)
        is_boundary[preceding[_IS_LETTER[data[preceding]]] + 1] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words, np.searchsorted(boundaries, text_offsets)

import json
import mmap
from itertools import product
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from anchorline.llm.columns import release_memory
from anchorline.llm.queries import WORD_ENDS
from anchorline.llm.storage import create_file
from anchorline.llm.token_files import read_token_files, write_token_files
from anchorline.llm.tokenizer import Encoder, Encoding, _encode
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0 　́'.1aΣİé語😀", " ", "  ", "'s", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name, special_as_text):
    encoder = Encoder(
        spark, Encoding(tokenizer_file(name), 7, special_as_text=special_as_text)
    )
    reference = Tokenizer.from_file(tokenizer_file(name))
    reference.encode_special_tokens = special_as_text

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_at_word_ends_matches_full_text_encoding(spark, name):
    encoder = Encoder(spark, Encoding(tokenizer_file(name), 7, word_ends=WORD_ENDS))
    reference = Tokenizer.from_file(tokenizer_file(name))
    delimited_words = [
        word + delimiter
        for word in ("", "Word", "'s", "'l", "é")
        for delimiter in WORD_ENDS
    ]
    delimited_texts = st.lists(
        st.sampled_from(FRAGMENTS + delimited_words), max_size=12
    ).map("".join)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(delimited_texts, min_size=1, max_size=6))
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_reference()


def test_word_is_encoded_once_regardless_of_trailing_punctuation(spark):
    encoder = Encoder(
        spark, Encoding(tokenizer_file("word_bpe_49k.json"), 2, word_ends=".,")
    )
    with mock.patch("anchorline.llm.tokenizer._encode", wraps=_encode) as encode_spy:
        encoder.encode(pa.array([" one, two. one. two, one"]))
    assert encode_spy.call_args.args[1].to_pylist() == [" one", ",", " two", "."]


def test_rejects_word_ends_that_are_not_token_boundaries(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(file := str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="does not end words at ','"):
        Encoder(spark, Encoding(file, 1, word_ends=","))


def test_uncached_words_are_encoded_in_batches(spark):
    encoder = Encoder(spark, Encoding(tokenizer_file("word_bpe_49k.json"), 2))
    words = [" " + "".join(letters) for letters in product("aBcéΣ語t", repeat=4)]
    # These split into multiple pre-tokens, the first because lowercasing adds a combining dot.
    words[100:100] = [" İz", " it's", " a1", " <|endoftext|>"]
    with mock.patch("anchorline.llm.tokenizer._encode", wraps=_encode) as encode_spy:
        ids, _ = encoder.encode(pa.array(words))
    assert (
        sum(len(call.args[1]) for call in encode_spy.call_args_list) < len(words) / 10
    )
    reference = Tokenizer.from_file(encoder.encoding.tokenizer_file)
    assert ids.tolist() == [
        n for word in words for n in reference.encode(word).ids + [2]
    ]

    numbers = [f" {n}" for n in range(100)]
    ids, _ = encoder.encode(pa.array(numbers))
    assert ids.tolist() == [
        n for number in numbers for n in reference.encode(number).ids + [2]
    ]


@pytest.mark.parametrize("added", [[], ["ab"]])
def test_ids_stay_aligned_for_words_without_end_of_word_token(spark, tmp_path, added):
    vocabulary = {"?": 0, "a": 1, "b": 2, "a</w>": 3, "b</w>": 4}
    tokenizer = Tokenizer(
        models.BPE(vocabulary, [], unk_token="?", end_of_word_suffix="</w>")
    )
    splitters = [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.Split("x", "removed")]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
    tokenizer.add_tokens(added)
    tokenizer.save(file := str(tmp_path / "letters.json"))
    # One word has no end-of-word token and another has two, so the total still matches.
    words = [
        " bab" if added else " az",
        " axb",
        *(" " + "a" * n for n in range(1, 100)),
    ]
    ids, _ = Encoder(spark, Encoding(file, 9)).encode(pa.array(words))
    assert ids.tolist() == [
        n for word in words for n in tokenizer.encode(word).ids + [9]
    ]


def test_short_text_is_not_compared_with_entire_word_cache(spark):
    encoder = Encoder(spark, Encoding(tokenizer_file("word_bpe_49k.json"), 2))
    encoder.encode(pa.array([f" w{n}" for n in range(20_000)]))
    text = " w7 unseen w19999"
    with mock.patch.object(pc, "index_in", wraps=pc.index_in) as index_in_spy:
        ids, _ = encoder.encode(pa.array([text]))
    assert 2 <= len(index_in_spy.call_args.args[0]) < 10
    reference = Tokenizer.from_file(encoder.encoding.tokenizer_file)
    assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids + [2]


def test_encode_returns_freed_memory_to_os(spark):
    def get_resident_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    encoder = Encoder(spark, Encoding(tokenizer_file("byte_bpe_50k.json"), 0))
    encoder.encode(pa.array(["a word"]))
    blocks = [b"x" * (60_000 + n) for n in range(3001)]
    # The retained blocks fragment the C heap so that it cannot shrink automatically.
    blocks[:] = blocks[::100]
    baseline_bytes = get_resident_bytes()
    encoder.encode(pa.array(["a word"]))
    assert get_resident_bytes() < baseline_bytes - 100_000_000


def test_encoder_init_releases_tokenizer_memory(spark):
    def get_private_bytes() -> int:
        _, resident, shared, *_ = map(int, Path("/proc/self/statm").read_text().split())
        return (resident - shared) * mmap.PAGESIZE

    release_memory()
    baseline_bytes = get_private_bytes()
    encoder = Encoder(spark, Encoding(tokenizer_file("byte_bpe_50k.json"), 0))
    assert get_private_bytes() < baseline_bytes + 15_000_000
    reference = Tokenizer.from_file(encoder.encoding.tokenizer_file)
    ids, _ = encoder.encode(pa.array(["a word"]))
    assert ids.tolist() == reference.encode("a word", add_special_tokens=False).ids + [
        0
    ]


def test_token_files_store_all_tokens_in_doc_id_order(spark, tmp_path, as_if_large):
    rows = [(n * 7 % 300, generate_text(n, n)) for n in range(300)] + EDGE_CASE_ROWS
    encoding = Encoding(tokenizer_file("word_bpe_49k.json"), 2)
    path = tmp_path / "odd name é"
    docs = with_conflicting_columns(documents(spark, rows))
    manifest = write_token_files(docs, str(path), encoding, shards=4)
    assert manifest == json.loads((path / "manifest.json").read_text())
    assert len(manifest["shards"]) == 4

    reference = Tokenizer.from_file(encoding.tokenizer_file)
    expected = [
        (n, reference.encode(t or "", add_special_tokens=False).ids + [2])
        for n, t in rows
    ]
    stored_rows = read_token_files(spark, str(path)).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert_same_rows(zip((row.doc_id for row in stored_rows), ids), expected)
    non_null_doc_ids = sorted(n for n, _ in rows if n is not None)
    assert [row.doc_id for row in stored_rows] == [None, None, *non_null_doc_ids]
    assert [row.n_tokens for row in stored_rows] == list(map(len, ids))

    tokens, starts = [], []
    for shard in manifest["shards"]:
        tokens += np.memmap(path / f"{shard['name']}.tokens", "<u2", "r").tolist()
        offsets = np.memmap(path / f"{shard['name']}.offsets", "<u8", "r")
        starts += (offsets[:-1] + shard["tokens_before"]).tolist()
    assert tokens == [token for doc_tokens in ids for token in doc_tokens]
    assert (
        starts
        == [row.start for row in stored_rows]
        == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    )


def test_large_token_ids_and_multi_word_tokens(spark, tmp_path, out):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 70_000}, "?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    tokenizer.save(file := str(tmp_path / "phrases.json"))
    docs = documents(spark, [(1, "a b,c")])
    with pytest.raises(ValueError, match="by_word=False"):
        write_token_files(docs, out, Encoding(file, 1))
    assert (
        write_token_files(docs, out, Encoding(file, 1, by_word=False))["id_type"]
        == "<u4"
    )
    assert np.frombuffer(read_token_files(spark, out).first().ids, "<u4").tolist() == [
        70_000,
        0,
        1,
    ]

    next(Path(out).glob("*.tokens")).write_bytes(b"\0\0\0\0")
    with pytest.raises(Exception, match="do not fit together"):
        read_token_files(spark, out).collect()


def test_writes_empty_table_and_rejects_existing_path(spark, out):
    encoding = Encoding(tokenizer_file("word_bpe_49k.json"), 2)
    assert write_token_files(documents(spark, []), out, encoding)["shards"] == []
    assert read_token_files(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), out, encoding)


def test_failed_write_preserves_committed_file(tmp_path):
    target = tmp_path / "shard"
    with create_file(target.as_uri()) as first_attempt:
        first_attempt.write(b"whole")
        assert not target.exists()
    with pytest.raises(InterruptedError), create_file(
        target.as_uri()
    ) as second_attempt:
        second_attempt.write(b"ha")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]


def test_duplicate_rows_of_skewed_id_span_multiple_shards(spark, out):
    rows = [(n, "one two") for n in range(1200)] + [(600, "three")] * 1200
    encoding = Encoding(tokenizer_file("word_bpe_49k.json"), 2)
    manifest = write_token_files(documents(spark, rows), out, encoding, shards=8)
    assert max(shard["documents"] for shard in manifest["shards"]) < 450
    stored_rows = read_token_files(spark, out).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(doc_id for doc_id, _ in rows)
    assert stored_rows[-1].start + stored_rows[-1].n_tokens == 1200 * 3 + 1200 * 2

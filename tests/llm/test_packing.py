import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from anchorline.llm import packing
from anchorline.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from anchorline.llm.tokenizer import Encoding
from anchorline.sources.tables import small_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_only_replaced,
    documents,
    generate_text,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture
def encoding():
    return Encoding(tokenizer_file("byte_bpe_50k.json"), 0)


def check_contiguous_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimizes_sum_of_squares(seed):
    capacity = 20
    lengths = random.Random(seed).choices(range(1, 21), k=200)
    packer = SumOfSquaresPacker(capacity, sum(lengths))
    gaps = {}

    def compute_cost(sequence_id: int, length: int) -> int:
        updated_gaps = gaps | {sequence_id: gaps.get(sequence_id, capacity) - length}
        return sum(
            count**2 for gap, count in Counter(updated_gaps.values()).items() if gap
        )

    for length in lengths:
        candidates = [sequence_id for sequence_id, gap in gaps.items() if gap >= length]
        if not candidates or len(gaps) * capacity < sum(lengths):
            candidates.append(len(gaps))
        sequence_id, offset = packer.place(length)
        assert sequence_id in candidates and offset == capacity - gaps.get(
            sequence_id, capacity
        )
        assert compute_cost(sequence_id, length) == min(
            compute_cost(s, length) for s in candidates
        )
        gaps[sequence_id] = capacity - offset - length


def test_splitting_packing_and_assembly_preserve_tokens(spark, encoding, as_if_large):
    capacity = 256
    rows = [(n, generate_text(n, 3 * n)) for n in range(100)] + EDGE_CASE_ROWS
    rows += [
        (n, " a" * (n - 1))
        for n in (capacity - 1, capacity, capacity + 1, 2 * capacity)
    ]
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        stops = sorted(range(len(ids), 0, -capacity))
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )

    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), encoding, capacity
    )
    actual = packed_df.collect()
    assert_same_rows([row[:5] for row in actual], expected)
    sequences = [
        (
            sequence_id,
            b"".join(row.ids for row in pieces),
            [row.length for row in pieces],
        )
        for sequence_id, pieces in check_contiguous_sequences(actual, capacity).items()
    ]
    assert_same_rows(assemble_sequences(packed_df), sequences)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, 0, min(int(rng.lognormvariate(6, 1)) + 1, 2048)) for n in range(6000)]
    pieces = small_table(spark, rows, PIECES_SCHEMA)
    first, second = (
        pack_pieces(pieces.repartition(n), 2048, groups=3).collect() for n in (1, 5)
    )
    assert set(first) == set(second)
    min_sequences = math.ceil(sum(length for *_, length in rows) / 2048)
    assert len(check_contiguous_sequences(first, 2048)) <= 1.005 * min_sequences


@pytest.mark.parametrize("doc_id", [None, 7])
def test_duplicate_rows_are_distributed_across_groups(
    spark, encoding, monkeypatch, doc_id
):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_GROUP", 300)
    rows = [(n, " a" * (n % 60)) for n in range(10, 2010)] + [
        (doc_id, " a" * 20)
    ] * 1000
    docs = documents(spark, rows)
    first, second = (
        pack_documents(docs.repartition(n), encoding, 64, keep_ids=False).collect()
        for n in (1, 5)
    )
    assert set(first) == set(second) and "ids" not in first[0]
    assert Counter(row.doc_id for row in first) == Counter(row[0] for row in rows)
    assert max(Counter(row.sequence_id >> 32 for row in first).values()) < 360
    unique_id_docs = documents(spark, enumerate(text for _, text in rows))
    baseline = pack_documents(unique_id_docs, encoding, 64).collect()
    assert len(check_contiguous_sequences(first, 64)) <= 1.01 * len(
        check_contiguous_sequences(baseline, 64)
    )


def test_pieces_with_invalid_length_have_null_offset(spark):
    pieces = small_table(
        spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (None, None, 10)], PIECES_SCHEMA
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces), 10, groups=1)
    assert_only_replaced(packed_df, "piece length offset")
    expected = [(None, None), (0, None), (11, None), (10, 0)]
    assert_same_rows(packed_df.select("length", "offset"), expected)


def test_handles_empty_input(spark, encoding):
    assert pack_documents(documents(spark, []), encoding, 8).collect() == []

"""Pack documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts open sequences by their
remaining capacity (gap), and places each piece to minimize the sum of the squared counts. This
keeps gaps of all sizes available, so later pieces tend to fit exactly.

Pieces are hash-partitioned into groups, which are packed in parallel. Each group reflects the
corpus's length distribution, so packing it independently loses little efficiency. Rows with a hot
id are salted individually to avoid skew, even if they are all identical.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from anchorline.llm.columns import unpack_row, pack_row
from anchorline.llm.repeats import add_salt
from anchorline.llm.tokenizer import ID_TYPE, Encoding, encode_documents

DOCUMENTS_PER_GROUP = 10_000


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Split documents with `split_documents`, add `ids_crc32`, and pack them with `pack_pieces`.

    If `keep_ids` is false, only the checksum is kept, so the token ids are never shuffled.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    salted_df = add_salt(texts, "id", "text").selectExpr(
        "struct(id, salt) AS key", "text"
    )
    pieces = split_documents(salted_df, encoding, capacity, id_col="key")
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    if not keep_ids:
        pieces = pieces.drop("ids")
    packed_df = pack_pieces(
        pieces, capacity, estimate_group_count(docs), keys=("key", "piece")
    )
    return packed_df.withColumn("key", col("key.id")).withColumnRenamed("key", id_col)


def estimate_group_count(docs: DataFrame) -> int:
    """Return the number of groups needed for about `DOCUMENTS_PER_GROUP` documents each."""
    return max(round(docs.count() / DOCUMENTS_PER_GROUP), 1)


def split_documents(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Each output row has the document id, `piece` (0-based), `start`, `length` and the token `ids`.

    Only documents longer than `capacity` are split. The first piece holds the remainder, so the
    end of a document always has a full context. Null text yields only the end token. Every row is
    treated as a document, even if its id is null or duplicated. Empty input produces no pieces.
    """
    token_bytes = ID_TYPE.itemsize
    end_offsets = f"sequence((total - 1) % {capacity} + 1, total, {capacity})"
    pieces = (
        encode_documents(docs, encoding, id_col, text_col)
        .selectExpr("key", "ids", f"length(ids) DIV {token_bytes} AS total")
        .selectExpr("key", "ids", f"posexplode({end_offsets}) AS (piece, stop)")
    )
    return pieces.selectExpr(
        "key",
        "piece",
        f"greatest(stop - {capacity}, 0) AS start",
        "stop - start AS length",
        f"substring(ids, {token_bytes} * start + 1, {token_bytes} * length) AS ids",
    ).withColumnRenamed("key", id_col)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    groups: int,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Pack pieces by `length`, adding each piece's `sequence_id` and its `offset` in that sequence.

    Within a group, pieces are placed longest first with ties broken by `keys`, so the result does
    not depend on input partitioning. Duplicate rows are each placed, and share a group unless their
    `keys` differ. Both columns are null if the length is null or not between 1 and `capacity`.
    """
    length = col("length").cast("long")
    rows = pieces.select(
        pack_row(),
        struct(*keys).alias("key"),
        pmod(xxhash64(*keys, length), lit(groups)).alias("group"),
        when(length.between(1, capacity), length).alias("length"),
    )
    ordered_window = Window.partitionBy("group").orderBy(desc("length"), "key")
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows = rows.withColumn("tokens", F.sum("length").over(group_window))

    @arrow_udf("struct<sequence_id: long, offset: long>")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, packer = None, None
        for batch in batches:
            placements = []
            for group, tokens, size in zip(*(column.to_pylist() for column in batch)):
                if group != current_group:
                    current_group = group
                    packer = SumOfSquaresPacker(capacity, tokens or 0, group << 32)
                placements.append(packer.place(size) if size else (None, None))
            yield pa.array(
                placements,
                pa.struct(dict.fromkeys(["sequence_id", "offset"], pa.int64())),
            )

    # Only lengths, not row payloads, go to Python. The UDF is stateful, so the sort is required.
    packed_df = rows.sortWithinPartitions("group", desc("length"), "key").select(
        "row",
        assign_sequences.asNondeterministic()("group", "tokens", "length").alias(
            "place"
        ),
    )
    return unpack_row(
        packed_df, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token `ids`, and piece `lengths` to mask attention across pieces."""
    pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = (
        packed_df.dropna(subset="offset")
        .groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.length").alias("lengths"),
    )


class SumOfSquaresPacker:
    """Bin packer for pieces totalling `tokens` tokens. Sequence ids start at `first_id`.

    The algorithm may open a new sequence even when an existing one has room. This is allowed until
    the lower bound of ceil(tokens / capacity) sequences is reached; after that, a new sequence is
    opened only if the piece fits nowhere else.
    """

    def __init__(self, capacity: int, tokens: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._needed_end = first_id - (-tokens // capacity)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place the next piece and return its sequence id and offset."""
        gap = self._choose_gap(length)
        if gap == self._capacity:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        else:
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._open.setdefault(gap - length, []).append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap

    def _choose_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares, breaking ties by tightest fit.

        A gap equal to the full capacity means opening a new sequence.
        """
        gaps = np.flatnonzero(self._counts[length:] != 0) + length
        if not len(gaps):
            return self._capacity
        if self._next_id < self._needed_end:
            gaps = np.append(gaps, self._capacity)
        cost_increase = np.where(gaps > length, 2 * self._counts[gaps - length] + 1, 0)
        cost_decrease = np.where(gaps < self._capacity, 2 * self._counts[gaps] - 1, 0)
        return int(gaps[np.argmin(cost_increase - cost_decrease)])

"""Read and write a corpus as flat files of token ids that a training job can memory-map.

    <path>/shard-00000.tokens   token ids as little-endian uint16, or uint32 if needed
    <path>/shard-00000.offsets  uint64 offsets: 0, then each document's end offset in the shard
    <path>/shard-00000.keys     document ids, as Parquet
    <path>/manifest.json        the token id dtype, and each shard's size and global offsets

Shards are written independently and in parallel. Their global offsets are the prefix sums of their
sizes. The manifest is written last and acts as the commit marker.
"""

import json
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from anchorline.llm.columns import slice_by_size, slice_texts, clean_text
from anchorline.llm.repeats import add_salt
from anchorline.llm.storage import create_file, create_folder, resolve_uri, open_file
from anchorline.llm.tokenizer import ENCODING_BYTES, Encoder, Encoding, ids_to_binary
from anchorline.sources.files import publish_text, read_text
from anchorline.sources.tables import small_table

_IDS_PER_READ = 2 << 20


def write_token_files(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shards: int | None = None,
) -> dict:
    """Write each document's untruncated token ids, sorted by `id_col`, and return the manifest.

    Writes up to `shards` shards, defaulting to the number of shuffle partitions. Null text encodes
    to just the end id. No rows are dropped: null ids sort first, and rows with duplicate ids are
    ordered deterministically based on their text and may span several shards. Empty input produces
    a manifest with no shards. `path` must not already exist.
    """
    spark = docs.sparkSession
    encoder = Encoder(spark, encoding)
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    folder_uri = create_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first := next(batches, None):
            shard_id = TaskContext.get().partitionId()
            stem = f"{folder_uri}/{_format_shard_name(shard_id)}"
            stats = _write_shard(
                stem, chain([first], batches), first["key"].type, encoder, id_type
            )
            yield pa.RecordBatch.from_pylist([{"number": shard_id, **stats}])

    df = docs.select(col(id_col).alias("key"), clean_text(text_col).alias("text"))
    df = add_salt(df, "key", "text")
    keys = ["key", "salt"]
    partitioned = (
        df.repartitionByRange(shards, *keys) if shards else df.repartitionByRange(*keys)
    )
    shard_stats = sorted(
        partitioned.sortWithinPartitions(*keys)
        .mapInArrow(write_partition, "number long, documents long, tokens long")
        .collect()
    )
    shard_offsets = zip(
        accumulate((shard.documents for shard in shard_stats), initial=0),
        accumulate((shard.tokens for shard in shard_stats), initial=0),
    )
    manifest = {
        "id_type": id_type,
        "end_id": encoding.end_id,
        "key_type": df.schema["key"].dataType.simpleString(),
        "shards": [
            {
                "name": _format_shard_name(shard.number),
                "documents": shard.documents,
                "tokens": shard.tokens,
                "documents_before": documents_before,
                "tokens_before": tokens_before,
            }
            for shard, (documents_before, tokens_before) in zip(
                shard_stats, shard_offsets
            )
        ],
    }
    publish_text(spark, f"{path}/manifest.json", json.dumps(manifest, indent=1))
    return manifest


def read_token_files(
    spark: SparkSession, path: str, id_col: str = "doc_id"
) -> DataFrame:
    """Read one row per document, with its id, `start` (global token offset), `n_tokens` and `ids`.

    `ids` always holds little-endian uint32 values, regardless of the dtype on disk.
    """
    manifest = json.loads(read_text(spark, f"{path}/manifest.json"))
    folder_uri = resolve_uri(spark, path)
    id_type = np.dtype(manifest["id_type"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{folder_uri}/{shard['name']}", shard["base"], id_type
                )

    rows = [(shard["name"], shard["tokens_before"]) for shard in manifest["shards"]]
    shards = small_table(spark, rows, "name string, base long").repartition(
        max(len(rows), 1)
    )
    schema = f"key {manifest['key_type']}, start long, n_tokens long, ids binary"
    return shards.mapInArrow(read_shards, schema).withColumnRenamed("key", id_col)


def _format_shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:05d}"


def _write_shard(
    stem: str,
    batches: Iterator[pa.RecordBatch],
    key_type: pa.DataType,
    encoder: Encoder,
    id_type: str,
) -> dict[str, int]:
    n_documents = n_tokens = 0
    with (
        create_file(f"{stem}.tokens") as token_file,
        create_file(f"{stem}.offsets") as offset_file,
        create_file(f"{stem}.keys") as key_file,
        pq.ParquetWriter(key_file, pa.schema([("key", key_type)])) as key_writer,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            key_writer.write_table(pa.table({"key": batch["key"]}))
            for texts in slice_texts(batch["text"], ENCODING_BYTES):
                ids, offsets = encoder.encode(texts)
                token_file.write(ids.astype(id_type))
                offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
                n_tokens += len(ids)
            n_documents += len(batch)
    return {"documents": n_documents, "tokens": n_tokens}


def _read_shard(
    stem: str, base_offset: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    with (
        open_file(f"{stem}.tokens") as token_file,
        open_file(f"{stem}.offsets") as offset_file,
        open_file(f"{stem}.keys") as key_file,
    ):
        keys = pq.ParquetFile(key_file).read(use_threads=False)["key"].combine_chunks()
        offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
        if (
            len(offsets) != len(keys) + 1
            or offsets[-1] * id_type.itemsize != token_file.size()
        ):
            raise ValueError(f"The files of {stem} do not fit together")
        for rows in slice_by_size(np.diff(offsets), _IDS_PER_READ):
            bounds = offsets[rows.start : rows.stop + 1]
            buffer = token_file.read_buffer((bounds[-1] - bounds[0]) * id_type.itemsize)
            yield pa.record_batch(
                {
                    "key": keys[rows],
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": ids_to_binary(
                        np.frombuffer(buffer, id_type), bounds - bounds[0]
                    ),
                }
            )

"""Write, index and read web pages as WARC 1.1 archives (ISO 28500).

    <path>/warc/<prefix>-00000.warc.gz  one gzip member per record, to allow random access
    <path>/runs/                        sorted index lines for each archive file
    <path>/index/                       all runs merged; see `capture_index`

Payloads are deduplicated: repeat captures become revisit records that point to the original.
`index_files` builds the same index over WARC files from any crawler.
"""

import zlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    length,
    lit,
    make_valid_utf8,
    nullif,
    replace,
    sha1,
    struct,
    timestamp_add,
    unhex,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from anchorline.llm.capture_index import (
    ENTRY_FIELDS,
    merge_runs,
    read_index,
    write_runs,
)
from anchorline.llm.columns import (
    SLICE_BYTES,
    SLICE_ROWS,
    limit_arrow_batch_size,
    slice_by_size,
)
from anchorline.llm.storage import create_file, create_folder, resolve_uri, open_file
from anchorline.llm.warc_records import append_record, parse_member, scan_entries
from anchorline.operators.lanes import lookup_join
from anchorline.sources import files
from anchorline.sources.workspace import temporary

MISSING_URL = "about:invalid"

# Stores the URI of the archive folder when the files live outside the index path.
_LOCATION_FILE = "_location.txt"
_ENTRY_SCHEMA = f"timestamp string, {ENTRY_FIELDS}"
_STORED_BYTES_PER_TASK = 32 << 20
_RECORD_FIELDS = (
    "page_id long, url string, date string, record_type string, payload binary,"
    " payload_bytes long, payload_digest string, refers_to long"
)


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    time_col: str | None = None,
    min_revisit_bytes: int = 0,
    prefix: str = "pages",
    compression_level: int = 3,
) -> None:
    """Write one WARC record per row to a new path, with the full UTF-8 HTML as its payload.

    Among rows with identical payloads of at least `min_revisit_bytes`, the smallest id becomes the
    response and the rest become revisits. Null ids sort last, and ties are broken by time and URL;
    an exact duplicate of a response row is also written as a response. Null HTML defaults to an
    empty payload, a missing time to the Unix epoch, and a missing URL to `MISSING_URL`. URL
    characters outside visible ASCII are percent-encoded. Empty input produces no WARC files.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    files.require_absent(spark, path)
    folder_uri = create_folder(spark, f"{path}/warc")
    entry_schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(entry_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (first := next(batches, None)):
            return
        filename = f"{prefix}-{TaskContext.get().partitionId():05d}.warc.gz"
        with create_file(f"{folder_uri}/{filename}") as out:
            for batch in chain([first], batches):
                for rows in slice_by_size(
                    pc.binary_length(batch["payload"]).to_numpy(), SLICE_BYTES
                ):
                    entries = [
                        append_record(out, row, compression_level)
                        | {"filename": filename}
                        for row in batch[rows].to_pylist()
                    ]
                    yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    payload = coalesce(col(html_col).cast("binary"), lit(b""))
    captures = pages.select(
        _capture_key(id_col, url_col, time_col).alias("capture"),
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        unhex(sha1(payload)).alias("digest"),
    )
    with temporary(
        _find_duplicate_payloads(captures, min_revisit_bytes), "payloads"
    ) as duplicates:
        records = (
            lookup_join(captures, duplicates, ["digest"], "capture", "left")
            .withColumn("original", nullif("original", "capture"))
            .withColumn("payload", expr("if(original IS NULL, payload, x'')"))
        )
        # Sort so that a retried task writes identical bytes and its index entries stay valid.
        sorted_records = records.sortWithinPartitions(
            "capture.page_id", "capture", "digest"
        )
        write_runs(
            sorted_records.mapInArrow(write_partition, entry_schema), f"{path}/runs"
        )
    merge_runs(spark, [f"{path}/runs"], f"{path}/index")


def index_files(spark: SparkSession, folder: str, path: str) -> None:
    """Recursively index the `.warc.gz` files in `folder` into a new `path`, for `read_archive`.

    Files are not moved, and each is streamed by a single task. Only response and revisit records
    are indexed. A file that is corrupt or not compressed per record fails the job with an error
    naming it. A folder with no matching files produces an empty index.
    """
    files.require_absent(spark, path)
    folder_uri = resolve_uri(spark, folder)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_file(filename: str) -> Iterator[dict]:
        with open_file(f"{folder_uri}/{filename}") as archive:
            try:
                for entry in scan_entries(pa.BufferedInputStream(archive, 8 << 20)):
                    yield entry | {"filename": filename}
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{filename} cannot be read: {error}") from error

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename in (
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            for entries in batched(scan_file(quote(filename)), SLICE_ROWS):
                yield pa.RecordBatch.from_pylist(list(entries), arrow_schema)

    file_system, hadoop_path = files.get_fs_and_path(spark, folder)
    relative_path_start = (
        len(file_system.makeQualified(hadoop_path).toString().rstrip("/")) + 2
    )
    warc_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    filenames = warc_files.selectExpr(f"substring(path, {relative_path_start}) AS name")
    write_runs(filenames.mapInArrow(scan_partition, schema), f"{path}/runs")
    files.publish_text(spark, f"{path}/{_LOCATION_FILE}", folder_uri)
    merge_runs(spark, [f"{path}/runs"], f"{path}/index")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read every record in the archive's index. See `read_records` for the output columns."""
    return read_records(read_index(spark, f"{path}/index"), path)


def read_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch and parse the records referenced by the given index entries.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. A revisit has a
    null `payload`, and the `page_id` of its response in `refers_to`. A digest mismatch in a
    response fails the read. Records from external crawlers have no page ids, and their payloads
    are returned as stored, including any transfer or content encoding.
    """
    spark = entries.sparkSession
    folder_uri = resolve_uri(spark, f"{path}/warc")
    if files.exists(spark, f"{path}/{_LOCATION_FILE}"):
        folder_uri = files.read_text(spark, f"{path}/{_LOCATION_FILE}")
    schema = StructType.fromDDL(_RECORD_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def fetch(locations: list[dict]) -> Iterator[dict]:
        for filename, file_locations in groupby(locations, itemgetter("filename")):
            with open_file(f"{folder_uri}/{filename}") as archive:
                for location in file_locations:
                    yield parse_member(
                        archive.read_at(location["length"], location["offset"])
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["length"].to_numpy(), SLICE_BYTES):
                yield pa.RecordBatch.from_pylist(
                    list(fetch(batch[rows].to_pylist())), arrow_schema
                )

    # Size partitions by record bytes; Spark would size them by the much smaller index entries.
    locations = entries.select("filename", "offset", "length")
    stored_bytes = locations.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        stored_bytes // _STORED_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    partitioned = locations.repartitionByRange(n_tasks, "filename", "offset")
    return partitioned.sortWithinPartitions("filename", "offset").mapInArrow(
        read_partition, schema
    )


def _capture_key(id_col: str, url_col: str, time_col: str | None) -> Column:
    """Build the sort key that identifies a capture. The lowest key per payload is the response."""
    seconds = unix_seconds(col(time_col).cast("timestamp")) if time_col else lit(0)
    utc = timestamp_add(
        "second", zeroifnull(seconds), expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    url = nullif(make_valid_utf8(url_col), lit(""))
    return struct(
        isnull(id_col).alias("unnumbered"),
        col(id_col).cast("long").alias("page_id"),
        concat(replace(utc.cast("string"), lit(" "), lit("T")), lit("Z")).alias("date"),
        coalesce(url, lit(MISSING_URL)).alias("url"),
    )


def _find_duplicate_payloads(captures: DataFrame, min_bytes: int) -> DataFrame:
    return (
        captures.where(captures.payload_bytes >= min_bytes)
        .groupBy("digest")
        .agg(F.min("capture").alias("original"), count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )

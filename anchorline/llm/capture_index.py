"""Build and query a CDXJ web archive index, sorted by URL key and timestamp.

Each archive writer also writes its index lines as a sorted *run*. Runs are never re-sorted. They
are range-partitioned on sampled boundaries, and each range is merged in its own task with a loser
tree. Read in order, the output files list the capture history of each URL in turn. Boundaries are
full lines, so a frequently captured URL may span many ranges.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    to_json,
    xxhash64,
)

from anchorline.llm.storage import create_file, create_folder
from anchorline.sources.files import publish_text, read_text
from anchorline.sources.tables import small_table

ENTRY_FIELDS = "url string, record_type string, digest string, filename string, offset long, length long"

_SAMPLES_PER_RANGE = 64
_SUMMARY_FILE = "_ranges.json"
# Captures a URL's host, port, path and query. Skips scheme, user info, leading www and fragment.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#])|(:[^/?#]*))?/?([^?#]*)\??([^#]*)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT key that sorts by site, e.g. `com,example)/path?a=1&b=2`.

    Case, scheme, `www`, default ports, fragment and query parameter order are ignored.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, n) for n in (1, 2, 3, 4)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    return concat_ws(
        "?", concat(reversed_host, port, lit(")/"), path), nullif(sorted_query, lit(""))
    )


def write_runs(entries: DataFrame, path: str) -> None:
    """Write one sorted run per partition from the `timestamp` and `ENTRY_FIELDS` columns."""
    fields = [field.split()[0] for field in ENTRY_FIELDS.split(",")]
    line = concat_ws(" ", url_key(entries.url), "timestamp", to_json(struct(*fields)))
    entries.select(line.alias("value")).sortWithinPartitions("value").write.text(path)


def merge_runs(
    spark: SparkSession,
    run_dirs: Sequence[str],
    path: str,
    lines_per_range: int = 200_000,
) -> None:
    """Merge the sorted runs in `run_dirs` into one index. An existing index is also a valid input.

    All lines are kept, including duplicates. `path` must not already exist.
    """
    lines_df = spark.read.text(list(run_dirs))
    boundaries = np.array(_sample_range_boundaries(lines_df, lines_per_range), object)
    output_dir = create_folder(spark, path)

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["value"].to_numpy(zero_copy_only=False)
            range_ids = np.searchsorted(boundaries, values, "right")
            is_segment_start = (range_ids[1:] != range_ids[:-1]) | (
                values[1:] < values[:-1]
            )
            starts = np.flatnonzero(np.append(True, is_segment_start))
            segments = pa.ListArray.from_arrays(
                np.append(starts, len(values)), batch["value"]
            )
            yield pa.record_batch({"range": range_ids[starts], "lines": segments})

    def merge_range(segments: pa.Table) -> pa.Table:
        filename = f"range-{segments['range'][0].as_py():07d}.cdxj"
        runs = segments["lines"].to_numpy()
        with create_file(f"{output_dir}/{filename}") as out:
            for chunk in batched(loser_tree_merge(runs), 1024):
                out.write(("\n".join(chunk) + "\n").encode())
        bounds = min(run[0] for run in runs), max(run[-1] for run in runs)
        first_key, last_key = (line.partition(" ")[0] for line in bounds)
        return pa.table(
            {"name": [filename], "first_key": [first_key], "last_key": [last_key]}
        )

    ranges = (
        lines_df.mapInArrow(split_runs, "range long, lines array<string>")
        .groupBy("range")
        .applyInArrow(merge_range, "name string, first_key string, last_key string")
        .collect()
    )
    publish_text(
        spark,
        f"{path}/{_SUMMARY_FILE}",
        json.dumps([r.asDict() for r in sorted(ranges)]),
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return the `url_key`, `timestamp` and `ENTRY_FIELDS` columns for every capture."""
    return _read_ranges(spark, path, _read_summary(spark, path))


def read_capture_history(spark: SparkSession, path: str, url: str) -> DataFrame:
    """Return the captures of a percent-encoded URL, oldest first, pruning files by key range."""
    key = spark.range(1).select(url_key(lit(url))).first()[0]
    ranges = [
        r for r in _read_summary(spark, path) if r["first_key"] <= key <= r["last_key"]
    ]
    entries = _read_ranges(spark, path, ranges)
    return entries.filter(entries.url_key == key).orderBy(
        "timestamp", "filename", "offset"
    )


def loser_tree_merge(runs: Sequence[Iterable[str]]) -> Iterator[str]:
    """K-way merge sorted runs with one comparison per tree level per line (Knuth, section 5.4.1).

    The runs are the leaves of a tournament tree, and each internal node stores the loser of its
    comparison. When the winning run advances, only the nodes on its path to the root are updated.
    """
    if not len(runs):
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_boundaries(df: DataFrame, lines_per_range: int) -> list[str]:
    """Sample the lines and return the lower bound of every range except the first."""
    num_lines = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(math.ceil(num_lines / lines_per_range), parallelism)
    stride = max(num_lines // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = df.filter(xxhash64("value") % stride == 0).repartitionByRange(
        num_ranges, "value"
    )
    bounds = (
        sample_df.groupBy(spark_partition_id())
        .agg(F.min("value").alias("first"))
        .collect()
    )
    return sorted(row.first for row in bounds)[1:]


def _read_summary(spark: SparkSession, path: str) -> list[dict]:
    return json.loads(read_text(spark, f"{path}/{_SUMMARY_FILE}"))


def _read_ranges(spark: SparkSession, path: str, ranges: list[dict]) -> DataFrame:
    paths = [f"{path}/{entry['name']}" for entry in ranges]
    lines_df = (
        spark.read.text(paths) if paths else small_table(spark, [], "value string")
    )
    parts = split("value", " ", 3)
    return lines_df.select(
        parts[0].alias("url_key"),
        parts[1].alias("timestamp"),
        inline(array(from_json(parts[2], ENTRY_FIELDS))),
    )

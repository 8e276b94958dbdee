"""Generate synthetic events and sessions at any scale for load testing the feature job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, transform

from anchorline.functions.draws import random_int, random_unique_int
from anchorline.schemas import ValueRanges
from anchorline.sources.json_lines import write_json_lines

# Row counts for the standard load test.
DEFAULT_EVENT_ROWS = 2_000_000
DEFAULT_SESSION_ROWS = 50_000_000

_ROWS_PER_TASK = 250_000


def generate_events(
    spark: SparkSession,
    rows: int = DEFAULT_EVENT_ROWS,
    ranges: ValueRanges = ValueRanges(),
    seed: int = 1,
    output_path: str | None = None,
) -> DataFrame:
    """Generate events numbered by `row_no`, each with a unique customer ID.

    If `output_path` is set, also write them there as JSON Lines, without `row_no`.
    """
    min_cid, max_cid = ranges.cids
    if rows > max_cid - min_cid + 1:
        raise ValueError(
            f"{rows} events need more customers than the range {ranges.cids} holds"
        )
    row_no = col("row_no")
    events = _generate_row_numbers(spark, rows).select(
        row_no,
        random_unique_int(ranges.cids, seed, row_no - 1).alias("cid"),
        random_int(ranges.days, seed, "eventdate", row_no)
        .cast("int")
        .alias("eventdate"),
    )
    return _write_output(events, output_path)


def generate_sessions(
    spark: SparkSession,
    rows: int = DEFAULT_SESSION_ROWS,
    ranges: ValueRanges = ValueRanges(),
    seed: int = 1,
    output_path: str | None = None,
) -> DataFrame:
    """Generate sessions numbered by `row_no`, with all values sampled independently.

    If `output_path` is set, also write them there as JSON Lines, without `row_no`.
    """
    row_no = col("row_no")
    id_count = random_int(ranges.ids_per_session, seed, "length", row_no).cast("int")
    session_ids = transform(
        array_repeat(row_no, id_count),
        lambda row, position: random_int(
            ranges.session_ids, seed, "sessionids", row, position
        ),
    )
    sessions = _generate_row_numbers(spark, rows).select(
        row_no,
        random_int(ranges.cids, seed, "cid", row_no).alias("cid"),
        random_int(ranges.days, seed, "sessiondate", row_no)
        .cast("int")
        .alias("sessiondate"),
        session_ids.alias("sessionids"),
        random_int(ranges.counters, seed, "pagecount", row_no)
        .cast("int")
        .alias("pagecount"),
        random_int(ranges.counters, seed, "viewcount", row_no)
        .cast("int")
        .alias("viewcount"),
    )
    return _write_output(sessions, output_path)


def _generate_row_numbers(spark: SparkSession, rows: int) -> DataFrame:
    if rows < 0:
        raise ValueError(f"The number of rows cannot be negative: {rows}")
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)
    return spark.range(1, rows + 1, numPartitions=num_partitions).toDF("row_no")


def _write_output(rows: DataFrame, output_path: str | None) -> DataFrame:
    if output_path is not None:
        write_json_lines(rows.drop("row_no"), output_path)
    return rows

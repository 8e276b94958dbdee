"""Streaming ingestion of raw data into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from anchorline.functions.days import days_between
from anchorline.jobs.ingest import ROUTE_COLUMN, IngestResult, route_lines
from anchorline.sources.json_lines import SESSION_LINES, LineFormat, read_lines
from anchorline.streaming.deduplication import deduplicate_stream
from anchorline.streaming.sinks import append_to_parquet


def ingest_arriving_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    line_format: LineFormat = SESSION_LINES,
    interval: str | None = None,
    max_files_per_trigger: int = 10_000,
) -> StreamingQuery:
    """Ingest new JSON Lines files, routing their lines to a typed table or to quarantine."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=max_files_per_trigger
    )
    lines = read_lines(reader, input_path)
    return append_to_parquet(
        route_lines(lines, line_format), output_path, interval, ROUTE_COLUMN
    )


def read_intake(
    spark: SparkSession, output_path: str, line_format: LineFormat = SESSION_LINES
) -> IngestResult:
    """Read the output that `ingest_arriving_files` has committed so far."""
    fields_ddl = line_format.schema.toDDL()
    schema = f"file_name string, raw_line string, status string, {fields_ddl}, {ROUTE_COLUMN} string"
    return IngestResult(spark.read.schema(schema).parquet(output_path), line_format)


def deduplicate_deliveries(
    deliveries: DataFrame, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first record for each `delivery_id`, with its arrival delay as `delay_days`."""
    deduplicated_df = deduplicate_stream(deliveries, ["delivery_id"])
    with_delay_df = deduplicated_df.withColumn(
        "delay_days", days_between("arrivalday", "sessiondate")
    )
    return append_to_parquet(with_delay_df, output_path, interval)

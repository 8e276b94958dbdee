"""Ingest raw lines into a typed table and quarantine invalid records.

Each line is parsed once and written once, to one of three Parquet partitions in the output path:
`shelf=accepted`, `shelf=quarantine` or `shelf=blank`. Only quarantined lines keep their raw text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from anchorline.operators.skew import salted_join
from anchorline.sources.json_lines import LineFormat, parse_and_validate_lines

ROUTE_COLUMN = "shelf"


@dataclass(frozen=True)
class IngestResult:
    """Stored output of an ingestion run. `verdicts` holds one validation result per input line."""

    verdicts: DataFrame
    line_format: LineFormat

    def accepted(self) -> DataFrame:
        """Return the valid records as a typed table."""
        return self.verdicts.filter(col(ROUTE_COLUMN) == "accepted").select(
            self.line_format.schema.names
        )

    def quarantined(self) -> DataFrame:
        """Return the lines rejected as unreadable or incomplete."""
        rejected = self.verdicts.filter(col(ROUTE_COLUMN) == "quarantine")
        return rejected.select("file_name", "raw_line", "status")


def route_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse and validate each line, then assign its output partition. Also supports streaming."""
    route_sql = "CASE status WHEN 'ok' THEN 'accepted' WHEN 'blank' THEN 'blank' ELSE 'quarantine' END"
    return (
        parse_and_validate_lines(lines, line_format)
        .withColumn(ROUTE_COLUMN, expr(route_sql))
        .withColumn(
            "raw_line", when(col(ROUTE_COLUMN) == "quarantine", col("raw_line"))
        )
    )


def ingest_lines(
    lines: DataFrame, line_format: LineFormat, output_path: str
) -> IngestResult:
    """Validate lines with `file_name` and `raw_line` columns and write them to a new directory."""
    routed = route_lines(lines, line_format)
    routed.write.partitionBy(ROUTE_COLUMN).parquet(output_path)
    return IngestResult(
        lines.sparkSession.read.schema(routed.schema).parquet(output_path), line_format
    )


def flag_duplicate_customers(validated: DataFrame) -> DataFrame:
    """Add `repeated_cid`, flagging each valid line after a customer's first, by `line_id`."""
    first_lines = (
        validated.filter("status = 'ok'")
        .groupBy("cid")
        .agg(F.min("line_id").alias("first_line"))
    )
    return (
        salted_join(validated, first_lines, "left")
        .withColumn("repeated_cid", expr("status = 'ok' AND line_id > first_line"))
        .select(*validated.columns, "repeated_cid")
    )

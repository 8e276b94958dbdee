"""Main batch job that builds a wide feature table from events and sessions."""

from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from anchorline import schemas
from anchorline.operators.distinct_ids import DEFAULT_STRATEGY
from anchorline.operators.features import add_features
from anchorline.operators.measures import (
    DAY_RANGES,
    MEASURE_BY_SUFFIX,
    Measure,
    feature_grid,
    standard_templates,
)
from anchorline.sources import files
from anchorline.sources.json_lines import (
    EVENT_LINES,
    SESSION_LINES,
    LineFormat,
    parse_and_validate_lines,
    read_lines,
)
from anchorline.sources.tables import TableSource, as_table
from anchorline.sources.workspace import materialize, write_table


def run_on_tables(
    spark: SparkSession,
    events: TableSource,
    sessions: TableSource,
    output_path: str | None = None,
    ranges: Sequence[int] = DAY_RANGES,
    templates: Sequence[str] = standard_templates(),
    *,
    measures: Mapping[str, Measure] = MEASURE_BY_SUFFIX,
    matched_only: bool = False,
    sum_type: str = "double",
    strategy: str = DEFAULT_STRATEGY,
) -> DataFrame:
    """Compute features for every event from Parquet paths, DataFrames or in-memory rows.

    The suffixes in `templates` may name standard measures or custom `measures`; see `feature_grid`
    for details and for `sum_type`. With `matched_only`, events whose customer has no sessions are
    dropped.

    The result is written to `output_path`, which must not already exist, and read back. If no path
    is given, the query plan, schema and first rows are printed instead.
    """
    if output_path is not None:
        files.require_absent(spark, output_path)
    result = add_features(
        as_table(spark, events, schemas.EVENTS),
        as_table(spark, sessions, schemas.SESSIONS),
        feature_grid(ranges, templates, {**MEASURE_BY_SUFFIX, **measures}, sum_type),
        how="inner" if matched_only else "left",
        strategy=strategy,
    )
    if output_path is None:
        result.explain("formatted")
        result.printSchema()
        result.show(truncate=False)
        return result
    return write_table(result, output_path)


def run_on_files(
    spark: SparkSession,
    events_path: str,
    sessions_path: str,
    output_path: str | None = None,
    ranges: Sequence[int] = DAY_RANGES,
    templates: Sequence[str] = standard_templates(),
    *,
    measures: Mapping[str, Measure] = MEASURE_BY_SUFFIX,
    matched_only: bool = False,
    sum_type: str = "double",
    strategy: str = DEFAULT_STRATEGY,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse JSON Lines files and compute features with `run_on_tables`.

    Unreadable lines are written to a per-run subdirectory of `quarantine_path`, which defaults to
    `<output_path>.quarantine`. Input and output paths are validated before anything is written.
    """
    files.require_present(spark, events_path, sessions_path)
    if output_path is not None:
        files.require_absent(spark, output_path)
        quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.quarantine"

    events = _parse_to_parquet(spark, events_path, EVENT_LINES)
    sessions = _parse_to_parquet(spark, sessions_path, SESSION_LINES)
    if quarantine_path is not None:
        unreadable = _get_unreadable_lines(events, "events").unionByName(
            _get_unreadable_lines(sessions, "sessions")
        )
        unreadable.write.parquet(f"{quarantine_path}/run={uuid4()}")

    events, sessions = (
        df.filter("status IN ('ok', 'incomplete')") for df in (events, sessions)
    )
    return run_on_tables(
        spark,
        events,
        sessions,
        output_path,
        ranges,
        templates,
        measures=measures,
        matched_only=matched_only,
        sum_type=sum_type,
        strategy=strategy,
    )


def _parse_to_parquet(
    spark: SparkSession, path: str, line_format: LineFormat
) -> DataFrame:
    """Materialize parsed lines as Parquet so that downstream steps benefit from column pruning."""
    parsed = parse_and_validate_lines(read_lines(spark.read, path), line_format)
    raw_if_unreadable = when(col("status") == "unreadable", col("raw_line"))
    return materialize(parsed.withColumn("raw_line", raw_if_unreadable), "parsed-lines")


def _get_unreadable_lines(parsed: DataFrame, source: str) -> DataFrame:
    lines = parsed.filter("status = 'unreadable'")
    return lines.select(lit(source).alias("source"), "file_name", "raw_line")

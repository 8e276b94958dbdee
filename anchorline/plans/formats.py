"""Data ingestion and export: raw lines, JSON exports, key/value stores and synthetic data."""

import math

from pyspark.sql import DataFrame, SparkSession

from anchorline import schemas
from anchorline.jobs.ingest import flag_duplicate_customers, ingest_lines
from anchorline.plans.inputs import read_customer_sessions
from anchorline.sources import key_value
from anchorline.sources.generate import generate_events, generate_sessions
from anchorline.sources.json_lines import EVENT_LINES, SESSION_LINES, write_json_lines
from anchorline.sources.tables import read_table, table_path
from anchorline.sources.workspace import new_temp_path

# Ratios used by the standard load test.
_CUSTOMERS_PER_EVENT = 2.5
_SESSIONS_PER_CUSTOMER = 10


def session_line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw session lines and return each line's validation status and parsed values."""
    lines = read_table(spark, data_dir, "session_lines")
    ingest_result = ingest_lines(
        lines, SESSION_LINES, new_temp_path(spark, "session-intake")
    )
    return ingest_result.verdicts.select("line_id", "status", *schemas.SESSIONS.names)


def event_line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw event lines and return the validation results, flagging duplicate customers."""
    lines = read_table(spark, data_dir, "event_lines")
    ingest_result = ingest_lines(
        lines, EVENT_LINES, new_temp_path(spark, "event-intake")
    )
    validation_results = ingest_result.verdicts.select(
        "line_id", "status", *schemas.EVENTS.names
    )
    return flag_duplicate_customers(validation_results)


def exported_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sessions as JSON Lines and return the written lines."""
    path = new_temp_path(spark, "session-export")
    write_json_lines(read_customer_sessions(spark, data_dir), path)
    return spark.read.text(path).toDF("json_line")


EXPORTED_SESSIONS_SQL = """
    SELECT '{' || concat_ws(',', '"cid":' || cid, '"sessiondate":' || sessiondate,
                            '"sessionids":' || replace(lower(sessionids::VARCHAR), ' ', ''),
                            '"pagecount":' || pagecount, '"viewcount":' || viewcount) || '}'
           AS json_line
    FROM customer_sessions"""


def appended_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the text records to a key/value store twice and return it, without deduplication."""
    source_path = table_path(data_dir, "kv_text")
    store_path = new_temp_path(spark, "records")
    key_value.append_records(spark, source_path, store_path)
    return key_value.append_records(spark, source_path, store_path)


APPENDED_RECORDS_SQL = "SELECT * FROM kv_text UNION ALL SELECT * FROM kv_text"


def records_with_binary_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records written with string ids using a schema with binary ids."""
    return key_value.read_with_binary_ids(spark, table_path(data_dir, "kv_text"))


RECORDS_WITH_BINARY_IDS_SQL = "SELECT encode(id) AS id, data FROM kv_text"


def records_with_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary record ids to strings without corrupting ids that are not valid text."""
    return key_value.decode_ids(read_table(spark, data_dir, "kv_binary"))


RECORDS_WITH_TEXT_IDS_SQL = """
    SELECT try(decode(r.id)) AS id, hex(r.id) AS id_hex, data FROM kv_binary r"""


def generated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic load-test events as JSON Lines, matching the real table's row count."""
    row_count = read_table(spark, data_dir, "anchor_events").count()
    ranges = schemas.ValueRanges(
        cids=(1, max(1, math.ceil(row_count * _CUSTOMERS_PER_EVENT)))
    )
    path = new_temp_path(spark, "generated-events")
    return generate_events(spark, row_count, ranges, seed=1, output_path=path)


def generated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write synthetic load-test sessions as JSON Lines, matching the real table's row count."""
    row_count = read_customer_sessions(spark, data_dir).count()
    ranges = schemas.ValueRanges(
        cids=(1, max(1, math.ceil(row_count / _SESSIONS_PER_CUSTOMER)))
    )
    path = new_temp_path(spark, "generated-sessions")
    return generate_sessions(spark, row_count, ranges, seed=1, output_path=path)

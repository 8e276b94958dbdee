import json
from pathlib import Path

from anchorline import schemas
from anchorline.jobs.ingest import ingest_lines
from anchorline.plans import formats
from anchorline.sources.json_lines import (
    SESSION_LINES,
    infer_fields,
    parse_and_validate_lines,
    write_json_lines,
)
from anchorline.sources.tables import read_table
from tests import brute_force
from tests.brute_force import EVENT_FIELDS, SESSION_FIELDS
from tests.odd_tables import SESSIONS, TABLES
from tests.support import assert_same_rows, read_table_rows


def test_session_line_validation(spark, data_dir):
    lines = read_table_rows(data_dir, "session_lines")
    expected = [
        (line_no, *brute_force.classify_line(text, SESSION_FIELDS))
        for line_no, _, text in lines
    ]
    assert_same_rows(formats.session_line_verdicts(spark, data_dir), expected)


def test_event_line_validation_flags_duplicate_customers(spark, data_dir, skewed):
    expected, seen_cids = [], set()
    for line_no, _, text in sorted(read_table_rows(data_dir, "event_lines")):
        status, cid, day = brute_force.classify_line(text, EVENT_FIELDS)
        expected.append(
            (line_no, status, cid, day, status == "ok" and cid in seen_cids)
        )
        if status == "ok":
            seen_cids.add(cid)
    assert_same_rows(formats.event_line_verdicts(spark, data_dir), expected)


def test_field_inference(spark, data_dir):
    expected = brute_force.field_report(
        text for *_, text in read_table_rows(data_dir, "session_lines")
    )
    assert_same_rows(
        infer_fields(read_table(spark, data_dir, "session_lines")), expected
    )


def test_ingest_writes_typed_table_and_quarantines_invalid_lines(spark, odd_dir, out):
    result = ingest_lines(
        read_table(spark, odd_dir, "session_lines"), SESSION_LINES, out
    )
    lines = TABLES["session_lines"]
    valid_records = brute_force.parse_records(
        (text for *_, text in lines), SESSION_FIELDS, ["ok"]
    )
    classified_lines = [
        (file, text, brute_force.classify_line(text, SESSION_FIELDS)[0])
        for _, file, text in lines
    ]
    assert_same_rows(result.accepted(), valid_records)
    assert_same_rows(
        spark.read.schema(schemas.SESSIONS).parquet(f"{out}/shelf=accepted"),
        valid_records,
    )
    assert_same_rows(
        result.quarantined(),
        [row for row in classified_lines if row[2] not in ("ok", "blank")],
    )


def test_lines_are_parsed_once_when_filtering_on_status(spark, odd_dir, capsys):
    validated_df = parse_and_validate_lines(
        read_table(spark, odd_dir, "session_lines"), SESSION_LINES
    )
    validated_df.filter("status = 'ok'").explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_export_is_strict_json_and_round_trips(spark, sessions, out):
    write_json_lines(sessions, out)
    lines = [
        line
        for part_file in Path(out).glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert_same_rows(
        [tuple(map(json.loads(line).get, SESSION_FIELDS)) for line in lines], SESSIONS
    )
    assert_same_rows(spark.read.schema(schemas.SESSIONS).json(out), SESSIONS)

from pathlib import Path

import pytest

from anchorline import DailyMeasure, cli, schemas
from anchorline.jobs.feature_job import run_on_files, run_on_tables
from anchorline.sources.tables import as_table, table_path
from tests import brute_force
from tests.brute_force import EVENT_FIELDS, SESSION_FIELDS
from tests.odd_tables import ANCHORS, SESSIONS, TABLES, TEXT_RECORDS
from tests.support import assert_same_rows, get_file_stats

EVENT_TEXTS = [text for *_, text in TABLES["event_lines"]]
SESSION_TEXTS = [text for *_, text in TABLES["session_lines"]]


@pytest.fixture
def inputs(tmp_path):
    paths = [tmp_path / "events.json", tmp_path / "sessions.json"]
    for path, lines in zip(paths, (EVENT_TEXTS, SESSION_TEXTS)):
        path.write_text("\n".join(lines), encoding="utf-8")
    return list(map(str, paths))


def test_file_job_writes_features_and_quarantines_malformed_lines(spark, inputs, out):
    result = run_on_files(spark, *inputs, out)
    events = brute_force.parse_records(EVENT_TEXTS, EVENT_FIELDS)
    expected = brute_force.features(
        events, brute_force.parse_records(SESSION_TEXTS, SESSION_FIELDS)
    )
    assert_same_rows(result, expected)
    assert_same_rows(spark.read.parquet(out), expected)

    sources = [
        ("events", EVENT_TEXTS, EVENT_FIELDS),
        ("sessions", SESSION_TEXTS, SESSION_FIELDS),
    ]
    malformed_rows = [
        (source, f"{source}.json", text)
        for source, lines, fields in sources
        for text in lines
        if brute_force.classify_line(text, fields)[0] == "unreadable"
    ]
    assert_same_rows(
        spark.read.parquet(f"{out}.quarantine").drop("run"), malformed_rows
    )


def parse_known_events_and_sessions() -> tuple[list, list]:
    sessions = brute_force.parse_records(SESSION_TEXTS, SESSION_FIELDS)
    known_cids = {row[0] for row in sessions} - {None}
    return [
        e
        for e in brute_force.parse_records(EVENT_TEXTS, EVENT_FIELDS)
        if e[0] in known_cids
    ], sessions


def test_file_job_accepts_custom_measures(spark, inputs, out):
    measures = {
        "MAX_VIEWS": DailyMeasure("most_views", "max(viewcount)", combine="max")
    }
    templates = ["PRE_%_sessions", "PRE_%_MAX_VIEWS"]
    options = {"measures": measures, "matched_only": True, "sum_type": "bigint"}
    result = run_on_files(spark, *inputs, out, [7], templates, **options)

    events, sessions = parse_known_events_and_sessions()
    expected = []
    for event in events:
        rows = brute_force.matching_sessions(event, sessions, lambda gap: gap <= 7)
        max_views = max({row[4] for row in rows} - {None}, default=0)
        expected.append((*event, brute_force.compute_measures(rows)[0], max_views))
    assert result.dtypes[2:] == [
        ("PRE_7_sessions", "double"),
        ("PRE_7_MAX_VIEWS", "bigint"),
    ]
    assert_same_rows(spark.read.parquet(out), expected)


def test_cli_runs_matched_only_job(spark, inputs, out):
    cli.main(
        ["features", *inputs, "--output", out, "--matched-only", "--sum-type", "bigint"]
    )
    assert dict(spark.read.parquet(out).dtypes)["PRE_7_PAGE_COUNT"] == "bigint"
    assert_same_rows(
        spark.read.parquet(out),
        brute_force.features(*parse_known_events_and_sessions()),
    )


def test_missing_input_fails_before_any_write(spark, inputs, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_on_files(spark, inputs[0], str(tmp_path / "nowhere"), out)
    assert sorted(map(str, tmp_path.iterdir())) == inputs


def test_existing_output_is_not_overwritten(spark, inputs, tmp_path, out):
    run_on_tables(spark, [(1, 5)], [], out)
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(FileExistsError):
        run_on_files(spark, *inputs, out)
    with pytest.raises(FileExistsError):
        run_on_tables(spark, ANCHORS, SESSIONS, out)
    assert get_file_stats(tmp_path) == stats_before


def test_table_job_accepts_mix_of_in_memory_rows_and_paths(spark, odd_dir, out):
    result = run_on_tables(
        spark, ANCHORS, table_path(odd_dir, "customer_sessions"), out, [3, -2]
    )
    assert_same_rows(result, brute_force.features(ANCHORS, SESSIONS, ranges=[3, -2]))


def test_dataframe_is_cast_only_if_schema_differs(spark, sessions, capsys):
    mismatched_df = spark.createDataFrame(
        [(5, "extra", 1)], "eventdate long, note string, cid int"
    )
    assert as_table(spark, mismatched_df, schemas.EVENTS).schema == schemas.EVENTS
    as_table(spark, sessions, schemas.SESSIONS).explain()
    assert "Project" not in capsys.readouterr().out


def test_cli_prints_preview_without_output_path(spark, inputs, tmp_path, capsys):
    cli.main(["features", *inputs, "--ranges", "14", "--features", "BACK_%_ROW_COUNT"])
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout
    assert "BACK_14_ROW_COUNT: double" in stdout and "|BACK_14_ROW_COUNT|" in stdout
    assert sorted(map(str, tmp_path.iterdir())) == inputs


def test_job_runs_on_generated_input(spark, out):
    cli.main(
        ["generate", out, "--events", "10", "--sessions", "80", "--cids", "1", "20"]
    )
    cli.main(
        ["features", f"{out}/events", f"{out}/sessions", "--output", f"{out}/features"]
    )

    def read_records(subdir, fields):
        part_files = Path(out, subdir).glob("*.json")
        return brute_force.parse_records(
            (line for p in part_files for line in p.read_text().splitlines()), fields
        )

    events = read_records("events", EVENT_FIELDS)
    sessions = read_records("sessions", SESSION_FIELDS)
    assert (len(events), len(sessions)) == (10, 80)
    assert_same_rows(
        spark.read.parquet(f"{out}/features"), brute_force.features(events, sessions)
    )


def test_cli_plan_compact_and_inspect_commands(spark, odd_dir, out, capsys):
    cli.main(
        [
            "plan",
            "formats.records_with_binary_ids",
            odd_dir,
            "--output",
            f"{out}/binary",
        ]
    )
    cli.main(["compact", f"{out}/binary", f"{out}/text", f"{out}/quarantine"])
    cli.main(["inspect", f"{out}/text"])
    assert capsys.readouterr().out.endswith(
        f"\t{len(TEXT_RECORDS)}\tid:string,data:string\n"
    )

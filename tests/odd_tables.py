"""Small synthetic test tables that cover edge cases.

The data is skewed: customer 1 has a third of the sessions and anchors, and customer 2 has one
heavily duplicated session. Dates cluster around the boundaries of the standard ranges.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from anchorline.sources.tables import TABLE_SCHEMAS, table_path

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

_random = random.Random(7)
_BOUNDARY_OFFSETS = [
    sign * (days + delta)
    for days in (0, 5, 7, 15, 28, 365)
    for delta in (0, 1)
    for sign in (1, -1)
]


def _maybe_edge_case(value, edge_cases: list, probability: float = 0.12):
    return _random.choice(edge_cases) if _random.random() < probability else value


def _random_cid(cid_range: range) -> int | None:
    cid = 1 if _random.random() < 0.38 else _random.choice(cid_range)
    return _maybe_edge_case(cid, [None, None, 0, -3, LONG_MIN, LONG_MAX])


def _random_day(offsets: list[int]) -> int | None:
    day = 19_700 + _random.choice([_random.choice(offsets), _random.randint(-500, 300)])
    return _maybe_edge_case(day, [None, None, -1, 0, INT_MIN, INT_MAX, INT_MAX - 3])


def _random_counter() -> int | None:
    return _maybe_edge_case(
        _random.randint(1, 3), [None, None, 0, -40, 1000, 1001, INT_MAX], 0.2
    )


def _random_session() -> tuple:
    cid = _random_cid(range(10, 36))
    base_id = (cid or 0) % 1000 * 100
    session_ids = [
        _maybe_edge_case(
            base_id + _random.randint(1, 14), [None, 0, 0, base_id + 101], 0.08
        )
        for _ in range(_random.randint(1, 6))
    ]
    edge_case_lists = [
        None,
        [],
        [None],
        [None, None],
        [LONG_MIN, LONG_MAX],
        [base_id + 1] * 201,
    ]
    return (
        cid,
        _random_day(_BOUNDARY_OFFSETS),
        _maybe_edge_case(session_ids, edge_case_lists),
        _random_counter(),
        _random_counter(),
    )


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    rows = rows + _random.choices(rows, k=len(rows) // 8)
    return _random.sample(rows, len(rows))


def _to_raw_lines(table: str, rows: list[tuple], extra_lines: list[str]) -> list[tuple]:
    lines = [json.dumps(dict(zip(TABLE_SCHEMAS[table].names, row))) for row in rows]
    lines = [
        _maybe_edge_case(line.replace('"', "'"), [line], 0.3) for line in lines
    ] + extra_lines
    return [
        (line_id, f"part-{line_id // 50}.json", line)
        for line_id, line in enumerate(lines)
    ]


SESSIONS = _with_duplicates(
    [_random_session() for _ in range(280)]
    + [(2, 19_700, [5, 5, None], 2, None)] * 40
    + [(50, None, [1], 1, 1), (51, 25_000, None, None, None), (None,) * 5]
)
ANCHORS = _with_duplicates(
    [(_random_cid(range(14, 42)), _random_day([0])) for _ in range(70)]
    + [(2, 19_693), (2, 19_707), (50, 19_700), (51, 19_700), (10, None), (None, None)]
)
DELIVERIES = _with_duplicates(
    [
        (row_id, _random_day(_BOUNDARY_OFFSETS) or 0, *_random_session())
        for row_id in range(150)
    ]
)
LABELS = [
    (row_id, *anchor, _random.choice([0, 0, 1, 1, None, 2]))
    for row_id, anchor in enumerate(ANCHORS)
]

# Deliberately malformed or unusual JSON lines.
EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    "  {'cid': 1, 'eventdate': 19700, 'sessiondate': 19700} \t",
    "{'CID': 1, 'eventdate': 19700, 'sessiondate': 19700}",
    "{'sessiondate': 5, 'eventdate': 5, 'cid': 1, 'note': 'it\\'s \"größ\" }', 'x': {'cid': 'a'}}",
    '{"cid": 1, "eventdate": 5, "sessiondate": 5, "note": "it\'s", "fault": "x", "items": [1]}',
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5} and more",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5}{'cid': 2}",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5}, {'cid': 2}",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5}]}",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5},",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5,}",
    "{'kind': 'tablet'}, 'cid': 1}",
    "[{'cid': 1, 'eventdate': 5, 'sessiondate': 5}]",
    "{'cid': 1, 'eventdate': 5, 'sessiondate': 5, 'note': 'cut",
    "{'cid': 1, 'sessionids': [1, 2",
    "'sessiondate': 5}",
    "{cid: 1}",
    "null",
    "[]",
    "17",
    "retrying after timeout",
    "{'cid': None}",
    "{'cid': 1, 'other': None}",
    "{'cid': 1, 'other': NaN}",
    "{'cid': '1'}",
    "{'cid': ''}",
    "{'cid': true}",
    "{'cid': 1.0}",
    "{'cid': 1e3}",
    "{'cid': 01}",
    "{'cid': [1]}",
    "{'cid': 9223372036854775808}",
    "{'cid': 1, 'eventdate': 2147483648, 'sessiondate': 2147483648}",
    "{'cid': 1, 'sessiondate': 5, 'sessionids': [1, 'n/a']}",
    "{'cid': 1, 'sessiondate': 5, 'sessionids': [[1]]}",
    "{'cid': 1, 'sessiondate': 5, 'sessionids': 1}",
    "{'cid': 1, 'sessiondate': 5, 'pagecount': 2.5}",
    f"{{'huge': {10**60}, 'tiny': 1e-400, 'flag': false, 'unset': null, '': [], 'a.b': '[1]'}}",
    f"{{'cid': 1, 'eventdate': 2, 'sessiondate': 2, 'x1': -{'7' * 1200}, 'x2': 0.{'7' * 1200}}}",
    f"{{'cid': {'7' * 1200}, 'listed': [{'7' * 1200}]}}",
    "{'twice': 1, 'twice': null, 'vast': 1e400, 'text': 'true'}",
]

TEXT_RECORDS = [
    ("10", "a"),
    ("10", "a"),
    ("010", ""),
    (" 10", None),
    ("", "b"),
    (None, "c\n\t'"),
]
TEXT_RECORDS += [("é", "composed"), ("é", "decomposed")]
BINARY_RECORDS = [
    (b"10", "a"),
    (b"10\x00", ""),
    (b"", None),
    (None, "b"),
    ("�".encode(), "c"),
]
UNDECODABLE_RECORDS = [
    (b"\xff1", "d"),
    (b"\xc0\x80", "overlong"),
    (b"\xed\xa0\x80", "surrogate"),
]

SPECS = [
    (1, "ids_%", "sessions", 7),
    (2, "ids_%", "sessions", 7),
    (3, "%_pages_%", "pages", -6),
    (4, "it's `views`", "views", 0),
    (5, None, "rows", INT_MAX),
    (6, "rows_%", "rows", INT_MIN),
    (7, "rows_%", "rows", None),
    (-8, "upper_%", "PAGES", 7),
    (LONG_MAX, "unset_%", None, 7),
]

TABLES = {
    "anchor_events": ANCHORS,
    "anchor_labels": LABELS,
    "customer_sessions": SESSIONS,
    "event_lines": _to_raw_lines("anchor_events", ANCHORS, EDGE_CASE_LINES),
    "feature_specs": SPECS,
    "kv_binary": BINARY_RECORDS + UNDECODABLE_RECORDS,
    "kv_text": TEXT_RECORDS,
    "late_sessions": DELIVERIES,
    "session_lines": _to_raw_lines("customer_sessions", SESSIONS, EDGE_CASE_LINES),
}


def write_parquet_table(table: str, rows: list[tuple], path: str | Path) -> None:
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    for name, rows in tables.items():
        write_parquet_table(name, rows, table_path(str(output_dir), name))
    return str(output_dir)

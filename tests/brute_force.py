"""Plain Python reference implementations, written for clarity rather than speed."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np

RANGES = (7, 28, 61, 92, 182, 365)
EVENT_FIELDS = ("cid", "eventdate")
SESSION_FIELDS = ("cid", "sessiondate", "sessionids", "pagecount", "viewcount")


def matching_sessions(
    anchor: tuple, sessions: Iterable[tuple], predicate: Callable[[int], bool]
) -> list:
    """Return the customer's sessions whose day offset from the anchor satisfies `predicate`."""
    cid, day = anchor
    if cid is None or day is None:
        return []
    return [
        s
        for s in sessions
        if s[0] == cid and s[1] is not None and predicate(s[1] - day)
    ]


def compute_measures(rows: list[tuple]) -> list[int]:
    ids = {session_id for row in rows for session_id in row[2] or []}
    return [
        len(ids),
        sum(row[3] or 0 for row in rows),
        sum(row[4] or 0 for row in rows),
        len(rows),
    ]


def features(
    anchors, sessions, in_window=lambda gap, r: gap <= r, ranges=RANGES
) -> list[tuple]:
    def aggregate_window(anchor: tuple, r: int) -> list[int]:
        return compute_measures(
            matching_sessions(anchor, sessions, lambda gap: in_window(gap, r))
        )

    return [
        (*anchor, *[v for r in ranges for v in aggregate_window(anchor, r)])
        for anchor in anchors
    ]


def distinct(anchors: Iterable[tuple]) -> list[tuple]:
    return sorted({anchor for anchor in anchors if None not in anchor})


def log_scale_features(feature_rows: list[tuple]) -> np.ndarray:
    return np.log1p(
        np.array([row[2:] for row in feature_rows], dtype=float).clip(min=0)
    )


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(differences).mean() + 1) / 2


def parse_json_object(line: str) -> dict | None:
    """Parse a line as a JSON object, allowing single quotes. Return None if it is not one."""

    def to_double_quoted(literal: re.Match) -> str:
        parts = re.findall(r"\\.|.", literal[0][1:-1])
        return (
            '"'
            + "".join({'"': '\\"', "\\'": "'"}.get(part, part) for part in parts)
            + '"'
        )

    def reject_constant(constant: str):
        raise ValueError(constant)

    normalized = re.sub(
        r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'""", to_double_quoted, line
    )
    try:
        value = json.loads(normalized, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def classify_line(line: str, fields: tuple[str, ...]) -> tuple:
    """Return the line's parse status, followed by its field values."""

    def is_nullable_int(value, limit: int) -> bool:
        return value is None or (type(value) is int and -limit <= value < limit)

    def matches_schema(name: str, value) -> bool:
        if name == "sessionids" and value is not None:
            return isinstance(value, list) and all(
                is_nullable_int(element, 2**63) for element in value
            )
        return is_nullable_int(value, 2**63 if name == "cid" else 2**31)

    record = parse_json_object(line)
    if record is None or not all(
        matches_schema(name, record.get(name)) for name in fields
    ):
        return ("unreadable" if line.strip(" \t") else "blank", *[None] * len(fields))
    values = [record.get(name) for name in fields]
    return ("incomplete" if None in values[:2] else "ok", *values)


def parse_records(
    lines: Iterable[str], fields: tuple[str, ...], statuses=("ok", "incomplete")
) -> list:
    classified_rows = (classify_line(line, fields) for line in lines)
    return [row[1:] for row in classified_rows if row[0] in statuses]


def field_report(lines: Iterable[str]) -> list[tuple]:
    type_names = {
        int: "integer",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    types_by_field = defaultdict(list)
    for line in lines:
        for name, value in (parse_json_object(line) or {}).items():
            types_by_field[name] += [] if value is None else [type(value)]

    def infer_type(types: set) -> str:
        if types == {int, float}:
            return "number"
        return type_names.get(types.pop(), "string") if len(types) == 1 else "string"

    return [
        (name, infer_type(set(types)), len(types))
        for name, types in types_by_field.items()
    ]

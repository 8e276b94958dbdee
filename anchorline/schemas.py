"""Explicit input schemas.

Inputs are read with these schemas because inference requires an extra pass over the data and lets
one malformed record change a column's type. All columns are nullable. Days are integer day numbers.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EVENTS = _schema(cid=LongType(), eventdate=IntegerType())

SESSIONS = _schema(
    cid=LongType(),
    sessiondate=IntegerType(),
    sessionids=ArrayType(LongType()),
    pagecount=IntegerType(),
    viewcount=IntegerType(),
)

DELIVERIES = StructType(
    _schema(delivery_id=LongType(), arrivalday=IntegerType()).fields + SESSIONS.fields
)

LABELS = _schema(
    label_id=LongType(),
    cid=LongType(),
    eventdate=IntegerType(),
    converted=IntegerType(),
)

RAW_LINES = _schema(line_id=LongType(), file_name=StringType(), raw_line=StringType())

FEATURE_SPECS = _schema(
    spec_id=LongType(),
    name_template=StringType(),
    measure_kind=StringType(),
    day_range=IntegerType(),
)

TEXT_RECORDS = _schema(id=StringType(), data=StringType())

BINARY_RECORDS = _schema(id=BinaryType(), data=StringType())

ANCHOR_KEY = EVENTS.names

Bounds = tuple[int, int]


@dataclass(frozen=True)
class ValueRanges:
    """Inclusive bounds for valid input, used for load test data and data quality checks."""

    cids: Bounds = (1, 5_000_000)
    days: Bounds = (1, 20_000)
    session_ids: Bounds = (1, 10_000)
    ids_per_session: Bounds = (1, 200)
    counters: Bounds = (1, 1_000)

"""JSON Lines utilities: schema validation, field inference and writing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode_outer,
    expr,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from anchorline import schemas
from anchorline.functions.json_text import is_blank, parse_fields, parse_record


@dataclass(frozen=True)
class LineFormat:
    """The schema and required fields of a JSON Lines record type."""

    schema: StructType
    required: tuple[str, ...]


EVENT_LINES = LineFormat(schemas.EVENTS, ("cid", "eventdate"))
SESSION_LINES = LineFormat(schemas.SESSIONS, ("cid", "sessiondate"))


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read text files as `file_name` and `raw_line` columns, in batch or streaming mode."""
    return reader.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS raw_line"
    )


def parse_and_validate_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse each `raw_line`, adding a validation `status` and the typed fields.

    The status is the first match among `blank`, `unreadable` (not a single JSON object matching the
    schema types), `incomplete` (a required field is null or missing) and `ok`. The fields are null
    for blank and unreadable lines.
    """
    line = col("raw_line")
    missing_required = " OR ".join(
        f"record.`{name}` IS NULL" for name in line_format.required
    )
    status = (
        when(is_blank(line), "blank")
        .when(col("record").isNull(), "unreadable")
        .when(expr(missing_required or "false"), "incomplete")
        .otherwise("ok")
    )
    # The generator blocks predicate pushdown, so filtering on status does not parse lines twice.
    record = explode_outer(array(parse_record(line, line_format.schema)))
    fields = [col("record")[name].alias(name) for name in line_format.schema.names]
    parsed_df = lines.withColumn("record", record)
    return parsed_df.select(*lines.columns, status.alias("status"), *fields)


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer the top-level fields from parseable `raw_line` values, without assuming a schema.

    `field_kind` is the type shared by all non-null values. Mixed integer and fractional values
    widen to `number`; other mixed types and all-null fields fall back to `string`. `filled_lines`
    counts the lines where the field is non-null. Duplicate keys within a line use the last value.
    """
    fields = (
        lines.select(
            explode_outer(array(parse_fields(col("raw_line")))).alias("fields")
        )
        .selectExpr("fields.name AS names", "posexplode(fields) AS (position, field)")
        .filter(
            "NOT array_contains(slice(names, position + 2, size(names)), field.name)"
        )
    )
    counts_by_field = fields.groupBy("field.name", "field.kind").count().groupBy("name")
    return counts_by_field.agg(
        sort_array(collect_list("kind")).alias("kinds"),
        expr("sum(if(kind IS NULL, 0, count))").alias("filled_lines"),
    ).selectExpr(
        "name AS field_name",
        """CASE WHEN size(kinds) = 1 THEN kinds[0]
                WHEN kinds = array('integer', 'number') THEN 'number'
                ELSE 'string' END AS field_kind""",
        "filled_lines",
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write standard JSON Lines to a new folder, omitting null fields."""
    df.write.mode("errorifexists").json(path, ignoreNullFields=True)

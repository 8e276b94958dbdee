"""Strict parsing of lines that must contain exactly one JSON object. Single quotes are allowed.

`from_json` stops after the first value, so it accepts trailing content like `{"cid": 1} and more`,
as in the remainder of a line that was split inside a nested object. To detect this, each line is
parsed as the first element of an array whose second element is a sentinel derived from the line's
hash. The sentinel is parsed intact as the second element only if the line was one complete value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from anchorline.functions.binding import let

_SENTINEL = "__seal"
_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    # The default parser limits reject valid lines with long numbers, long strings or deep nesting.
    **dict.fromkeys(["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)),
}

# Matches a single- or double-quoted string. Group 1 is the opening quote; group 2 is the rest.
_STRING_LITERAL = r"""(?s)(["'])((?:\\.|(?!\1).)*+\1?)"""
_STRING_MARKER = "s"


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def parse_record(line: Column, schema: StructType) -> Column:
    """Parse the line into a struct, or return null if it is not a single object matching `schema`.

    Missing fields are null and extra fields are ignored. Field names are case-sensitive.
    """
    return _parse_with_sentinel(
        line, StructType([*schema.fields, StructField(_SENTINEL, StringType())])
    )


def parse_fields(line: Column) -> Column:
    """Return the top-level fields as an array of (`name`, `kind`), or null for a non-object.

    `kind` is integer, number, boolean, array, object or string, and null for a null value.
    """
    # Prefix string literals with a marker, since 5 and "5" are identical once parsed as strings.
    marked_line = regexp_replace(line, _STRING_LITERAL, f"$1{_STRING_MARKER}$2")
    field_map = let(
        marked_line,
        lambda text: _parse_with_sentinel(text, MapType(StringType(), StringType())),
    )
    return transform(
        map_entries(field_map),
        lambda entry: struct(
            substr(entry["key"], lit(2)).alias("name"),
            _infer_json_type(entry["value"]).alias("kind"),
        ),
    )


def _infer_json_type(value: Column) -> Column:
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"^-?[0-9]+$"), "integer")
        .when(value.isNotNull(), "number")
    )


def _parse_with_sentinel(line: Column, item_type: DataType) -> Column:
    sentinel = xxhash64(line).cast("string")
    wrapped_json = concat(
        lit('{"items":['), line, lit(f',{{"{_SENTINEL}":"'), sentinel, lit('"}]}')
    )
    schema = StructType().add("items", ArrayType(item_type)).add("fault", StringType())

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        return when(
            parsed["fault"].isNull() & (get(items, 1)[_SENTINEL] == sentinel),
            get(items, 0),
        )

    return let(from_json(wrapped_json, schema, _OPTIONS), extract_if_valid)

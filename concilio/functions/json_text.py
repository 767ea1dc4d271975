"""Extract typed values from JSON text that may be truncated, embedded in prose or loosely typed.

``with_json_columns`` adds parsed VARIANT columns. The getters take the name of such a column and a JSON path. They
return null for missing values and type mismatches, so one malformed field does not affect the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    flatten,
    get,
    lit,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    try_parse_json,
)

from concilio.functions.text import ColumnLike

_DIGITS_PATTERN = r"^[0-9]+\z"
_NUMERIC_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def with_json_columns(rows: DataFrame, **json_columns: Column) -> DataFrame:
    """Add columns built on ``parse_json``, keeping the last value of any duplicate object key.

    By default Spark rejects documents with duplicate keys. This is only configurable per session, so the session
    config is set as a side effect.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows.withColumns(json_columns)


def parse_json(text: ColumnLike) -> Column:
    """Parse the entire text as strict JSON. Return null if it is invalid.

    Spark stops reading after the first value and would accept '[1] and more'. To reject trailing content, the text
    is wrapped in an array whose second and last element must be the text's own checksum. Input that closes the array
    early cannot supply that checksum.
    """
    checksum = md5(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(',"'), checksum, lit('"]'))
    ).try_cast("array<variant>")

    def has_valid_checksum(values: Column) -> Column:
        return (size(values) == 2) & (get(values, 1).try_cast("string") == checksum)

    return get(flatten(F.filter(array(wrapped), has_valid_checksum)), 0)


def parse_embedded_json(text: ColumnLike) -> Column:
    """Parse the entire text, falling back to its outermost [...] span or, only if there is none, its {...} span."""
    span = coalesce(
        nullif(regexp_extract(text, r"(?s)^[^\[]*+(\[.*\])", 1), lit("")),
        regexp_extract(text, r"(?s)^[^{]*+(\{.*\})", 1),
    )
    return coalesce(parse_json(text), parse_json(span))


def is_json_list(document: str) -> Column:
    return expr(f"try_variant_get({document}, '$', 'array<variant>') IS NOT NULL")


def is_json_object(document: str) -> Column:
    return expr(f"try_variant_get({document}, '$', 'map<string, variant>') IS NOT NULL")


def json_is_true(document: str, path: str = "$") -> Column:
    """Return whether the value is the JSON literal ``true``. The result is never null."""
    return expr(f"to_json({_variant_get_sql(document, path, 'variant')}) <=> 'true'")


def json_text(document: str, path: str = "$") -> Column:
    """Extract a value of any type as a string. JSON strings are returned unquoted."""
    return expr(_variant_get_sql(document, path, "string"))


def json_string(document: str, path: str = "$") -> Column:
    return expr(
        f"IF({_variant_type_sql(document, path)} = 'STRING', {_variant_get_sql(document, path, 'string')}, NULL)"
    )


def json_integer(
    document: str, path: str = "$", as_type: str = "bigint", or_text: bool = False
) -> Column:
    """Extract an integer. If ``or_text`` is set, also accept a string of digits."""
    condition = f"{_variant_type_sql(document, path)} = 'BIGINT'"
    if or_text:
        condition += f" OR {_string_matches_sql(document, path, _DIGITS_PATTERN)}"
    return expr(f"IF({condition}, {_variant_get_sql(document, path, as_type)}, NULL)")


def json_number(document: str, path: str = "$", or_text: bool = False) -> Column:
    """Extract a number as a double. If ``or_text`` is set, also accept a numeric string."""
    condition = f"{_variant_type_sql(document, path)} RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    if or_text:
        condition += f" OR {_string_matches_sql(document, path, _NUMERIC_PATTERN)}"
    return expr(f"IF({condition}, {_variant_get_sql(document, path, 'double')}, NULL)")


def flatten_json_list(text: ColumnLike) -> Column:
    """Convert a JSON string array to comma-separated text by removing brackets and quotes. Tolerates malformed JSON."""
    return regexp_replace(text, r'[\[\]"]', "")


def _variant_get_sql(document: str, path: str, as_type: str) -> str:
    return f"try_variant_get({document}, '{path}', '{as_type}')"


def _variant_type_sql(document: str, path: str) -> str:
    return f"schema_of_variant({_variant_get_sql(document, path, 'variant')})"


def _string_matches_sql(document: str, path: str, pattern: str) -> str:
    return f"({_variant_type_sql(document, path)} = 'STRING' AND {_variant_get_sql(document, path, 'string')} RLIKE r'{pattern}')"

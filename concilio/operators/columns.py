"""Helpers for resolving, adding and checking columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from concilio.functions.text import is_blank, quoted
from concilio.sources.delimited import Field


def resolve_columns(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast each field by name, header alias or substring, ignoring case and surrounding whitespace.

    Raises a ``ValueError`` that lists the available columns if a field cannot be found.
    """
    normalized_columns = [(name, name.strip().lower()) for name in df.columns]
    select_exprs = []
    for field in fields:
        exact_matches = [
            name
            for alias in (field.name, *field.headers)
            for name, normalized in normalized_columns
            if normalized == alias.lower()
        ]
        partial_matches = [
            name
            for name, normalized in normalized_columns
            if any(part.lower() in normalized for part in field.fragments)
        ]
        if not exact_matches and not partial_matches:
            raise ValueError(f"No column for {field.name!r} among {df.columns}")
        select_exprs.append(
            f"CAST({quoted((exact_matches + partial_matches)[0])} AS {field.type}) AS {quoted(field.name)}"
        )
    return df.selectExpr(*select_exprs)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values, leaving existing columns unchanged."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, for an expensive expression that is later used in a filter or join.

    Predicate pushdown would duplicate the expression. Wrapping the column in a generator blocks the pushdown.
    """
    return df.withColumn(name, expression).withColumn(
        name, expr(f"explode(array({quoted(name)}))")
    )


def drop_blank_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop the rows in which any of the key columns is null or only whitespace."""
    for key in keys:
        df = df.filter(~is_blank(key))
    return df

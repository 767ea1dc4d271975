"""Sinks for writing DataFrames to output folders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from concilio.functions.dates import MINUTE_TIMESTAMP_FORMAT
from concilio.workspace import checkpoint, run_concurrently

# Spreadsheet-compatible CSV that round-trips: preserves whitespace and line breaks, and distinguishes '' from null.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Destination(Protocol):
    """A write target that supports a full overwrite."""

    def replace(self, rows: DataFrame) -> DataFrame: ...


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so downstream steps start from the written files."""
    options = CSV_OPTIONS if file_format == "csv" else {}
    rows.write.save(
        path, file_format, "overwrite", list(partition_by) or None, **options
    )
    reader = rows.sparkSession.read
    if file_format == "csv":
        # Use a null marker that never occurs in the data, so only unquoted empty fields are read as null.
        reader = reader.option("nullValue", "\0")
    return reader.load(path, file_format, rows.schema, **options)


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the tables concurrently, each to ``<folder>/<name>``, and read them back."""
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}", file_format)
        for name, df in tables.items()
    ]
    return dict(
        zip(
            tables,
            run_concurrently(next(iter(tables.values())).sparkSession, *write_tasks),
        )
    )


def add_timestamp_suffix(name: str, run_time: datetime) -> str:
    """Append the run timestamp, to the minute, to ``name`` so exports do not overwrite each other."""
    return f"{name}_{run_time.strftime(MINUTE_TIMESTAMP_FORMAT)}"


def publish(rows: DataFrame, destinations: Sequence[Destination]) -> DataFrame:
    """Overwrite every destination with the same rows and return the data read back from the first.

    The rows are fully materialized before any write. They can therefore be derived from one of the
    destinations, and a failure while computing them leaves all destinations unchanged.
    """
    materialized_df = checkpoint(rows).frame
    return run_concurrently(
        rows.sparkSession,
        *(partial(target.replace, materialized_df) for target in destinations),
    )[0]

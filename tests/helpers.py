"""Helpers for building small test tables and comparing results."""

import math
import uuid
from datetime import datetime, timedelta, timezone
from itertools import zip_longest

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concilio.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1)
_SEQUENTIAL_ID_COLUMNS = ("row_id", "view_id", "call_id", "file_id")
_TIMESTAMP_COLUMNS = ("loaded_at", "added_at", "received_at", "called_at", "landed_at")


def table(spark, name, rows, **common_values):
    """Build an input DataFrame from dicts. IDs and timestamps auto-increment by default; other omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])

    def fill_defaults(row_number, row):
        assert set(row) | set(common_values) <= set(
            schema.names
        ), f"unknown column in {row}"
        defaults = dict.fromkeys(_SEQUENTIAL_ID_COLUMNS, row_number) | dict.fromkeys(
            _TIMESTAMP_COLUMNS, START_TIME + timedelta(minutes=row_number)
        )
        return defaults | common_values | row

    filled_rows = [
        fill_defaults(row_number, row) for row_number, row in enumerate(rows, 1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(schema)), schema
    )


def write_tables(path, **tables):
    """Write tables as Parquet in the layout the jobs expect, and return the directory path."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet", "overwrite")
    return str(path)


def records(result):
    """Return the rows of a Spark, DuckDB or Arrow result as dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.to_arrow_table()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_row_sort_key
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffled_rows(spark, action):
    """Run ``action`` and return its result and the number of shuffle records its jobs wrote."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return result, sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows in any order, counting duplicates. Floats use a 1e-9 tolerance."""
    actual, expected = records(actual), records(expected)
    columns = list((actual or expected or [{}])[0])
    if expected:
        assert sorted(columns) == sorted(expected[0])
    actual_rows, expected_rows = (
        sorted(
            ([_normalize_value(row[name]) for name in columns] for row in rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip_longest(actual_rows, expected_rows):
        rows_match = (
            actual_row is not None
            and expected_row is not None
            and all(map(_is_close, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"{len(actual_rows)} rows, expected {len(expected_rows)}; first difference in {columns}:\n{actual_row}\n{expected_row}"


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    rounded = [
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    ]
    return [(0, 0) if value is None else (1, value) for value in rounded]


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other

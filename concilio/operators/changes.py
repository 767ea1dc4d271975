"""Change detection: period-over-period changes, snapshot diffs, and new keys relative to a published table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, try_divide

from concilio.operators.lookup import join_lookup
from concilio.workspace import checkpoint_all


def with_period_change(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    relative: str,
    absolute: str,
) -> DataFrame:
    """Add the relative and absolute change in ``value`` from the key's previous row. Expects one row per key and period.

    Missing periods are skipped. Both changes are null on a key's first row, and the relative change is also null
    when the previous value is 0.
    """
    previous = lag(value).over(Window.partitionBy(*keys).orderBy(period))
    return df.withColumns(
        {relative: try_divide(value, previous) - 1, absolute: col(value) - previous}
    )


def diff_snapshots(
    current_df: DataFrame,
    previous_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Classify each key as 'added', 'removed', 'changed' or 'unchanged', with its measures from both snapshots."""
    after_df = current_df.selectExpr(*keys, f"struct({', '.join(measures)}) AS now")
    before_df = previous_df.selectExpr(
        *keys, f"struct({', '.join(measures)}) AS before"
    )
    change_sql = """
        CASE WHEN before IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
             WHEN now <=> before THEN 'unchanged' ELSE 'changed' END"""
    return after_df.join(before_df, list(keys), "full").selectExpr(
        *keys,
        f"{change_sql} AS change",
        "now.*",
        *(f"before.{name} AS prev_{name}" for name in measures),
    )


def find_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the distinct non-null values of ``key`` that occur in ``incoming_df`` but not in ``existing_df``."""
    all_keys_df = incoming_df.selectExpr(key, "false AS known").union(
        existing_df.selectExpr(key, "true")
    )
    return (
        all_keys_df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(expr("max(known) AS known"))
        .filter("NOT known")
        .select(key)
    )


def find_rows_with_new_keys(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the incoming rows with a new value in any of ``keys``, once each, and the count of new values per key."""
    new_keys = checkpoint_all(
        *(
            find_new_keys(incoming_df, existing_df, key).selectExpr(
                key, f"true AS _new_{key}"
            )
            for key in keys
        )
    )
    flagged_df = incoming_df
    for key, values in zip(keys, new_keys):
        flagged_df = join_lookup(flagged_df, values, [key])
    new_rows_df = flagged_df.filter(" OR ".join(f"_new_{key}" for key in keys)).select(
        *incoming_df.columns
    )
    return new_rows_df, {key: values.rows for key, values in zip(keys, new_keys)}

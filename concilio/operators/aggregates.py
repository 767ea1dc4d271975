"""Aggregation helpers. They avoid window functions so that hot keys are partially aggregated before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    expr,
    lit,
    raise_error,
    struct,
    when,
)

from concilio.functions.text import quoted


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL expressions in ``order_by``. Nulls sort first."""
    return _select_one_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by the SQL expressions in ``order_by``."""
    return _select_one_per_key(df, keys, order_by, "max_by")


def nulls_last(*columns: str) -> list[str]:
    """Build ``order_by`` expressions that sort by these columns in ascending order with nulls last."""
    return [term for name in map(quoted, columns) for term in (f"{name} IS NULL", name)]


def value_counts(df: DataFrame, column: str, keep_null: bool = True) -> DataFrame:
    """Return the row count ``n`` for each distinct value of a column."""
    filtered_df = df if keep_null else df.filter(f"{quoted(column)} IS NOT NULL")
    return filtered_df.groupBy(column).agg(expr("count(*) AS n"))


def profile_completeness(df: DataFrame, subsets: Mapping[str, str]) -> DataFrame:
    """Compute each column's non-null rate per subset in one scan. ``subsets`` maps names to SQL conditions."""
    metrics = [
        struct(
            lit(subset).alias("subset"),
            lit(name).alias("column_name"),
            expr(f"count_if({condition}) AS n_rows"),
            expr(f"count_if(({condition}) AND {quoted(name)} IS NOT NULL) AS n_filled"),
        )
        for subset, condition in subsets.items()
        for name in df.columns
    ]
    return (
        df.agg(array(*metrics).alias("cells"))
        .selectExpr("inline(cells)")
        .selectExpr("*", "try_divide(n_filled, n_rows) AS filled_share")
    )


def pivot_wide(
    df: DataFrame, index: str, column: str, value: str, labels: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per entry of ``labels``, which maps values to column names.

    Missing cells are null. Duplicate rows for a cell fail the query instead of being silently dropped.
    """

    def aggregate_cell(label: str):
        matches_label = col(column) == label
        error_message = concat(
            lit(f"More than one {value} for {label} at "), col(index).cast("string")
        )
        cell_value = F.max(when(matches_label, col(value)))
        return when(count_if(matches_label) > 1, raise_error(error_message)).otherwise(
            cell_value
        )

    return df.groupBy(index).agg(
        *(aggregate_cell(label).alias(name) for label, name in labels.items())
    )


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    selected_row = expr(
        f"{agg_func}(struct({value_columns}), struct({', '.join(order_by)})) AS _chosen"
    )
    return (
        df.groupBy(*map(quoted, keys))
        .agg(selected_row)
        .selectExpr(
            *(
                quoted(name) if name in keys else f"_chosen.{quoted(name)}"
                for name in df.columns
            )
        )
    )

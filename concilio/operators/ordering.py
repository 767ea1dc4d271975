"""Global row numbering, top-N and pagination without moving the whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from concilio.functions.text import ColumnLike
from concilio.workspace import checkpoint


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, ordered by ``order_by`` and beginning at ``start``.

    Rows are range-partitioned, sorted and numbered within each partition. Only one summary row per
    partition is collected to the driver, to compute the partition offsets.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _place",
        )
    ).frame
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = start - min_row_id
        start += row_count
    row_number = expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_part", "_place")


def take_top_n(
    df: DataFrame, order_by: Sequence[ColumnLike], limit: int, output_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``output_col``. Each task keeps at most ``limit`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def page(
    df: DataFrame, order_by: Sequence[ColumnLike], page_no: int, page_size: int
) -> DataFrame:
    """Return one page of the sorted rows. ``page_no`` is 1-based."""
    return df.orderBy(*order_by).offset((page_no - 1) * page_size).limit(page_size)

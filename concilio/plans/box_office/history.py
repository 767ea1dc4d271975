"""SCD Type 2 history of each title's listing metrics, built by daily runs that see only that day's pages."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from concilio.functions.dates import format_date_key
from concilio.plans.box_office.listings import (
    METRIC_AGGREGATIONS,
    aggregate_title_metrics,
)
from concilio.sources.paths import find_files, is_write_complete
from concilio.sources.sinks import write_table
from concilio.sources.warehouse import empty_table
from concilio.workspace import checkpoint

_STRETCH = ("title", "valid_from", "change", *METRIC_AGGREGATIONS)
_SCHEMA = "title string, valid_from date, change string, admissions bigint, weeks int, gross decimal(28,2), day date"


@dataclass(frozen=True)
class ListingHistory:
    """Daily snapshots, one directory per day, of each title's metrics and their ``valid_from`` date.

    A run reads the previous day's snapshot and overwrites its own, so its cost does not grow with the history and
    it is safe to rerun after a failure at any point.
    """

    spark: SparkSession
    out_dir: str

    def record(self, day: date, records_df: DataFrame) -> None:
        """Write the day's snapshot and its added and changed titles. A day without records is skipped."""
        records = checkpoint(records_df)
        if not records.rows:
            return
        previous_path = self._folder(day - timedelta(days=1))
        metrics_struct = f"struct({', '.join(METRIC_AGGREGATIONS)})"
        previous_df = self._read(
            [previous_path] if is_write_complete(self.spark, previous_path) else []
        ).selectExpr("title", "valid_from", "change", f"{metrics_struct} AS before")
        is_unchanged = expr(f"{metrics_struct} <=> before")
        snapshot_date = lit(day)
        version_cols = {
            "valid_from": when(is_unchanged, col("valid_from")).otherwise(
                snapshot_date
            ),
            "change": when(is_unchanged, col("change")).otherwise(
                expr("IF(before IS NULL, 'added', 'changed')")
            ),
            "day": snapshot_date,
        }
        versions_df = (
            aggregate_title_metrics(records.frame)
            .join(previous_df, "title", "left")
            .withColumns(version_cols)
        )
        snapshot_df = write_table(
            versions_df.select(*_STRETCH, "day"), self._folder(day)
        )
        changes_df = snapshot_df.filter("valid_from = day").select(
            "title", "change", *METRIC_AGGREGATIONS
        )
        write_table(
            changes_df, f"{self.out_dir}/titles_to_process_{format_date_key(day)}"
        )

    def read(self) -> DataFrame:
        """Return one row per title and validity interval (consecutive days with unchanged metrics)."""
        success_markers = find_files(
            self.spark, self.out_dir, "listing_history/*/_SUCCESS"
        )
        snapshot_paths = sorted(
            marker.removesuffix("/_SUCCESS") for marker in success_markers
        )
        latest_date = (
            date.fromisoformat(snapshot_paths[-1].rpartition("/")[2])
            if snapshot_paths
            else None
        )
        return (
            self._read(snapshot_paths)
            .groupBy(*_STRETCH)
            .agg(expr("max(day) AS valid_to"))
            .withColumn("is_current", col("valid_to") == lit(latest_date))
            .select(
                "title",
                "valid_from",
                "valid_to",
                "change",
                "is_current",
                *METRIC_AGGREGATIONS,
            )
        )

    def _folder(self, day: date) -> str:
        return f"{self.out_dir}/listing_history/{format_date_key(day)}"

    def _read(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA).parquet(*paths)
            if paths
            else empty_table(self.spark, _SCHEMA)
        )

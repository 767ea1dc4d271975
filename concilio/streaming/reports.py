"""Streaming ingestion of weekly box-office reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from concilio.plans.box_office.reports import REPORT_LAYOUT, REPORT_COLUMNS
from concilio.sources.landing import get_latest_files, latest_deliveries
from concilio.sources.sinks import write_tables
from concilio.sources.versioned import UpsertTable
from concilio.streaming.runner import StreamJob


def build_report_ingestion_job(deliveries_df: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that writes parsed report records and tracks the latest delivery for each file name.

    The tracking table is updated last, so all of a file's rows are replaced atomically. An unreadable
    delivery still supersedes the previous one, leaving that file with no rows.
    """
    table = UpsertTable(
        deliveries_df.sparkSession, f"{out_dir}/current_reports", ["file_name"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = get_latest_files(batch_df)
        outputs = {
            "report_records": REPORT_LAYOUT.records(files_df),
            "unreadable_reports": REPORT_LAYOUT.unreadable(files_df),
        }
        write_tables(
            {f"{name}/batch_id={batch_id}": df for name, df in outputs.items()}, out_dir
        )
        table.merge(batch_df, batch_id, latest_deliveries)

    return StreamJob(
        deliveries_df,
        process_batch,
        table,
        "file_name string, landed_at timestamp_ntz, file_id bigint",
    )


def read_current_records(current_reports_df: DataFrame, out_dir: str) -> DataFrame:
    """Read the stored records for the deliveries listed in ``current_reports_df``."""
    if current_reports_df.isEmpty():
        records_df = REPORT_LAYOUT.records(
            current_reports_df.selectExpr("*", "'' AS file_text")
        )
    else:
        records_df = current_reports_df.sparkSession.read.parquet(
            f"{out_dir}/report_records"
        )
    return records_df.join(
        current_reports_df.select("file_id"), "file_id", "left_semi"
    ).select("file_name", "line_no", "file_id", *REPORT_COLUMNS)

"""Fetch pending reports from the box-office portal."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit, when

from concilio.functions.text import first_line
from concilio.operators.aggregates import last_per_key
from concilio.operators.lookup import join_lookup
from concilio.plans.box_office import reports
from concilio.plans.box_office.listings import Listings
from concilio.services.calls import CALL_ORDER, Service
from concilio.sources.paths import is_write_complete
from concilio.sources.sinks import write_table
from concilio.sources.warehouse import empty_table
from concilio.workspace import checkpoint

RUN_DATE = date(2025, 12, 30)
# Fetch log status values, spelled as in the team's spreadsheets.
SAVED = "Archivo guardado"
ERROR = "Error: "
NO_REPLY = "no reply"

_FETCHED_REPORTS_DIR = "fetched_reports"
_FILE_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp_ntz, file_text string"
)


def run_daily_pipeline(
    listings: Listings,
    delivered_df: DataFrame,
    portal: Service,
    out_dir: str,
    year: int,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Fetch pending reports, then union delivered and fetched reports into the yearly table.

    Returns that table with each row's ``origin``. A listed title without report data gets one row with null metrics.
    """
    status_df = reports.get_file_status(listings, delivered_df, year)
    fetch_reports(
        reports.filter_titles_by_status(status_df, reports.PENDING),
        portal,
        out_dir,
        run_date,
    )
    files_df = union_fetched_reports(delivered_df, out_dir)
    reports_df = reports.ingest(listings, files_df, out_dir, year)
    titles_df = status_df.select("title", "file_name").distinct()
    origins_df = join_lookup(
        titles_df, files_df.select("file_name", "origin").distinct(), ["file_name"]
    )
    combined_df = (
        origins_df.fillna({"origin": "pending"})
        .join(reports_df.drop("file_name"), "title", "left")
        .select("title", "line_no", "file_name", "origin", *reports.REPORT_COLUMNS)
    )
    return write_table(combined_df, f"{out_dir}/box_office_by_origin_{year}")


def union_fetched_reports(delivered_df: DataFrame, out_dir: str) -> DataFrame:
    """Union delivered reports with those fetched into ``out_dir``, adding an ``origin`` column.

    A delivered report takes precedence over a fetched one with the same file name.
    """
    fetched_df = _read_fetched_reports(delivered_df.sparkSession, out_dir)
    fetched_only_df = fetched_df.join(
        delivered_df.select("file_name").distinct(), "file_name", "left_anti"
    )
    return delivered_df.selectExpr(*fetched_df.columns, "'delivered' AS origin").union(
        fetched_only_df.selectExpr(*fetched_df.columns, "'fetched'")
    )


def fetch_reports(
    pending_df: DataFrame, portal: Service, out_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Request the report for each pending ``title``, store it under its ``file_name``, and log one status per title.

    Failed requests are logged rather than raised. Reports stored by an earlier run are not requested again.
    """
    stored_df = (
        _read_fetched_reports(pending_df.sparkSession, out_dir)
        .selectExpr("file_name", "true AS stored")
        .distinct()
    )
    titles_df = pending_df.join(stored_df, "file_name", "left")
    portal.ask(titles_df.filter("stored IS NULL").selectExpr("title AS request"))
    latest_calls_df = last_per_key(portal.calls(), ["request"], CALL_ORDER)
    results_df = checkpoint(
        titles_df.join(latest_calls_df, expr("title = request"), "left")
    ).frame

    fetched_df = results_df.filter("stored IS NULL AND http_status = 200").selectExpr(
        "call_id AS file_id",
        "file_name",
        "called_at AS landed_at",
        "reply AS file_text",
        "title",
    )
    fetched_df.write.mode("append").parquet(f"{out_dir}/{_FETCHED_REPORTS_DIR}")
    error_message = concat(
        lit(ERROR), when(expr("reply != ''"), first_line("reply")).otherwise(NO_REPLY)
    )
    status = when(expr("stored OR http_status = 200"), SAVED).otherwise(error_message)
    log_df = results_df.select(
        "title", status.alias("status"), lit(run_date).alias("batch_date")
    )
    return write_table(log_df, f"{out_dir}/fetch_log_{run_date.isoformat()}")


def _read_fetched_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/{_FETCHED_REPORTS_DIR}"
    if not is_write_complete(spark, path):
        return empty_table(spark, _FILE_SCHEMA)
    return spark.read.schema(_FILE_SCHEMA).parquet(path)

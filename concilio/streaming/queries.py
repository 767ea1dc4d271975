"""Streaming entry points. Each processes all available files in the data folder and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concilio.services.calls import RecordedService
from concilio.sources.landing import deliveries
from concilio.sources.tables import Tables
from concilio.streaming import brands, rates, reports, viewing
from concilio.workspace import output_folder


def stream_brand_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the brand match table as feed lines arrive."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    job = brands.build_brand_matching_job(
        tables.stream("ad_brands"), tables["brand_master"], out_dir
    )
    return job.catch_up().drop(*brands.FIRST_LINE_COLUMNS)


def stream_missing_id_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a deduplicated queue of titles with missing ids as views arrive."""
    views_df = Tables(spark, data_dir).stream("viewing")
    return viewing.missing_id_queue(views_df, output_folder(spark, out_dir)).catch_up()


def stream_viewing_id_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track how many incoming views have an id in the title registry, per day and platform."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return viewing.id_coverage(
        tables.stream("viewing"), tables["titles"], out_dir
    ).catch_up()


def stream_report_arrivals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest weekly reports as they arrive, keeping the latest delivery of each file."""
    out_dir = output_folder(spark, out_dir)
    deliveries_df = deliveries(
        Tables(spark, data_dir).stream("landing_files"), "weekly"
    )
    return reports.read_current_records(
        reports.build_report_ingestion_job(deliveries_df, out_dir).catch_up(), out_dir
    )


def stream_daily_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest quote per currency pair and day."""
    calls_df = RecordedService(
        Tables(spark, data_dir).stream("service_calls"), "rates_live"
    ).calls()
    return (
        rates.daily_rates(calls_df, output_folder(spark, out_dir))
        .catch_up()
        .drop("call_id")
    )

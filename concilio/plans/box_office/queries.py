"""Box-office queries over a directory of tables.

Files are read from the ``landing_files`` table or, if ``landing_dir`` is given, from its ``listings`` and
``weekly`` subdirectories. Reports fetched into an output directory are treated as delivered by later jobs
that use the same directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.box_office import fetching, linking, listings, reports
from concilio.plans.box_office.fetching import RUN_DATE
from concilio.plans.box_office.history import ListingHistory
from concilio.plans.box_office.linking import SPANISH_REGIONS
from concilio.plans.box_office.listings import Listings
from concilio.plans.box_office.reports import YEAR
from concilio.plans.titles.attribution import get_title_list
from concilio.services.calls import LiveService, Provider, RecordedService, Service
from concilio.sources import landing
from concilio.sources.tables import Tables
from concilio.sources.versioned import VersionedTable
from concilio.workspace import run_concurrently, output_folder


def landing_file_inventory(
    spark: SparkSession, data_dir: str, source_dir: str | None = None
) -> DataFrame:
    """List the delivered files with their sizes, or the files in ``source_dir`` if given."""
    if source_dir:
        return landing.list_folder(spark, source_dir)
    return landing.build_file_inventory(Tables(spark, data_dir)["landing_files"])


def listing_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse the daily listings into typed rows and quarantine malformed lines."""
    files = _files(Tables(spark, data_dir), "listings", landing_dir)
    return listings.load_listings(files, output_folder(spark, out_dir))


def listing_year_titles(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Return the films in the latest listing that were first released in ``year``."""
    return Listings(_files(Tables(spark, data_dir), "listings")).released_in(year)


def listing_snapshot_diff(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff today's listing against yesterday's to find the titles to reprocess."""
    return listings.compare_snapshots(
        _files(Tables(spark, data_dir), "listings"), output_folder(spark, out_dir)
    )


def listing_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Update the title metrics history with ``day``, or with every snapshot in date order if omitted."""
    daily_listings = Listings(_files(Tables(spark, data_dir), "listings"))
    history = ListingHistory(spark, output_folder(spark, out_dir))
    for snapshot_date in [day] if day else daily_listings.days:
        history.record(snapshot_date, daily_listings.records([snapshot_date]))
    return history.read()


def report_file_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, year: int = YEAR
) -> DataFrame:
    """Mark each listed title's report as delivered or pending."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    files = fetching.union_fetched_reports(_files(tables, "weekly"), out_dir)
    return reports.write_status(
        Listings(_files(tables, "listings")), files, out_dir, year
    )


def report_misnamed_files(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Find pending reports that were delivered under a slightly different file name."""
    tables = Tables(spark, data_dir)
    return reports.find_misnamed_reports(
        Listings(_files(tables, "listings")), _files(tables, "weekly"), year
    )


def report_fetch_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = RUN_DATE,
    provider: Provider | None = None,
) -> DataFrame:
    """Fetch pending reports by title, from recorded calls or a live ``provider``, and log each outcome."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    portal = _build_portal_service(tables, provider, out_dir)
    status = reports.get_file_status(
        Listings(_files(tables, "listings")), _files(tables, "weekly"), run_date.year
    )
    return fetching.fetch_reports(
        reports.filter_titles_by_status(status, reports.PENDING),
        portal,
        out_dir,
        run_date,
    )


def box_office_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    year: int = YEAR,
) -> DataFrame:
    """Reconcile the listing with the delivered reports and load them into one weekly table."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    files = fetching.union_fetched_reports(
        _files(tables, "weekly", landing_dir), out_dir
    )
    return reports.ingest(
        Listings(_files(tables, "listings", landing_dir)), files, out_dir, year
    )


def box_office_daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    year: int = YEAR,
    run_date: date = RUN_DATE,
    provider: Provider | None = None,
) -> DataFrame:
    """Reconcile the listing, fetch the pending reports, and combine them with the delivered ones."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    listing_files, report_files = (
        _files(tables, folder, landing_dir) for folder in ("listings", "weekly")
    )
    return fetching.run_daily_pipeline(
        Listings(listing_files),
        report_files,
        _build_portal_service(tables, provider, out_dir),
        out_dir,
        year,
        run_date,
    )


def box_office_title_link(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] = SPANISH_REGIONS,
) -> DataFrame:
    """Link the listed titles to the registry, and list the Spanish titles of those with pending reports."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    files = fetching.union_fetched_reports(_files(tables, "weekly"), out_dir)
    status = reports.get_file_status(Listings(_files(tables, "listings")), files)
    return linking.link_to_registry(status, tables["titles"], out_dir, regions)


def box_office_reprocess(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_no: int = 2,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally update the weekly table, reloading only missing or changed titles.

    If the table does not exist, first backfill the previous run from files that landed before ``run_date``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    table = VersionedTable(spark, f"{out_dir}/box_office")

    def backfill_previous_run() -> None:
        if not table.exists():
            listing_files, report_files = (
                _files(tables, folder, before=run_date)
                for folder in ("listings", "weekly")
            )
            reports.reprocess(
                table, Listings(listing_files), report_files, run_no - 1, run_date.year
            )

    current_listings = Listings(
        _files(tables, "listings"), listings.get_snapshot_path(out_dir)
    )
    run_concurrently(spark, current_listings.save, backfill_previous_run)
    files = fetching.union_fetched_reports(_files(tables, "weekly"), out_dir)
    return reports.reprocess(table, current_listings, files, run_no, run_date.year)


def box_office_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reports by distributor and country, with market shares."""
    tables = Tables(spark, data_dir)
    weekly_rows = reports.parse_weekly_rows(
        Listings(_files(tables, "listings")), _files(tables, "weekly")
    )
    return reports.aggregate_by_distributor(
        weekly_rows, get_title_list(tables["title_lists"], "box_office")
    )


def _build_portal_service(
    tables: Tables, provider: Provider | None, out_dir: str
) -> Service:
    if provider is None:
        return RecordedService(tables["service_calls"], "portal")
    return LiveService(
        tables.spark,
        provider,
        f"{out_dir}/portal_calls",
        calls_per_minute=30,
        max_attempts=1,
    )


def _files(
    tables: Tables,
    folder: str,
    landing_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    if landing_dir:
        return landing.read_folder(tables.spark, f"{landing_dir}/{folder}")
    files = landing.deliveries(tables["landing_files"], folder)
    return files.filter(f"landed_at < TIMESTAMP_NTZ '{before}'") if before else files

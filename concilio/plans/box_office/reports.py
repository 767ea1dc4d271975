"""Delivery tracking and ingestion for the weekly reports, one file per listed film.

``report_files`` holds the deliveries; if a file name has landed more than once, the latest delivery is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace

from concilio.functions.text import fold_text
from concilio.functions.titles import front_article, report_file_name, title_key
from concilio.operators.aggregates import first_per_key, value_counts
from concilio.operators.indel_join import best_indel_match
from concilio.operators.lookup import join_lookup
from concilio.plans.box_office.listings import Listings
from concilio.sources.delimited import Field, Layout, malformed, filter_valid_records
from concilio.sources.landing import latest_deliveries
from concilio.sources.sinks import write_table, write_tables
from concilio.sources.versioned import VersionedTable
from concilio.sources.warehouse import empty_table
from concilio.workspace import checkpoint, checkpoint_all

YEAR = 2025
# Report status values, as used in the team's spreadsheets.
DELIVERED = "descargado"
PENDING = "no se descargo"
MISNAMED_THRESHOLD = 90

REPORT_LAYOUT = Layout(
    [
        Field("week_no", "int", headers=["week"], required=True),
        Field("country"),
        Field("gross", "decimal(18,2)", required=True),
        Field("admissions", "bigint"),
        Field("screens", "int"),
    ],
    preamble_lines=3,
)
REPORT_COLUMNS = tuple(field.name for field in REPORT_LAYOUT.fields)


def get_expected_reports(listings: Listings, year: int = YEAR) -> DataFrame:
    """Return today's listing records with a normalized ``title`` and the expected report ``file_name``."""
    return (
        listings.snapshot()
        .filter("title IS NOT NULL")
        .select("listing_file", "line_no", front_article("title").alias("title"))
        .withColumn("file_name", report_file_name("title", year))
    )


def get_file_status(
    listings: Listings, report_files: DataFrame, year: int = YEAR
) -> DataFrame:
    """Return the expected reports with their delivery ``status``. Only the report file names are read."""
    delivered = report_files.selectExpr(
        "file_name", f"'{DELIVERED}' AS status"
    ).distinct()
    return join_lookup(
        get_expected_reports(listings, year), delivered, ["file_name"]
    ).fillna({"status": PENDING})


def filter_titles_by_status(status_df: DataFrame, status: str) -> DataFrame:
    """Return the distinct titles and file names with the given status."""
    return (
        status_df.filter(col("status") == status)
        .select("title", "file_name")
        .distinct()
    )


def write_status(
    listings: Listings, report_files: DataFrame, out_dir: str, year: int = YEAR
) -> DataFrame:
    """Write delivered and pending titles to separate tables, and return the status of every record."""
    status_df = get_file_status(listings, report_files, year)
    outputs = {
        "done_titles": filter_titles_by_status(status_df, DELIVERED),
        "pending_titles": filter_titles_by_status(status_df, PENDING),
    }
    write_tables(outputs, out_dir)
    return status_df


def find_misnamed_reports(
    listings: Listings,
    report_files: DataFrame,
    year: int = YEAR,
    threshold: float = MISNAMED_THRESHOLD,
) -> DataFrame:
    """Fuzzy match each pending title to the most similar unexpected file, returned as ``delivered_as``.

    These reports need renaming rather than fetching. Names are compared on letters and digits only.
    """
    stem = regexp_replace("file_name", rf"(?i)_{year}\.csv\z", "")
    normalized_name = regexp_replace(fold_text(stem), r"[^\p{L}\p{N}]+", "")
    status_df = get_file_status(listings, report_files, year)
    unexpected_files = report_files.select("file_name").subtract(
        status_df.select("file_name").distinct()
    )
    candidate_names = unexpected_files.select(
        normalized_name.alias("name"), col("file_name").alias("tie_order")
    )
    pending, candidates = checkpoint_all(
        filter_titles_by_status(status_df, PENDING).withColumn("name", normalized_name),
        first_per_key(candidate_names, ["name"], ["tie_order"]),
    )
    best_matches = best_indel_match(pending.frame.select("name"), candidates, threshold)
    return pending.frame.join(best_matches, "name").selectExpr(
        "title", "file_name", "tie_order AS delivered_as", "score"
    )


def ingest(
    listings: Listings, report_files: DataFrame, out_dir: str, year: int = YEAR
) -> DataFrame:
    """Load the listed titles' reports into the table for ``year`` and return it.

    Also writes the status table and its counts, the pending titles, unreadable reports and malformed lines.
    """
    status_df = get_file_status(listings, report_files, year)
    files = _get_latest_report_files(get_expected_reports(listings, year), report_files)
    lines = REPORT_LAYOUT.lines(files)
    outputs = {
        f"box_office_{year}": _select_weekly_rows(lines),
        "report_status": status_df,
        "report_status_counts": value_counts(status_df, "status"),
        "pending_titles": filter_titles_by_status(status_df, PENDING),
        "unreadable_reports": REPORT_LAYOUT.unreadable(files),
        "malformed_report_lines": malformed(lines),
    }
    return write_tables(outputs, out_dir)[f"box_office_{year}"]


def reprocess(
    table: VersionedTable,
    listings: Listings,
    report_files: DataFrame,
    run_no: int,
    year: int = YEAR,
) -> DataFrame:
    """Reload only the titles that have no stored rows or whose listing changed since yesterday.

    Reloaded rows are tagged with ``run_no`` and written to a new partition; no other rows are rewritten. ``table``
    is the manifest mapping each title to its load, and is updated last. Returns all current rows. Runs are idempotent.
    """
    spark = table.spark
    loads_path = f"{table.path}/loads"
    load_no = max(table.versions(), default=0) + 1
    unchanged_titles = empty_table(spark, "title string, load_no int")
    reports_to_load = get_expected_reports(listings, year)
    if table.exists():
        changed_titles = (
            listings.changes()
            .filter("change != 'unchanged'")
            .select(front_article("title").alias("title"))
        )
        unchanged_titles = join_lookup(
            table.read(), changed_titles, ["title"], "left_anti"
        )
        reports_to_load = join_lookup(
            reports_to_load, unchanged_titles.select("title"), ["title"], "left_anti"
        )
    rows = _select_weekly_rows(
        REPORT_LAYOUT.lines(_get_latest_report_files(reports_to_load, report_files))
    ).withColumn("run_no", lit(run_no))
    loaded_rows = write_table(rows, f"{loads_path}/load_no={load_no}")
    manifest = table.replace(
        unchanged_titles.union(loaded_rows.select("title", lit(load_no)).distinct())
    )
    return join_lookup(
        spark.read.parquet(loads_path), manifest, ["title", "load_no"], "left_semi"
    ).drop("load_no")


def aggregate_by_distributor(
    weekly_rows: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Aggregate title count, gross and admissions by distributor and country, with the share of the country's gross.

    ``distributors`` is a title list, deduplicated on title key by keeping the lowest ``row_id``.
    """
    distributor_lookup = first_per_key(
        distributors.select(title_key("title").alias("key"), "row_id", "distributor"),
        ["key"],
        ["row_id"],
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("gross", "admissions")
    ]
    distributor_totals = checkpoint(
        weekly_rows.groupBy("title", "country")
        .agg(*sum_exprs)
        .withColumn("key", title_key("title"))
        .join(distributor_lookup, "key", "left")
        .groupBy("distributor", "country")
        .agg(expr("count(*) AS n_titles"), *sum_exprs)
    ).frame
    country_totals = distributor_totals.groupBy("country").agg(
        expr("sum(gross) AS market")
    )
    return join_lookup(
        distributor_totals, country_totals, ["country"], null_safe=True
    ).selectExpr(
        "distributor",
        "country",
        "n_titles",
        "CAST(gross AS decimal(28,2)) AS gross",
        "admissions",
        "try_divide(double(gross), double(market)) AS gross_share",
    )


def parse_weekly_rows(
    listings: Listings, report_files: DataFrame, year: int = YEAR
) -> DataFrame:
    """Parse the listed titles' reports into the same rows that ``ingest`` writes."""
    return _select_weekly_rows(
        REPORT_LAYOUT.lines(
            _get_latest_report_files(get_expected_reports(listings, year), report_files)
        )
    )


def _get_latest_report_files(
    expected_reports: DataFrame, report_files: DataFrame
) -> DataFrame:
    """Return each title's latest report file, selected by ID to avoid shuffling the file contents."""
    latest_files = (
        expected_reports.select("title", "file_name")
        .distinct()
        .join(latest_deliveries(report_files), "file_name")
    )
    files = join_lookup(
        report_files,
        latest_files.select("file_id", "file_name", "title"),
        ["file_id", "file_name"],
        "inner",
    )
    return files.select("title", "file_name", "file_text")


def _select_weekly_rows(lines: DataFrame) -> DataFrame:
    return filter_valid_records(lines).select(
        "title", "line_no", "file_name", *REPORT_COLUMNS
    )

"""Daily listings of films on release. Each snapshot arrives as page files; the latest delivery of each is used."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, regexp_extract

from concilio.functions.dates import to_date_key, from_day_stamp, format_date_key
from concilio.operators.changes import diff_snapshots
from concilio.operators.lookup import join_lookup
from concilio.sources.delimited import Field, Layout, malformed, filter_valid_records
from concilio.sources.landing import get_latest_files, latest_deliveries
from concilio.sources.paths import find_files
from concilio.sources.sinks import write_table, write_tables
from concilio.workspace import checkpoint, run_concurrently

LISTING_LAYOUT = Layout(
    [
        Field("release_date", "date"),
        Field("title"),
        Field("admissions", "bigint"),
        Field("weeks", "int"),
        Field("gross", "decimal(18,2)"),
    ],
    preamble_lines=2,
)
_PAGE_NAME_PATTERN = r"^listing_([0-9]{8})_[0-9]+\.csv\z"
# Aggregate function for each metric, applied per title and day.
METRIC_AGGREGATIONS = {"admissions": "sum", "weeks": "max", "gross": "sum"}


class Listings:
    """Daily listing snapshots, parsed on demand. "Today" is the latest day with at least one record.

    If ``store`` is set, yesterday's snapshot is read from that path once its pages have left the landing folder.
    """

    def __init__(self, files: DataFrame, store: str | None = None):
        self._files, self.store = files, store
        pages = (
            latest_deliveries(files)
            .select("file_id", _parse_snapshot_date())
            .filter("snapshot_date IS NOT NULL")
        )
        self._pages = checkpoint(
            pages, days="array_join(collect_set(string(snapshot_date)), ' ')"
        )
        self.days = sorted(
            map(date.fromisoformat, self._pages.measures["days"].split())
        )

    def records(self, days: Sequence[date]) -> DataFrame:
        """Parse the records for the given days. The file name filter is pushed down to the scan."""
        prefix_filters = (
            col("file_name").startswith(f"listing_{format_date_key(day)}_")
            for day in days
        )
        pages = join_lookup(
            self._files.filter(reduce(or_, prefix_filters, lit(False))),
            self._pages,
            ["file_id"],
            "inner",
        )
        return _select_listing_records(
            LISTING_LAYOUT.lines(
                pages.select("file_name", "snapshot_date", "file_text")
            ),
            LISTING_LAYOUT,
        )

    @cached_property
    def _latest(self) -> tuple[date | None, DataFrame]:
        for day in reversed(self.days):
            if (parsed := checkpoint(self.records([day]))).rows:
                return day, parsed.frame
        return None, self.records([])

    def snapshot(self) -> DataFrame:
        """Return today's records."""
        return self._latest[1]

    def released_in(self, year: int) -> DataFrame:
        """Return today's records for films first released in ``year``."""
        released = self.snapshot().filter(F.year("release_date") == year)
        return released.select("listing_file", "line_no", "title", "release_date")

    def changes(self) -> DataFrame:
        """Diff each title's aggregated metrics against yesterday's snapshot."""
        today, current_records = self._latest
        previous_days = [today - timedelta(days=1)] if today else []
        previous_records = self.records(previous_days)
        if (
            today
            and previous_days[0] not in self.days
            and self._is_stored(previous_days[0])
        ):
            previous_records = current_records.sparkSession.read.parquet(
                f"{self.store}/day={format_date_key(previous_days[0])}"
            )
        return diff_snapshots(
            aggregate_title_metrics(current_records),
            aggregate_title_metrics(previous_records),
            ["title"],
            list(METRIC_AGGREGATIONS),
        )

    def save(self) -> None:
        """Overwrite the two latest daily partitions, whose pages may still change, and backfill any missing ones."""
        days_to_write = [
            day
            for day in self.days
            if day in self.days[-2:] or not self._is_stored(day)
        ]
        snapshots = self.records(days_to_write).withColumn(
            "day", to_date_key("snapshot_date")
        )
        snapshots.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.store, "overwrite", "day"
        )

    def _is_stored(self, day: date) -> bool:
        return bool(
            self.store
            and find_files(
                self._files.sparkSession,
                self.store,
                f"day={format_date_key(day)}/*.parquet",
            )
        )


def aggregate_title_metrics(records: DataFrame) -> DataFrame:
    """Aggregate one day's records by title using ``METRIC_AGGREGATIONS``."""
    agg_exprs = (
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in METRIC_AGGREGATIONS.items()
    )
    return records.filter("title IS NOT NULL").groupBy("title").agg(*agg_exprs)


def load_listings(
    files: DataFrame, out_dir: str, layout: Layout = LISTING_LAYOUT
) -> DataFrame:
    """Write all days' typed records and malformed lines to separate tables; return the records."""
    pages = get_latest_files(files).select(
        "file_name", _parse_snapshot_date(), "file_text"
    )
    lines = layout.lines(pages.filter("snapshot_date IS NOT NULL"))
    outputs = {
        "listing_rows": _select_listing_records(lines, layout),
        "malformed_listing_lines": malformed(lines),
    }
    return write_tables(outputs, out_dir)["listing_rows"]


def compare_snapshots(files: DataFrame, out_dir: str) -> DataFrame:
    """Save the daily snapshots, write the titles to reprocess, and return the diff for every title."""
    listings = Listings(files, get_snapshot_path(out_dir))

    def write_changes() -> DataFrame:
        changes = write_table(listings.changes(), f"{out_dir}/listing_changes")
        write_table(
            changes.filter("change IN ('added', 'changed')"),
            f"{out_dir}/titles_to_process",
        )
        return changes

    return run_concurrently(files.sparkSession, write_changes, listings.save)[0]


def get_snapshot_path(out_dir: str) -> str:
    return f"{out_dir}/listing_snapshots"


def _parse_snapshot_date() -> Column:
    return from_day_stamp(regexp_extract("file_name", _PAGE_NAME_PATTERN, 1)).alias(
        "snapshot_date"
    )


def _select_listing_records(lines: DataFrame, layout: Layout) -> DataFrame:
    return filter_valid_records(lines).select(
        col("file_name").alias("listing_file"),
        "line_no",
        "snapshot_date",
        *(field.name for field in layout.fields),
    )

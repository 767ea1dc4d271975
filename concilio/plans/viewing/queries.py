"""Viewing query entry points that read from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concilio.operators.aggregates import profile_completeness
from concilio.plans.catalog.queries import catalog_id_mapping, build_refreshed_mapping
from concilio.plans.titles.attribution import THRESHOLD
from concilio.plans.titles.audit import audit_searched_ids
from concilio.plans.titles.registry import match_regional_titles
from concilio.plans.viewing import backfill, history
from concilio.services.search import RecordedSearch, Search
from concilio.sources.sinks import write_table
from concilio.sources.tables import Tables
from concilio.workspace import Checkpoint, checkpoint, run_concurrently, output_folder


def viewing_enriched(
    spark: SparkSession, data_dir: str, only_missing: bool = False
) -> DataFrame:
    """Add the registry's title, year, episode fields and countries to every view."""
    tables = Tables(spark, data_dir)
    return history.enrich_views(tables["viewing"], tables["titles"], only_missing)


def viewing_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column completeness for all views and for views with a missing id."""
    return profile_completeness(
        Tables(spark, data_dir)["viewing"],
        {"all": "true", "missing_id": "external_id IS NULL"},
    )


def search_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search query variants for each viewed title with a missing id."""
    cases = (
        backfill.filter_missing_ids(Tables(spark, data_dir)["viewing"])
        .select(*backfill.CASE)
        .distinct()
    )
    return backfill.build_search_variants(cases)


def search_url_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that each extraction rule finds in each search result URL."""
    return RecordedSearch(Tables(spark, data_dir)["search_results"]).ids_by_rule()


def viewing_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one search pass for titles with a missing id, falling back to a second provider if there is no match."""
    tables = Tables(spark, data_dir)
    return backfill.build_id_lookup(
        tables["viewing"], RecordedSearch(tables["search_results"])
    )


def regional_title_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match titles with a missing id against the registry's regional titles."""
    tables = Tables(spark, data_dir)
    return match_regional_titles(
        backfill.filter_missing_ids(tables["viewing"]), tables["titles"]
    )


def viewing_id_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: Search | None = None,
) -> DataFrame:
    """Backfill missing title ids from searches and regional title matches, and write the result."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    search = search or RecordedSearch(tables["search_results"])
    backfilled_ids = backfill.backfill_ids(
        tables["viewing"], search, tables["titles"], f"{out_dir}/search_passes"
    )
    return write_table(backfilled_ids, f"{out_dir}/backfilled_ids")


def viewing_ids_filled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the viewing history and merge the backfilled ids into it."""
    tables = Tables(spark, data_dir)
    history_table = history.ViewingHistoryTable(
        spark, f"{output_folder(spark, out_dir)}/viewing_history"
    )
    backfilled_ids, _ = run_concurrently(
        spark,
        lambda: _run_backfill(tables),
        lambda: history_table.load(tables["viewing"]),
    )
    history_table.merge(backfilled_ids)
    return history_table.read().select("view_id", "external_id", "id_source")


def viewing_by_catalog_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate audience metrics per platform for the catalog's films and series."""
    tables = Tables(spark, data_dir)
    backfilled_ids, mapping = run_concurrently(
        spark,
        lambda: _run_backfill(tables),
        lambda: catalog_id_mapping(spark, data_dir),
    )
    return history.aggregate_audience_by_title(
        tables["viewing"], backfilled_ids, mapping
    )


def lookup_id_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Validate the search-derived ids of catalog and viewed titles against the registry."""
    tables = Tables(spark, data_dir)
    mapping, backfilled_ids = run_concurrently(
        spark, lambda: build_refreshed_mapping(tables), lambda: _run_backfill(tables)
    )
    ids_by_source = {"catalog": mapping, "viewing": backfilled_ids.frame}
    return audit_searched_ids(
        ids_by_source, tables["titles"], output_folder(spark, out_dir), threshold
    )


def _run_backfill(tables: Tables) -> Checkpoint:
    search = RecordedSearch(tables["search_results"])
    return checkpoint(
        backfill.backfill_ids(tables["viewing"], search, tables["titles"])
    )

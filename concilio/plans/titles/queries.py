"""Title query entry points that read from a directory of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.titles import attribution, registry
from concilio.plans.titles.attribution import THRESHOLD, get_title_list
from concilio.sources.sinks import write_table
from concilio.sources.tables import Tables
from concilio.workspace import output_folder


def title_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    titles: Sequence[str] | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Export the distributor and studio for each of ``titles``, defaulting to the 'wanted' list."""
    title_lists = Tables(spark, data_dir)["title_lists"]
    requested_titles = (
        get_title_list(title_lists, "wanted") if titles is None else titles
    )
    return attribution.export_attribution(
        requested_titles, title_lists, output_folder(spark, out_dir), threshold
    )


def title_best_match(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Match each title in the 'survey' list to the most similar box-office title and its distributor."""
    title_lists = Tables(spark, data_dir)["title_lists"]
    return attribution.link_titles(
        get_title_list(title_lists, "survey"), title_lists, "box_office", threshold
    )


def title_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry's JSON strings into typed columns."""
    return registry.parse_json_fields(Tables(spark, data_dir)["titles"])


def title_cast_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the registry's works by title, year and lead actor."""
    tables = Tables(spark, data_dir)
    return registry.build_cast_index(tables["titles"], tables["people"])


def title_remap_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve remapped ids to their current id and flag dangling or cyclic chains."""
    return registry.resolve_id_remaps(Tables(spark, data_dir)["titles"])


def title_registry_match_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each viewed title with a missing id to a registry title."""
    tables = Tables(spark, data_dir)
    return registry.propose_registry_titles(
        tables["viewing"].filter("external_id IS NULL"), tables["titles"]
    )


def show_first_genre(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    platforms: Sequence[str] = registry.PLATFORMS,
    crawl_date_range: tuple[date, date] = registry.CRAWL_DATE_RANGE,
    content_type: str = "Tv Show",
) -> DataFrame:
    """Write the seasons available on the given platforms, with their first genre."""
    tables = Tables(spark, data_dir)
    seasons = registry.get_available_seasons(
        tables["availability"],
        tables["titles"],
        platforms,
        crawl_date_range,
        content_type,
    )
    return write_table(seasons, f"{output_folder(spark, out_dir)}/show_first_genre")

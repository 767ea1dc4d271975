"""Enrich the viewing history, fill in its missing ids and aggregate audience metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from concilio.operators.lookup import join_lookup
from concilio.plans.titles.registry import parse_json_fields
from concilio.plans.viewing.backfill import VIEWED_TITLE_KEY, filter_missing_ids
from concilio.sources.versioned import VersionedTable
from concilio.workspace import Checkpoint, checkpoint, run_concurrently

ID_SOURCE_GIVEN = "given"


def enrich_views(
    viewing: DataFrame, titles: DataFrame, only_missing: bool = False
) -> DataFrame:
    """Join registry attributes to each input view by id. With ``only_missing``, keep only views without an id."""
    registry = parse_json_fields(titles, "original_title", "release_year").selectExpr(
        "title_id AS external_id",
        "title_id",
        "original_title",
        "release_year AS registry_year",
        "episode_number",
        "season_number",
        "series_title_id",
        "country_list",
    )
    if only_missing:
        viewing = filter_missing_ids(viewing)
        registry = registry.limit(0)
    views = viewing.select("view_id", "external_id", "title")
    return join_lookup(views, registry, ["external_id"]).selectExpr(
        "*", "external_id IS NULL AS id_missing"
    )


def fill_ids(views: DataFrame, backfill: DataFrame | Checkpoint) -> DataFrame:
    """Populate ``external_id`` and ``id_source`` from ``backfill`` by title key. Expects views without an id."""
    filled = join_lookup(
        views.drop("external_id", "id_source"),
        backfill,
        VIEWED_TITLE_KEY,
        null_safe=True,
    )
    return filled.select(
        *(name for name in views.columns if name != "id_source"), "id_source"
    )


class ViewingHistoryTable:
    """Deduplicated views with their ``id_source``, stored at ``path``.

    The few views ingested without an id are stored separately, so a merge rewrites only those. Each merge
    writes a new version, which replaces the previous one only after the write completes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._with_id = VersionedTable(spark, f"{path}/id_given")
        self._without_id = VersionedTable(spark, f"{path}/id_sought")

    def load(self, viewing: DataFrame) -> None:
        """Overwrite the history with the deduplicated input. Assumes duplicates of a view are identical rows."""
        views = viewing.distinct().selectExpr(
            "*", f"IF(external_id IS NULL, NULL, '{ID_SOURCE_GIVEN}') AS id_source"
        )
        run_concurrently(
            viewing.sparkSession,
            lambda: self._with_id.replace(views.filter("external_id IS NOT NULL")),
            lambda: self._without_id.replace(filter_missing_ids(views)),
        )

    def merge(self, backfill: DataFrame | Checkpoint) -> None:
        """Fill null ids from ``backfill`` by title key. Existing ids are never overwritten."""
        stored_views = self._without_id.read()
        self._without_id.replace(
            stored_views.filter("external_id IS NOT NULL").union(
                fill_ids(filter_missing_ids(stored_views), backfill)
            )
        )

    def read(self) -> DataFrame:
        return self._with_id.read().union(self._without_id.read())


def aggregate_audience_by_title(
    viewing: DataFrame, backfill: DataFrame | Checkpoint, mapping: DataFrame
) -> DataFrame:
    """Aggregate views, viewers and minutes per platform and mapped catalog id, including backfilled views."""
    catalog = checkpoint(
        mapping.filter("external_id IS NOT NULL")
        .groupBy("external_id")
        .agg(expr("min(title) AS catalog_title"))
    )
    view_cols = ("view_id", "external_id", "platform", "viewer_id", "minutes_viewed")
    views = (
        viewing.filter("external_id IS NOT NULL")
        .selectExpr(*view_cols, "false AS backfilled")
        .union(
            fill_ids(filter_missing_ids(viewing), backfill).selectExpr(
                *view_cols, "true"
            )
        )
    )
    if catalog.is_small:
        # A broadcast semi-join needs no shuffle and drops non-catalog views before the next two shuffles.
        views = views.join(catalog.hint(), "external_id", "left_semi")
    aggregations = {
        "n_views": "count(*)",
        "n_backfilled": "count_if(backfilled)",
        "n_viewers": "count(DISTINCT viewer_id)",
        "minutes_viewed": "coalesce(sum(minutes_viewed), 0)",
    }
    return (
        views.distinct()
        .groupBy("external_id", "platform")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in aggregations.items()))
        .join(catalog.hint(), "external_id")
        .select("external_id", "platform", "catalog_title", *aggregations)
    )

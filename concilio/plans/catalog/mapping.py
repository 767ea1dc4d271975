"""Build the id mapping from rule-based matches, then source consensus, then manual overrides."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.operators.intersection import Postings
from concilio.operators.lookup import join_lookup
from concilio.plans.catalog.consensus import agreements, open_programs, votes
from concilio.plans.catalog.rules import (
    IS_FILM,
    IS_FIRST_EPISODE,
    registry_offers,
    rule_matches,
    series_matches,
)
from concilio.sources.delimited import Field, Layout
from concilio.workspace import Checkpoint, checkpoint, run_concurrently

MAPPING_COLUMNS = (
    "program_id",
    "series_id",
    "content_class",
    "is_animated",
    "title",
    "release_year",
    "original_language",
    "country",
    "main_actor",
    "external_id",
)

OVERRIDES_LAYOUT = Layout([Field("series_id"), Field("action"), Field("value")])


@dataclass(frozen=True)
class LinkEvidence:
    """Registry candidates and id source claims. These do not depend on the catalog, so they are computed once."""

    offers: Checkpoint
    claimed: Postings

    @classmethod
    def gather(
        cls, titles: DataFrame, people: DataFrame, id_claims: DataFrame
    ) -> LinkEvidence:
        tasks = (
            lambda: checkpoint(registry_offers(titles, people)),
            lambda: votes(id_claims),
        )
        return cls(*run_concurrently(titles.sparkSession, *tasks))


def read_overrides(files: DataFrame) -> DataFrame:
    """Parse override files into one row per series with ``clear_id`` and ``retitled`` (the latest title, if any)."""
    return (
        OVERRIDES_LAYOUT.records(files.select("file_id", "file_text"))
        .filter("series_id IS NOT NULL")
        .groupBy("series_id")
        .agg(
            expr("max(action = 'clear_id') AS clear_id"),
            expr(
                "max(struct(file_id, line_no, value)) FILTER (WHERE action = 'set_title') AS retitled"
            ),
        )
    )


def links(programs: DataFrame, evidence: LinkEvidence) -> DataFrame:
    """Return all matched ids by ``link_level``. If programs in a series share an id, keep the lowest ``program_id``."""
    matches = checkpoint(rule_matches(programs, evidence.offers))
    film_matches = matches.frame.filter(IS_FILM)
    consensus_matches = agreements(
        open_programs(programs, matches.part(film_matches)), evidence.claimed
    )
    id_columns = ("series_id", "external_id", "program_id")
    return (
        consensus_matches.selectExpr(
            "IF(ref_level = 'program', 'program', 'series') AS link_level", *id_columns
        )
        .union(film_matches.selectExpr("'program'", *id_columns))
        .union(series_matches(matches.frame).selectExpr("'series'", *id_columns))
        .groupBy("link_level", "series_id", "external_id")
        .agg(expr("min(IF(link_level = 'program', program_id, NULL)) AS program_id"))
    )


def build_id_mapping(
    programs: DataFrame, evidence: LinkEvidence, overrides: DataFrame | Checkpoint
) -> DataFrame:
    """Return one row per distinct film or series and linked id, with a null id for unlinked content.

    Overrides are applied before deduplication, so joining the distinct ids cannot reintroduce duplicates.
    """
    films_and_series = programs.filter(f"{IS_FILM} OR {IS_FIRST_EPISODE}").selectExpr(
        f"{IS_FILM} AS is_film",
        f"IF({IS_FILM}, program_id, NULL) AS program_id",
        f"IF({IS_FILM}, program_title, series_title) AS title",
        *(
            name
            for name in MAPPING_COLUMNS
            if name not in ("program_id", "title", "external_id")
        ),
    )
    override_exprs = {
        "title": expr(
            "IF(NOT is_film AND retitled IS NOT NULL, retitled.value, title)"
        ),
        "content_id": expr(
            "CASE WHEN is_film THEN program_id WHEN clear_id THEN NULL ELSE series_id END"
        ),
    }
    content = (
        join_lookup(films_and_series, overrides, ["series_id"])
        .withColumns(override_exprs)
        .select(*films_and_series.columns, "content_id")
    )
    id_lookup = (
        links(programs, evidence)
        .selectExpr(
            "stack(2, true, program_id, false, series_id) AS (is_film, content_id)",
            "external_id",
        )
        .filter("content_id IS NOT NULL")
        .distinct()
    )
    return join_lookup(
        content.distinct(), id_lookup, ["is_film", "content_id"], sample_from=content
    ).select(*MAPPING_COLUMNS)

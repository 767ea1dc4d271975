"""Backfill registry ids for viewed titles that are missing one."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from concilio.functions.numbers import year_text
from concilio.functions.text import WHITE_SPACE, first_non_blank
from concilio.operators.lookup import equi_join
from concilio.plans.titles.registry import match_regional_titles
from concilio.services.search import (
    SITE_FILTER,
    SITE_NAME,
    Search,
    Stage,
    run_resumable_lookup,
)
from concilio.workspace import checkpoint

# The natural key of a title without an id, and the subset of its columns that defines a search case.
VIEWED_TITLE_KEY = ("title", "season", "release_year", "title_type")
CASE = ("title", "release_year", "title_type")

# Maps the panel's title types to the equivalent registry terms.
TYPE_SYNONYMS = {
    "SERIE": ("tv series", "series"),
    "TV SERIES": ("tv series", "series"),
    "MINISERIE": ("miniseries",),
    "EPISODIO": ("tv episode", "episode"),
    "PELICULA": ("feature film", "movie"),
    "FILM": ("feature film", "movie"),
    "DOCUMENTAL": ("documentary",),
}


def filter_missing_ids(viewing: DataFrame) -> DataFrame:
    """Return the views with a null id. An empty string counts as a provided id and is not backfilled."""
    return viewing.filter("external_id IS NULL")


def build_search_variants(cases: DataFrame) -> DataFrame:
    """Build the query variants for each distinct search case, numbered from most to least specific."""
    when_clauses = " ".join(
        f"WHEN '{title_type}' THEN array({', '.join(map(repr, synonyms))})"
        for title_type, synonyms in TYPE_SYNONYMS.items()
    )
    terms_sql = f"array_remove(array_prepend(CASE upper(kind) {when_clauses} ELSE array() END, kind), '')"
    queries_sql = f"""
        concat(
            array(concat_ws(' ', phrase, year, '{SITE_FILTER}')),
            flatten(transform({terms_sql}, term -> array(
                concat_ws(' ', phrase, year, term, '{SITE_FILTER}'), concat_ws(' ', phrase, term, '{SITE_FILTER}')))),
            array(array_join(array_remove(array(kind, name, year), ''), ', ') || ', {SITE_NAME}'))"""
    cleaned_sql = f"array_distinct(transform({queries_sql}, text -> btrim(replace(text, '  ', ' '), '{WHITE_SPACE}')))"
    query_parts = {
        "name": first_non_blank("title"),
        "year": year_text("release_year"),
        "kind": first_non_blank("title_type"),
    }
    return (
        cases.withColumns(query_parts)
        .selectExpr("*", """'"' || name || '"' AS phrase""")
        .selectExpr(*CASE, f"posexplode({cleaned_sql}) AS (place, query_text)")
        .selectExpr(*CASE, "place + 1 AS variant_no", "query_text")
    )


def look_up(
    cases: DataFrame, search: Search, attempts: tuple[int, ...] = (1,)
) -> DataFrame:
    """Search for ids and return the distinct cases that matched.

    Provider 'b' has a limited quota, so it is only a fallback, with fewer variants and results.
    """
    stages = [
        stage
        for attempt in attempts
        for stage in (
            Stage("a", attempt, max_rank=10),
            Stage("b", attempt, max_rank=3, max_variants=2),
        )
    ]
    return search.first_ids(build_search_variants(cases), CASE, stages, "anywhere")


def build_id_lookup(viewing: DataFrame, search: Search) -> DataFrame:
    """Return every search case with the result of its first attempt, or nulls if there was no match."""
    cases = checkpoint(filter_missing_ids(viewing).select(*CASE).distinct()).frame
    return equi_join(
        cases, look_up(cases, search).drop("attempt"), CASE, null_safe=True
    )


def backfill_ids(
    viewing: DataFrame,
    search: Search,
    titles: DataFrame,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Find an id for each title missing one by trying a search, a retry, then a regional title match.

    If ``checkpoint_dir`` is set, the results of each search pass are saved there so a restarted job can resume.
    """
    viewed_titles = checkpoint(
        filter_missing_ids(viewing).select(*VIEWED_TITLE_KEY).distinct()
    ).frame
    cases = viewed_titles.select(*CASE).distinct()
    if checkpoint_dir is None:
        search_matches = look_up(cases, search, attempts=(1, 2))
    else:
        first_pass = run_resumable_lookup(
            cases, f"{checkpoint_dir}/pass_1", partial(look_up, search=search)
        )
        unresolved = first_pass.filter("external_id IS NULL").select(*CASE)
        second_pass = run_resumable_lookup(
            unresolved,
            f"{checkpoint_dir}/pass_2",
            partial(look_up, search=search, attempts=(2,)),
        )
        search_matches = first_pass.filter("external_id IS NOT NULL").union(second_pass)
    regional_matches = match_regional_titles(viewed_titles, titles).selectExpr(
        "title", "external_id AS regional_id"
    )
    return (
        equi_join(viewed_titles, search_matches, CASE, null_safe=True)
        .join(regional_matches, "title", "left")
        .selectExpr(
            *VIEWED_TITLE_KEY,
            "coalesce(external_id, regional_id) AS external_id",
            "coalesce(provider || attempt, IF(regional_id IS NULL, NULL, 'regional')) AS id_source",
        )
    )

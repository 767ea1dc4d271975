"""Transformations on the external title registry, which stores title details as JSON strings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from concilio.functions.json_text import (
    flatten_json_list,
    json_integer,
    json_string,
    json_text,
    parse_json,
    with_json_columns,
)
from concilio.functions.text import fold_text
from concilio.functions.titles import title_key
from concilio.operators.aggregates import first_per_key
from concilio.operators.chains import resolve_chains
from concilio.operators.columns import with_pushdown_barrier
from concilio.operators.indel_join import best_indel_match
from concilio.operators.key_filter import KeyBloomFilter
from concilio.operators.lookup import join_lookup
from concilio.operators.signatures import MinHash
from concilio.plans.titles.attribution import THRESHOLD, get_distinct_titles
from concilio.workspace import checkpoint, checkpoint_all

# Registry title types for films, shorts and series. Excludes episodes, games, etc.
WORK_TYPES = (
    "movie",
    "tvMovie",
    "tvSpecial",
    "short",
    "tvShort",
    "tvSeries",
    "tvMiniSeries",
)

# Default platforms (spelled as in the crawl data) and crawl date range for the show report.
PLATFORMS = ("Velunix", "Zorva", "Zorva Plus", "Kelmora  Video")
CRAWL_DATE_RANGE = (date(2021, 1, 1), date(2024, 12, 31))

# A misspelled title typically has a character-bigram Jaccard similarity of at least 0.55 to the original. With these
# LSH bands, such a pair becomes a candidate with probability 96%, versus 0.06% for unrelated titles (about 0.1).
_TITLE_MINHASH = MinHash(bands=64, rows=5)
_JSON_COLUMNS = ("episode_info", "cast_members", "genres")
_LEAD_ACTOR_PATH = "$[0].nameId"


def parse_json_fields(titles: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract typed episode, cast, genre and country columns. Spark only parses the JSON used downstream."""
    return with_json_columns(
        titles, **{name: parse_json(name) for name in _JSON_COLUMNS}
    ).select(
        "title_id",
        *passthrough_cols,
        json_integer("episode_info", "$.episodeNumber", "int", or_text=True).alias(
            "episode_number"
        ),
        json_integer("episode_info", "$.seasonNumber", "int", or_text=True).alias(
            "season_number"
        ),
        json_string("episode_info", "$.seriesTitleId").alias("series_title_id"),
        json_text("cast_members", _LEAD_ACTOR_PATH).alias("lead_name_id"),
        json_text("genres", "$[0]").alias("first_genre"),
        flatten_json_list("countries").alias("country_list"),
    )


def get_works(titles: DataFrame, people: DataFrame, how: str = "inner") -> DataFrame:
    """Return films, shorts and series with their current id and lead actor.

    Use ``how='left'`` to keep works without a known lead actor.
    """
    works = with_json_columns(
        titles.filter(col("title_type").isin(*WORK_TYPES)),
        cast_members=parse_json("cast_members"),
    )
    with_lead_id = with_pushdown_barrier(
        works, "lead_name_id", json_text("cast_members", _LEAD_ACTOR_PATH)
    ).selectExpr(
        "coalesce(remapped_to, title_id) AS external_id",
        "title_type",
        "original_title",
        "release_year",
        "lead_name_id",
    )
    return join_lookup(
        with_lead_id,
        people.selectExpr("name_id AS lead_name_id", "full_name AS lead_name"),
        ["lead_name_id"],
        how,
    )


def build_cast_index(titles: DataFrame, people: DataFrame) -> DataFrame:
    """Return the distinct works with a known lead actor."""
    return get_works(titles, people).distinct()


def resolve_id_remaps(titles: DataFrame) -> DataFrame:
    """Resolve each id's remap chain to a final id and a status: 'current', 'remapped', 'dangling' or 'cycle'."""
    current_ids = titles.filter("remapped_to IS NULL").select("title_id")
    resolved = resolve_chains(
        titles.filter("remapped_to IS NOT NULL").selectExpr(
            "title_id AS source", "remapped_to AS target"
        )
    )
    status_sql = "CASE WHEN target IS NULL THEN 'cycle' WHEN is_current THEN 'remapped' ELSE 'dangling' END"
    valid_targets = (
        resolved.select("target")
        .distinct()
        .join(current_ids, expr("target = title_id"), "left_semi")
    )
    remapped = join_lookup(
        resolved, valid_targets.withColumn("is_current", lit(True)), ["target"]
    )
    return current_ids.selectExpr(
        "title_id", "'current' AS status", "title_id AS final_id", "0 AS hops"
    ).union(remapped.selectExpr("source", status_sql, "target", "int(hops)"))


def match_regional_titles(requested_titles: DataFrame, titles: DataFrame) -> DataFrame:
    """Count the works with a regional title matching each distinct ``title``, and return the id if it is unique."""
    distinct_titles = (
        requested_titles.select("title").filter("title IS NOT NULL").distinct()
    )
    normalized = checkpoint(
        distinct_titles.withColumn("folded_title", fold_text("title"))
    )
    regional_titles = (
        titles.selectExpr("title_id", "explode(alternate_titles.title) AS regional")
        .select("title_id", fold_text("regional").alias("folded_title"))
        .filter("folded_title != ''")
    )
    match_counts = (
        KeyBloomFilter(normalized.frame, ["folded_title"], normalized.rows)
        .sift(regional_titles, ["folded_title"])
        .groupBy("folded_title")
        .agg(expr("count(DISTINCT title_id) AS ids"), expr("min(title_id) AS title_id"))
    )
    return normalized.frame.join(match_counts, "folded_title", "left").selectExpr(
        "title",
        "folded_title",
        "coalesce(ids, 0) AS n_ids",
        "IF(ids = 1, title_id, NULL) AS external_id",
    )


def propose_registry_titles(
    requested_titles: DataFrame, titles: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Match each distinct ``title`` to the most similar original title found by approximate (MinHash) search."""
    original_titles = titles.filter("original_title IS NOT NULL").select(
        title_key("original_title").alias("name"),
        col("title_id").alias("tie_order"),
        "original_title",
    )
    keyed_titles, candidates = checkpoint_all(
        get_distinct_titles(requested_titles),
        first_per_key(original_titles, ["name"], ["tie_order"]),
    )
    best_matches = best_indel_match(
        keyed_titles.frame.select("name"), candidates, threshold, _TITLE_MINHASH
    )
    return keyed_titles.frame.join(best_matches, "name", "left").selectExpr(
        "title", "tie_order AS title_id", "original_title", "score"
    )


def get_available_seasons(
    availability: DataFrame,
    titles: DataFrame,
    platforms: Sequence[str] = PLATFORMS,
    crawl_date_range: tuple[date, date] = CRAWL_DATE_RANGE,
    content_type: str = "Tv Show",
) -> DataFrame:
    """Return the distinct seasons available on ``platforms`` in the date range, with release dates and first genre."""
    seasons = (
        availability.filter(col("platform").isin(*platforms))
        .filter(
            col("data_date").between(*crawl_date_range)
            & (col("content_type") == content_type)
        )
        .select("external_id", "season", "aired_date", "regional_release_date")
        .distinct()
    )
    return join_lookup(
        seasons,
        parse_json_fields(titles).selectExpr("title_id AS external_id", "first_genre"),
        ["external_id"],
    )

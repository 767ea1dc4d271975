"""Link listed titles to the registry so that pending reports can be requested by their Spanish title."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    col,
    expr,
    lit,
    replace,
    struct,
    transform,
)

from concilio.functions.text import fold_text, is_blank
from concilio.operators.lookup import join_lookup
from concilio.plans.box_office.reports import PENDING
from concilio.plans.titles.registry import resolve_id_remaps
from concilio.sources.sinks import write_table

FILM_TYPES = ("movie", "tvMovie", "tvSpecial")
# Spanish-language regions, in order of preference.
SPANISH_REGIONS = ("AR", "MX", "CO", "CL", "PE", "EC", "UY", "ES")


def link_to_registry(
    status_df: DataFrame,
    titles_df: DataFrame,
    out_dir: str,
    regions: Sequence[str] = SPANISH_REGIONS,
) -> DataFrame:
    """Return each listed title with its number of matching films and, for a unique match, the ID and Spanish title.

    Pending titles that have a Spanish title are also written as a work list.
    """
    listed_df = (
        status_df.select("title", "status")
        .distinct()
        .withColumn("folded", _normalize_title("title"))
    )
    matched_df = join_lookup(
        listed_df, _count_ids_by_title(titles_df), ["folded"]
    ).fillna({"n_ids": 0})
    translated_df = join_lookup(
        matched_df, _get_preferred_titles(titles_df, regions), ["external_id"]
    ).drop("folded")
    links_df = write_table(translated_df, f"{out_dir}/title_links")
    pending_df = links_df.filter(
        (col("status") == PENDING) & col("spanish_title").isNotNull()
    )
    write_table(
        pending_df.select("title", "external_id", "spanish_title"),
        f"{out_dir}/pending_spanish_titles",
    )
    return links_df


def _normalize_title(title_col: str) -> Column:
    return fold_text(replace(title_col, lit(",")))


def _count_ids_by_title(titles_df: DataFrame) -> DataFrame:
    """Count the distinct current film IDs for each normalized original or regional title."""
    return (
        titles_df.filter(col("title_type").isin(*FILM_TYPES))
        .join(resolve_id_remaps(titles_df).filter("final_id IS NOT NULL"), "title_id")
        .selectExpr(
            "final_id",
            "explode(array(original_title) || coalesce(alternate_titles.title, array())) AS known",
        )
        .select("final_id", _normalize_title("known").alias("folded"))
        .filter("folded != ''")
        .groupBy("folded")
        .agg(
            expr("count(DISTINCT final_id) AS n_ids"), expr("min(final_id) AS first_id")
        )
        .selectExpr("folded", "n_ids", "IF(n_ids = 1, first_id, NULL) AS external_id")
    )


def _get_preferred_titles(titles_df: DataFrame, regions: Sequence[str]) -> DataFrame:
    region_priority = lit(list(regions)).cast("array<string>")
    candidates = F.filter(
        "alternate_titles",
        lambda alt: array_contains(region_priority, alt.region) & ~is_blank(alt.title),
    )
    ranked = transform(
        candidates,
        lambda alt: struct(
            array_position(region_priority, alt.region), alt.title.alias("title")
        ),
    )
    preferred_title = array_min(ranked).title.alias("spanish_title")
    return titles_df.select(
        col("title_id").alias("external_id"), preferred_title
    ).dropna()

"""Validate external IDs found by web search against their titles in the registry."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode_outer, expr, lit

from concilio.functions.titles import title_key
from concilio.operators.lookup import join_lookup
from concilio.operators.scoring import with_indel_score
from concilio.plans.titles.attribution import THRESHOLD
from concilio.sources.sinks import write_table
from concilio.workspace import checkpoint

# ``id_source`` values for IDs found by web search. Each encodes the provider and the attempt number.
SEARCH_ID_SOURCES = ("a1", "b1", "a2", "b2")

_CLAIM_COLUMNS = ("title", "release_year", "external_id")


def audit_searched_ids(
    tables_by_origin: Mapping[str, DataFrame],
    titles: DataFrame,
    out_dir: str,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Assign a ``verdict`` to each distinct ID in ``tables_by_origin`` that was found by web search.

    Each title is scored against the original and all regional titles for its ID; ID remaps are not followed.
    Unconfirmed IDs are also written to a separate review table.
    """
    search_result_dfs = (
        df.filter(col("id_source").isin(*SEARCH_ID_SOURCES)).select(
            lit(origin).alias("origin"), *_CLAIM_COLUMNS
        )
        for origin, df in tables_by_origin.items()
    )
    searched_ids = checkpoint(reduce(DataFrame.union, search_result_dfs).distinct())
    registry = titles.selectExpr(
        "title_id AS external_id",
        "original_title",
        "release_year AS registry_year",
        "true AS is_known",
        "array_compact(array(original_title) || coalesce(alternate_titles.title, array())) AS spellings",
    ).join(
        searched_ids.hint(searched_ids.frame.select("external_id").distinct()),
        "external_id",
        "left_semi",
    )
    title_pairs = (
        join_lookup(searched_ids.frame, registry, ["external_id"])
        .withColumn("spelling", explode_outer("spellings"))
        .withColumns(
            {"own_key": title_key("title"), "their_key": title_key("spelling")}
        )
    )
    output_cols = ["origin", *_CLAIM_COLUMNS, "original_title", "registry_year"]
    verdict_sql = f"""
        CASE WHEN is_known IS NULL THEN 'unknown_id' WHEN title_score IS NULL THEN 'unchecked'
             WHEN title_score >= {threshold}D THEN 'confirmed' ELSE 'other_title' END"""
    audit = (
        with_indel_score(title_pairs, "own_key", "their_key")
        .groupBy(*output_cols, "is_known")
        .agg(
            expr(
                "max(score) FILTER (WHERE title IS NOT NULL AND spelling IS NOT NULL) AS title_score"
            )
        )
        .selectExpr(*output_cols, "title_score", f"{verdict_sql} AS verdict")
    )
    saved_audit = write_table(audit, f"{out_dir}/searched_id_audit")
    write_table(
        saved_audit.filter("verdict != 'confirmed'"),
        f"{out_dir}/searched_ids_to_review",
    )
    return saved_audit

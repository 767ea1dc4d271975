"""Incrementally refresh the published id mapping by appending new content and searching for missing ids."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from concilio.operators.aggregates import value_counts
from concilio.operators.changes import find_rows_with_new_keys
from concilio.operators.lookup import join_lookup
from concilio.operators.ordering import add_row_number
from concilio.plans.catalog.mapping import MAPPING_COLUMNS
from concilio.services.search import SITE_NAME, Search, Stage, run_resumable_lookup
from concilio.sources.sinks import CSV_OPTIONS, Destination, publish, write_table
from concilio.sources.versioned import VersionedTable
from concilio.sources.warehouse import Connection
from concilio.workspace import Checkpoint, checkpoint, run_concurrently

log = logging.getLogger(__name__)

# Each provider gets two attempts because searches fail intermittently. Only top-ranked results are trusted.
SEARCH_STAGES = (
    Stage("a", 1, max_rank=1),
    Stage("b", 1, max_rank=2),
    Stage("a", 2, max_rank=1),
    Stage("b", 2, max_rank=2),
)

_QUERY_TEXT = (
    f"concat_ws(', ', content_class, title, release_year, main_actor, '{SITE_NAME}')"
)


def append_new(
    published: DataFrame, fresh: DataFrame | Checkpoint
) -> tuple[DataFrame, dict[str, int]]:
    """Union the published rows with the ``fresh`` rows for new programs or series, flagged ``is_new``.

    Published rows are never overwritten, since they may have been corrected manually or by a search.
    Also returns the counts of new ``program_id`` and ``series_id`` values.
    """
    new_rows, counts = find_rows_with_new_keys(
        checkpoint(fresh).frame, published, ["program_id", "series_id"]
    )
    log.info(
        "New in the mapping: %(program_id)d programs and %(series_id)d series", counts
    )
    merged = published.selectExpr(*MAPPING_COLUMNS, "false AS is_new").union(
        new_rows.selectExpr(*MAPPING_COLUMNS, "true")
    )
    return merged, counts


def append_to_table(
    table: VersionedTable, fresh: DataFrame | Checkpoint, out_dir: str
) -> DataFrame:
    """Merge ``fresh`` into the table, write the counts of new programs and series, and return the updated table."""
    merged, counts = append_new(table.read(), fresh)
    report = table.spark.sql(
        "SELECT bigint(:program_id) AS new_programs, bigint(:series_id) AS new_series",
        counts,
    )
    tasks = (
        partial(table.replace, merged),
        partial(write_table, report, f"{out_dir}/new_content"),
    )
    return run_concurrently(table.spark, *tasks)[0]


def search_missing_ids(
    mapping: DataFrame, search: Search, stage_dir: str | None = None
) -> DataFrame:
    """Fill null ids from web searches and add ``id_source``: 'mapping', the search stage, or null.

    If ``stage_dir`` is set, each stage's results are saved there before the next stage starts, so a restart
    skips completed stages.
    """
    with_queries = checkpoint(
        mapping.withColumn(
            "query_text", expr(f"IF(external_id IS NULL, {_QUERY_TEXT}, NULL)")
        )
    )
    unresolved = (
        with_queries.frame.select("query_text")
        .filter("query_text IS NOT NULL")
        .distinct()
    )

    def search_ids(stages: Sequence[Stage], queries: DataFrame) -> DataFrame:
        results = search.first_ids(
            queries.selectExpr("query_text", "1 AS variant_no"),
            ["query_text"],
            stages,
            "segment",
        )
        return results.selectExpr(
            "query_text", "external_id AS found_id", "provider || attempt AS id_source"
        )

    if stage_dir is None:
        found_ids = search_ids(SEARCH_STAGES, unresolved)
    else:
        resolved_by_stage = []
        for stage in SEARCH_STAGES:
            stage_results = run_resumable_lookup(
                unresolved,
                f"{stage_dir}/{stage.provider}{stage.attempt}",
                partial(search_ids, [stage]),
            )
            resolved_by_stage.append(stage_results.filter("found_id IS NOT NULL"))
            unresolved = stage_results.filter("found_id IS NULL").select("query_text")
        found_ids = reduce(DataFrame.union, resolved_by_stage)

    already_mapped = with_queries.frame.filter("query_text IS NULL").selectExpr(
        *mapping.columns, "'mapping' AS id_source"
    )
    searched = join_lookup(
        with_queries.frame.filter("query_text IS NOT NULL"),
        with_queries.bound(found_ids),
        ["query_text"],
    )
    return already_mapped.union(
        searched.withColumn("external_id", col("found_id")).select(
            *already_mapped.columns
        )
    )


def refresh_mapping(
    published: DataFrame,
    fresh: DataFrame | Checkpoint,
    search: Search,
    destinations: Sequence[Destination],
    out_dir: str,
    run_id: str,
) -> DataFrame:
    """Append new content, search for missing ids, and publish to ``destinations`` plus Parquet and CSV in ``out_dir``.

    A destination may be the table that ``published`` reads from; none is modified until the result is materialized.
    Restarting with the same ``run_id`` does not repeat searches; a later refresh retries the missing ids.
    """
    merged, _ = append_new(published, fresh)
    enriched = search_missing_ids(merged, search, f"{out_dir}/search_stages/{run_id}")
    exports = [
        Connection("parquet", {"path": out_dir}).table("id_mapping_parquet"),
        Connection("csv", {"path": out_dir, **CSV_OPTIONS}).table("id_mapping_csv"),
    ]
    return publish(enriched, [*destinations, *exports])


def compute_id_coverage(mapping: DataFrame) -> DataFrame:
    """Compute id coverage before and after searching, and non-null search field counts, per content class and 'all'."""
    count_exprs = {
        "n_rows": "count(*)",
        "n_mapped": "count_if(id_source = 'mapping')",
        "n_with_id": "count(external_id)",
        "n_with_title": "count(title)",
        "n_with_year": "count(release_year)",
        "n_with_actor": "count(main_actor)",
    }
    per_class = mapping.groupBy("content_class").agg(
        *(expr(f"{sql} AS {name}") for name, sql in count_exprs.items())
    )
    # Unlike a rollup, this produces the 'all' row even when the mapping is empty.
    overall = per_class.selectExpr(
        "'all'", *(f"coalesce(sum({name}), 0)" for name in count_exprs)
    )
    return per_class.union(overall).selectExpr(
        "*",
        "try_divide(n_mapped, n_rows) AS mapped_share",
        "try_divide(n_with_id, n_rows) AS id_share",
    )


def rank_ids_by_frequency(mapping: DataFrame) -> DataFrame:
    """Rank ids by row count, which surfaces searches that repeatedly return the same popular page."""
    order_by = [desc("n"), asc_nulls_last("external_id")]
    return add_row_number(
        value_counts(mapping, "external_id"), order_by, "frequency_rank"
    )

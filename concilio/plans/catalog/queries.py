"""Catalog queries over a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from concilio.plans.catalog import mapping, refresh
from concilio.services.search import RecordedSearch, Search
from concilio.sources.landing import get_latest_files, deliveries
from concilio.sources.sinks import write_table
from concilio.sources.tables import Tables
from concilio.sources.versioned import VersionedTable
from concilio.workspace import Checkpoint, checkpoint, run_concurrently, output_folder

# If no mapping has been published yet, bootstrap one from the programs added before this date.
FIRST_PUBLISHED_DATE = date(2025, 10, 1)


def catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the ids found by rules and by consensus."""
    tables = Tables(spark, data_dir)
    return mapping.links(tables["programs"], _load_evidence(tables))


def catalog_id_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every film and series in the catalog to a staging table with its registry id."""
    tables = Tables(spark, data_dir)
    id_mapping = mapping.build_id_mapping(
        tables["programs"], *_load_evidence_and_overrides(tables)
    )
    return write_table(id_mapping, f"{output_folder(spark, out_dir)}/staged_mapping")


def catalog_mapping_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new programs and series to the published mapping."""
    out_dir = output_folder(spark, out_dir)
    published, fresh = _prepare_published_and_fresh(Tables(spark, data_dir), out_dir)
    return refresh.append_to_table(published, fresh, out_dir)


def catalog_mapping_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: Search | None = None,
) -> DataFrame:
    """Append new content, search for the missing ids, and publish the mapping and its replica."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    published, fresh = _prepare_published_and_fresh(tables, out_dir)
    destinations = [published, VersionedTable(spark, f"{out_dir}/replica_mapping")]
    search = search or RecordedSearch(tables["search_results"])
    run_id = f"after_version_{published.latest()}"
    return refresh.refresh_mapping(
        published.read(), fresh, search, destinations, out_dir, run_id
    )


def catalog_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the id coverage a refresh would achieve, before and after searching."""
    return refresh.compute_id_coverage(build_refreshed_mapping(Tables(spark, data_dir)))


def catalog_id_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ids in a refreshed mapping by row count."""
    return refresh.rank_ids_by_frequency(
        build_refreshed_mapping(Tables(spark, data_dir))
    )


def _load_evidence(tables: Tables) -> mapping.LinkEvidence:
    return mapping.LinkEvidence.gather(
        tables["titles"], tables["people"], tables["id_claims"]
    )


def _load_evidence_and_overrides(
    tables: Tables,
) -> list[mapping.LinkEvidence | Checkpoint]:
    def load_overrides() -> Checkpoint:
        return checkpoint(
            mapping.read_overrides(
                get_latest_files(deliveries(tables["landing_files"], "overrides"))
            )
        )

    return run_concurrently(
        tables.spark, lambda: _load_evidence(tables), load_overrides
    )


def _prepare_published_and_fresh(
    tables: Tables, out_dir: str
) -> tuple[VersionedTable, Checkpoint]:
    published = VersionedTable(tables.spark, f"{out_dir}/published_mapping")
    programs = tables["programs"]
    mapping_inputs = _load_evidence_and_overrides(tables)

    def bootstrap_if_missing() -> None:
        if not published.exists():
            initial_programs = programs.filter(
                f"added_at < TIMESTAMP_NTZ '{FIRST_PUBLISHED_DATE}'"
            )
            published.replace(
                mapping.build_id_mapping(initial_programs, *mapping_inputs)
            )

    fresh, _ = run_concurrently(
        tables.spark,
        lambda: checkpoint(mapping.build_id_mapping(programs, *mapping_inputs)),
        bootstrap_if_missing,
    )
    return published, fresh


def build_refreshed_mapping(tables: Tables) -> DataFrame:
    """Build the mapping that an initial refresh would publish."""
    published, fresh = _prepare_published_and_fresh(tables, output_folder(tables.spark))
    merged, _ = refresh.append_new(published.read(), fresh)
    return refresh.search_missing_ids(merged, RecordedSearch(tables["search_results"]))

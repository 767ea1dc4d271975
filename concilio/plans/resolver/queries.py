"""Resolver queries over a directory of tables.

A ``provider`` is a callable that takes a prompt. If none is given, recorded calls are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.brands.feed import FEED_NAME_COLUMNS
from concilio.plans.brands.matching import THRESHOLD, match_brands
from concilio.plans.brands.queries import build_match_table
from concilio.plans.brands.review import review_table
from concilio.plans.resolver import edition, enrichment, replies, requests
from concilio.plans.resolver.enrichment import CONFIDENCE_THRESHOLD
from concilio.plans.resolver.requests import BATCH_SIZE, INSTRUCTIONS
from concilio.services.calls import LiveService, Provider, RecordedService, Service
from concilio.sources.landing import get_latest_files, deliveries
from concilio.sources.sinks import write_table
from concilio.sources.tables import Tables
from concilio.workspace import output_folder

CALLS_PER_MINUTE, ATTEMPTS = 8, 6


def resolver_request_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = BATCH_SIZE,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
) -> DataFrame:
    """Assign case IDs to the unmatched brands and write one request per batch."""
    matches = build_match_table(Tables(spark, data_dir))
    return requests.write_requests(
        matches, output_folder(spark, out_dir), batch_size, instructions, examples
    )


def resolver_reply_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the answers from the resolver's replies, including JSON embedded in other text."""
    return replies.parse_reply_items(
        _build_resolver_service(Tables(spark, data_dir)).calls()
    )


def resolver_retry_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | None = None,
) -> DataFrame:
    """Return the retry outcome of each batch. If a ``provider`` is given, resubmit the recorded batches to it."""
    tables = Tables(spark, data_dir)
    service = _build_resolver_service(tables, provider, output_folder(spark, out_dir))
    service.ask(_build_resolver_service(tables).calls(), replies.with_verdict)
    return replies.get_batch_outcomes(service).drop("request")


def resolver_case_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest answer for each brand and advertiser pair submitted to the resolver."""
    return replies.get_latest_answers(_build_resolver_service(Tables(spark, data_dir)))


def brand_enrich_unmatched(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | None = None,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
    batch_size: int = BATCH_SIZE,
    calls_per_minute: int = CALLS_PER_MINUTE,
    cutoff: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Enrich the match table with resolver answers and flag low-confidence answers for review."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    matches = match_brands(tables["ad_brands"], tables["brand_master"])
    service = _build_resolver_service(
        tables, provider, out_dir, instructions, examples, calls_per_minute
    )
    return enrichment.write_enriched(
        matches, service, out_dir, batch_size, cutoff
    ).select(
        "brand_key",
        "feed_brand",
        "feed_advertiser",
        "n",
        "decision",
        *replies.ANSWER_COLUMNS,
        "method",
        "needs_review",
    )


def brand_enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the brands that were resolved automatically and those that need manual review."""
    tables = Tables(spark, data_dir)
    return enrichment.enrichment_summary(
        enrichment.enrich_unmatched(
            build_match_table(tables), _build_resolver_service(tables)
        )
    )


def brand_resolve_suggestions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | None = None,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
    batch_size: int = BATCH_SIZE,
    calls_per_minute: int = CALLS_PER_MINUTE,
    attempts: int = ATTEMPTS,
) -> DataFrame:
    """Evaluate the review table's suggestions with the resolver."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    review = review_table(tables["ad_brands"], build_match_table(tables))
    service = _build_resolver_service(
        tables, provider, out_dir, instructions, examples, calls_per_minute, attempts
    )
    return enrichment.resolve_suggestions(review, service, out_dir, batch_size)


def brand_master_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | None = None,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
    batch_size: int = BATCH_SIZE,
    calls_per_minute: int = CALLS_PER_MINUTE,
    threshold: float = THRESHOLD,
    cutoff: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Write the next brand master version, adding sheet rows, accepted fuzzy matches and high-confidence answers."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    sheet_files = get_latest_files(deliveries(tables["landing_files"], "brand_sheets"))
    service = _build_resolver_service(
        tables, provider, out_dir, instructions, examples, calls_per_minute
    )
    merged_master = edition.append_sheets(tables["brand_master"], sheet_files, out_dir)
    matches = match_brands(
        tables["ad_brands"], merged_master, threshold, descriptions=FEED_NAME_COLUMNS
    )
    enriched_matches = enrichment.enrich_unmatched(matches, service, batch_size, cutoff)
    return write_table(
        edition.build_next_edition(merged_master, enriched_matches),
        f"{out_dir}/next_master",
    ).drop("row_id")


def _build_resolver_service(
    tables: Tables,
    provider: Provider | None = None,
    out_dir: str | None = None,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
    calls_per_minute: int = CALLS_PER_MINUTE,
    attempts: int = ATTEMPTS,
) -> Service:
    if provider is None:
        return RecordedService(tables["service_calls"], "resolver", attempts)
    wrapped_provider = requests.wrap_with_prompt(provider, instructions, examples)
    return LiveService(
        tables.spark,
        wrapped_provider,
        f"{out_dir}/resolver_calls",
        calls_per_minute,
        attempts,
    )

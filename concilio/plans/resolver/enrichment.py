"""Enrich the match table and the review table with resolver answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from concilio.operators.lookup import equi_join
from concilio.plans.brands.matching import TO_REVIEW
from concilio.plans.resolver.replies import get_latest_answers, with_verdict
from concilio.plans.resolver.requests import (
    BATCH_SIZE,
    CASE_NAME_COLUMNS,
    batch_cases,
    build_batch_requests,
    get_unmatched_cases,
)
from concilio.services.calls import Service
from concilio.sources.sinks import write_table

# Answers below this confidence are flagged for manual review.
CONFIDENCE_THRESHOLD = 0.75
METHOD = "ia_web_search"

_CASE_TO_FEED_COLUMNS = {"brand_raw": "feed_brand", "advertiser_raw": "feed_advertiser"}


def submit_pending_cases(
    cases: DataFrame, service: Service, batch_size: int = BATCH_SIZE
) -> None:
    """Submit the distinct cases that are not yet in a successful batch. No-op unless the service is live."""
    if service.is_live:
        key_cols = cases.columns
        answered = get_latest_answers(service, key_cols).filter("outcome = 'ok'")
        pending = equi_join(
            cases.distinct(), answered, key_cols, "left_anti", null_safe=True
        )
        service.ask(
            build_batch_requests(batch_cases(pending, key_cols, batch_size)),
            with_verdict,
        )


def enrich_unmatched(
    matches: DataFrame,
    service: Service,
    batch_size: int = BATCH_SIZE,
    cutoff: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Join the resolver's answer for each unmatched brand to the match table and add a ``needs_review`` flag."""
    submit_pending_cases(
        get_unmatched_cases(matches).select(*CASE_NAME_COLUMNS), service, batch_size
    )
    answers = (
        get_latest_answers(service)
        .withColumnsRenamed(_CASE_TO_FEED_COLUMNS)
        .withColumn("decision", lit(TO_REVIEW))
    )
    return equi_join(
        matches, answers, [*_CASE_TO_FEED_COLUMNS.values(), "decision"], null_safe=True
    ).selectExpr(
        *matches.columns,
        "coalesce(ai_brand, '') AS ai_brand",
        "coalesce(ai_advertiser, '') AS ai_advertiser",
        "coalesce(confidence, 0D) AS confidence",
        "coalesce(reason, '') AS reason",
        "coalesce(sources, '') AS sources",
        f"IF(outcome = 'ok' AND ai_brand IS NOT NULL, '{METHOD}', '') AS method",
        f"decision = '{TO_REVIEW}' AND coalesce(confidence, 0D) < {cutoff}D AS needs_review",
    )


def enrichment_summary(
    enriched_matches: DataFrame, cutoff: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return a single row with counts of unmatched, processed, high-confidence and needs-review brands."""
    return enriched_matches.selectExpr(
        f"count_if(decision = '{TO_REVIEW}') AS unmatched",
        f"count_if(method = '{METHOD}') AS processed",
        f"count_if(method = '{METHOD}' AND confidence >= {cutoff}D) AS high_confidence",
        "count_if(needs_review) AS needs_review",
    ).selectExpr("*", "try_divide(high_confidence, processed) AS high_share")


def write_enriched(
    matches: DataFrame,
    service: Service,
    out_dir: str,
    batch_size: int = BATCH_SIZE,
    cutoff: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Write the enriched match table and its summary, and return the enriched table."""
    enriched_matches = write_table(
        enrich_unmatched(matches, service, batch_size, cutoff),
        f"{out_dir}/enriched_matches",
    )
    write_table(
        enrichment_summary(enriched_matches, cutoff), f"{out_dir}/enrichment_summary"
    )
    return enriched_matches


def resolve_suggestions(
    review: DataFrame, service: Service, out_dir: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write the review table with the resolver's answer for each suggestion, filling nulls with '' or 0."""
    cases = review.selectExpr(
        "feed_brand AS brand_raw", "feed_advertiser AS advertiser_raw", "suggestion"
    )
    submit_pending_cases(cases, service, batch_size)
    # Recorded requests have no suggestion field, so exclude it from the join key when replaying.
    key_cols = cases.columns if service.is_live else CASE_NAME_COLUMNS
    answers = get_latest_answers(service, key_cols).withColumnsRenamed(
        _CASE_TO_FEED_COLUMNS
    )
    resolved = equi_join(
        review,
        answers,
        [_CASE_TO_FEED_COLUMNS.get(name, name) for name in key_cols],
        null_safe=True,
    ).select(
        "feed_advertiser",
        "feed_brand",
        "suggestion",
        "ai_advertiser",
        "ai_brand",
        "confidence",
        "reason",
    )
    return write_table(
        resolved.fillna("").fillna(0.0), f"{out_dir}/resolved_suggestions"
    )

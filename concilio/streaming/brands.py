"""Incrementally update the brand match table as feed lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.functions.names import match_key
from concilio.plans.brands.feed import (
    ADVERTISER_NAME,
    FEED_NAME_COLUMNS,
    count_distinct_lines,
    has_placeholder_name,
)
from concilio.plans.brands.matching import PreparedMaster, match_variants
from concilio.sources.versioned import UpsertTable
from concilio.sources.warehouse import empty_table
from concilio.streaming.runner import StreamJob
from concilio.workspace import checkpoint

# Columns stored from the earliest feed line seen so far for each brand.
FIRST_LINE_COLUMNS = ("row_id", "advertiser_key")

_BRAND_COLUMNS = ("brand_key", "n", *FIRST_LINE_COLUMNS)
_MATCH_COLUMNS = (
    "match_scope",
    "match_type",
    "score",
    "clean_brand",
    "master_advertiser",
    "decision",
)
_SCHEMA = """
    brand_key string, n bigint, row_id bigint, advertiser_key string, match_scope string, match_type string,
    score int, clean_brand string, master_advertiser string, decision string"""


def build_brand_matching_job(
    feed: DataFrame, master: DataFrame, out_dir: str
) -> StreamJob:
    """Build a job that updates line counts per brand and matches new brands against the master, prepared once.

    A brand is only rematched when an earlier line arrives with a different advertiser.
    """
    table = UpsertTable(master.sparkSession, f"{out_dir}/brand_matches", ["brand_key"])
    prepared_master = PreparedMaster.of(master)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_columns = {
            "brand_key": match_key("feed_brand"),
            "advertiser_key": match_key(expr(ADVERTISER_NAME)),
        }
        variants_df = (
            count_distinct_lines(batch_df, [*FEED_NAME_COLUMNS, "advertiser"])
            .withColumns(key_columns)
            .filter(~has_placeholder_name())
        )
        batch_brands = checkpoint(_aggregate_by_brand(variants_df))
        existing_df = (
            table.before(batch_id, batch_brands)
            if batch_id
            else empty_table(table.spark, _SCHEMA)
        )
        previous_matches_df = existing_df.select(
            "brand_key", "advertiser_key", *_MATCH_COLUMNS
        )
        merged_brands = checkpoint(
            _aggregate_by_brand(
                batch_brands.frame.union(existing_df.select(*_BRAND_COLUMNS))
            )
            .join(previous_matches_df, ["brand_key", "advertiser_key"], "left")
            .select(*_BRAND_COLUMNS, *_MATCH_COLUMNS),
            due="count_if(decision IS NULL)",
        )
        updates_df = merged_brands.frame.filter("decision IS NOT NULL")
        if merged_brands.measures["due"]:
            matched_df = match_variants(
                merged_brands.frame.filter("decision IS NULL").select(*_BRAND_COLUMNS),
                prepared_master,
            )
            updates_df = updates_df.union(matched_df.select(*updates_df.columns))
        table.upsert(updates_df, batch_id)

    return StreamJob(feed, process_batch, table, _SCHEMA)


def _aggregate_by_brand(rows: DataFrame) -> DataFrame:
    agg_exprs = (
        "sum(n) AS n",
        "min(row_id) AS row_id",
        "min_by(advertiser_key, row_id) AS advertiser_key",
    )
    return rows.groupBy("brand_key").agg(*map(expr, agg_exprs))

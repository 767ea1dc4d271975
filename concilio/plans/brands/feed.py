"""Placeholder detection, name keys and brand deduplication for the advertising feed.

Rows are reduced to distinct spellings before any key is computed, so the expensive text processing scales
with the number of names rather than the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from concilio.functions.names import (
    NARROW_PLACEHOLDER_PATTERN,
    cluster_key,
    has_placeholder,
    match_key,
    name_hint,
)
from concilio.functions.text import quoted, strip
from concilio.operators.aggregates import value_counts
from concilio.operators.columns import with_defaults
from concilio.operators.scoring import (
    shared_tokens,
    token_jaccard,
    with_indel_score,
    with_token_set_score,
)
from concilio.sources.warehouse import Connection, WarehouseTable, tagged

# Columns that describe a row's brand, in match table order.
DESCRIPTION_COLUMNS = (
    "feed_advertiser",
    "feed_brand",
    "brand_id",
    "raw_brand",
    "brand",
    "legal_name",
    "advertiser_id",
    "advertiser",
)
# The subset required downstream: the raw names from the monitoring feed.
FEED_NAME_COLUMNS = ("feed_advertiser", "feed_brand")
_NUMERIC_COLUMNS = ("brand_id", "advertiser_id")

# Use the warehouse's advertiser name, falling back to the feed's when it is null or empty.
ADVERTISER_NAME = "IF(advertiser != '', advertiser, feed_advertiser)"

ADVERTISER_BRANDS_SQL = "SELECT DISTINCT advertiser, brand FROM {feed}"


def conform_feed(feed: DataFrame) -> DataFrame:
    """Add any missing description columns, as null if numeric and as an empty string otherwise."""
    missing_columns = [name for name in DESCRIPTION_COLUMNS if name not in feed.columns]
    return with_defaults(
        feed,
        {
            name: expr("double(NULL)" if name in _NUMERIC_COLUMNS else "''")
            for name in missing_columns
        },
    )


def has_placeholder_name() -> Column:
    """Return whether a row is excluded from matching because its brand or advertiser is a placeholder."""
    return has_placeholder("feed_brand", "advertiser")


def is_unclassified() -> Column:
    """Return whether a row needs review because one of its brand columns is a placeholder."""
    return has_placeholder("feed_brand", "brand", "raw_brand")


def flag_placeholders(feed: DataFrame) -> DataFrame:
    """Flag whether each row is dropped by alias matching, dropped by standardization, or pooled for review."""
    return feed.select(
        "row_id",
        has_placeholder("feed_brand", pattern=NARROW_PLACEHOLDER_PATTERN).alias(
            "narrow_drop"
        ),
        has_placeholder_name().alias("broad_drop"),
        is_unclassified().alias("pooled"),
    )


def build_name_keys(feed: DataFrame) -> DataFrame:
    """Return each distinct brand spelling with its row count, match key and cluster key."""
    return value_counts(feed, "feed_brand").withColumns(
        {"match_key": match_key("feed_brand"), "cluster_key": cluster_key("feed_brand")}
    )


def build_name_hints(feed: DataFrame) -> DataFrame:
    """Return each distinct brand or advertiser name in the feed with its hint."""
    return (
        feed.selectExpr("explode(array(feed_brand, feed_advertiser)) AS raw_name")
        .filter("raw_name IS NOT NULL")
        .distinct()
        .withColumn("hint", name_hint("raw_name"))
    )


def score_brand_pairs(feed: DataFrame) -> DataFrame:
    """Compute all similarity metrics for each distinct pair of feed and warehouse brand keys."""
    key_pairs = (
        feed.select("feed_brand", "raw_brand")
        .distinct()
        .select(
            match_key("feed_brand").alias("key_a"),
            match_key("raw_brand").alias("key_b"),
        )
        .distinct()
    )
    scored_pairs = with_indel_score(
        key_pairs, "key_a", "key_b", "indel_score"
    ).withColumns(
        {
            "shared_tokens": shared_tokens("key_a", "key_b"),
            "jaccard": token_jaccard("key_a", "key_b"),
        }
    )
    return with_token_set_score(scored_pairs, "key_a", "key_b", "token_set_score")


def count_distinct_lines(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group by ``columns`` and return each group's row count ``n`` and lowest ``row_id``."""
    return (
        conform_feed(feed)
        .groupBy(*columns)
        .agg(expr("count(*) AS n"), expr("min(row_id) AS row_id"))
    )


def deduplicate_variants(
    feed: DataFrame, descriptions: Sequence[str] = DESCRIPTION_COLUMNS
) -> DataFrame:
    """Deduplicate non-placeholder rows on ``brand_key``, with each description's first non-null value and count ``n``.

    NaN is treated as null. ``advertiser_key`` is derived from the brand's first row only.
    """

    def first_non_null(name: str) -> Column:
        condition = f"{name} IS NOT NULL" + (
            f" AND NOT isnan({name})" if name in _NUMERIC_COLUMNS else ""
        )
        return expr(f"min_by({name}, IF({condition}, row_id, NULL)) AS {name}")

    return (
        count_distinct_lines(
            feed, sorted({*descriptions, *FEED_NAME_COLUMNS, "advertiser"})
        )
        .withColumn("brand_key", match_key("feed_brand"))
        .filter(~has_placeholder_name())
        .groupBy("brand_key")
        .agg(
            *map(first_non_null, descriptions),
            expr("sum(n) AS n"),
            expr(f"min_by({ADVERTISER_NAME}, row_id) AS advertiser_key"),
        )
        .withColumn("advertiser_key", match_key("advertiser_key"))
    )


def deduplicate_spellings(
    feed: DataFrame, brand_column: str = "feed_brand"
) -> DataFrame:
    """Deduplicate ``brand_column`` on ``brand_key``, with the first spelling as ``raw_brand`` and row count ``n``."""
    return (
        feed.groupBy(expr(f"{quoted(brand_column)} AS spelling"))
        .agg(expr("count(*) AS n"), expr("min(row_id) AS first_row"))
        .withColumn("brand_key", match_key("spelling"))
        .filter(~has_placeholder("spelling", pattern=NARROW_PLACEHOLDER_PATTERN))
        .groupBy("brand_key")
        .agg(
            strip(expr("coalesce(min_by(spelling, first_row), '')")).alias("raw_brand"),
            expr("sum(n) AS n"),
        )
    )


def extract_advertiser_brands(
    spark: SparkSession,
    source: Connection,
    feed_table: str,
    target: WarehouseTable,
    tags: Mapping[str, str],
    as_query: bool = True,
) -> DataFrame:
    """Overwrite ``target`` with the feed's distinct advertiser and brand pairs and return the written table.

    ``as_query`` pushes deduplication down to the source; otherwise Spark scans the whole table.
    """
    with tagged(spark, tags):
        if as_query:
            pairs = source.query(spark, ADVERTISER_BRANDS_SQL, feed=feed_table)
        else:
            pairs = (
                source.table(feed_table)
                .read(spark)
                .select("advertiser", "brand")
                .distinct()
            )
        return target.replace(pairs)

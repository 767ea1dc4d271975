"""Prepare unmatched and unclassified brands for manual review by the master list's maintainers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, desc, explode, expr, lit

from concilio.functions.names import cluster_key
from concilio.functions.text import first_non_blank, title_case, sorted_distinct_words
from concilio.operators.aggregates import first_per_key
from concilio.operators.clustering import cluster_similar_names
from concilio.operators.columns import with_pushdown_barrier
from concilio.operators.lookup import join_lookup
from concilio.operators.ordering import take_top_n
from concilio.operators.signatures import MinHash
from concilio.operators.token_join import token_set_join, find_token_set_pairs
from concilio.plans.brands.feed import (
    FEED_NAME_COLUMNS,
    conform_feed,
    count_distinct_lines,
    is_unclassified,
)
from concilio.plans.brands.matching import THRESHOLD, unmatched
from concilio.sources.sinks import write_table
from concilio.workspace import Checkpoint, checkpoint

# Tokens from placeholder names, which are uninformative in a cluster label.
LABEL_STOP_WORDS = (
    "NOT",
    "CLASSIFIED",
    "UNCLASSIFIED",
    "SIN",
    "CLASIFICAR",
    "NO",
    "SET",
    "UNDEFINED",
    "N",
    "A",
    "NA",
)

# Names with a string similarity score of 90 typically have a character-bigram Jaccard index of at least 0.54.
# This LSH banding finds such a pair with a probability of at least 95%.
STRICT_MINHASH = MinHash(bands=36, rows=4)
# Looser banding for lower-similarity pairs.
LOOSE_MINHASH = MinHash(bands=48, rows=3)
NEAR_MISS_THRESHOLD = 75


def build_review_queue(matches: DataFrame, size: int = 50) -> DataFrame:
    """Return the top ``size`` unmatched brands by ad line count."""
    brands = unmatched(matches).select(
        "brand_key", "feed_brand", "feed_advertiser", "n"
    )
    queue = take_top_n(brands, [desc("n"), "brand_key"], size, "queue_position")
    return queue.select("queue_position", *brands.columns)


def build_review_pool(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Union unmatched brands, weighted by line count, with unclassified lines, and add ``cluster_key``."""
    return _combine_review_rows(
        conform_feed(feed).filter(is_unclassified()).withColumn("n", lit(1)), matches
    )


def build_compact_pool(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the review pool with unclassified lines deduplicated to the first occurrence, weighted by count."""
    lines = count_distinct_lines(feed, [*FEED_NAME_COLUMNS, "raw_brand", "brand"])
    return _combine_review_rows(
        with_pushdown_barrier(lines, "unclassified", is_unclassified()).filter(
            "unclassified"
        ),
        matches,
    )


def _combine_review_rows(unclassified: DataFrame, matches: DataFrame) -> DataFrame:
    brands = unmatched(matches).selectExpr(
        "'nuevo_revisar' AS origin",
        "brand_key",
        "bigint(NULL) AS row_id",
        *FEED_NAME_COLUMNS,
        "n AS weight",
    )
    lines = unclassified.withColumn(
        "feed_brand", first_non_blank("feed_brand", "raw_brand", "brand")
    ).selectExpr("'not_classified'", "NULL", "row_id", *FEED_NAME_COLUMNS, "n")
    return (
        brands.union(lines)
        .withColumn("cluster_key", cluster_key("feed_brand"))
        .filter("cluster_key != ''")
    )


def cluster_names(pool: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cluster the pool and return each ``cluster_key`` with its first spelling, weight and ``leader_key``."""
    names = pool.groupBy(expr("cluster_key AS name")).agg(
        expr("min_by(feed_brand, struct(row_id, brand_key)) AS raw_brand"),
        expr("sum(weight) AS weight"),
    )
    clustered = cluster_similar_names(names, threshold)
    return clustered.selectExpr(
        "name AS cluster_key", "raw_brand", "weight", "leader AS leader_key"
    )


def label_clusters(
    members: DataFrame, min_share: float = 0.6, max_tokens: int = 3
) -> DataFrame:
    """Return each cluster's ``suggestion`` (its leader's spelling) and a ``label`` built from its common tokens.

    The label uses the tokens shared by all members. If there are none, it uses the top ``max_tokens`` by weight
    among tokens shared by at least ``min_share`` of the members. If no token qualifies, it is the suggestion.
    """
    return _build_labelled_clusters(members, min_share, max_tokens).frame


def _build_labelled_clusters(
    members: DataFrame, min_share: float, max_tokens: int
) -> Checkpoint:
    clusters = checkpoint(
        members.groupBy("leader_key").agg(
            expr("count(*) AS members"),
            expr("sum(weight) AS weight"),
            expr("max(IF(cluster_key = leader_key, raw_brand, NULL)) AS spelling"),
        )
    )
    candidate_tokens = array_except(
        sorted_distinct_words("cluster_key"), lit(list(LABEL_STOP_WORDS))
    )
    # Collect only tokens shared by most members, so each array stays about as long as a single name.
    common_tokens = (
        members.select("leader_key", "weight", explode(candidate_tokens).alias("word"))
        .groupBy("leader_key", "word")
        .agg(expr("count(*) AS holders"), expr("-sum(weight) AS lightness"))
        .join(
            clusters.hint(clusters.frame.select("leader_key", "members")), "leader_key"
        )
        .filter(f"holders / members >= {min(min_share, 1)}D")
        .groupBy("leader_key")
        .agg(
            expr("collect_list(IF(holders = members, word, NULL)) AS universal"),
            expr(
                f"slice(sort_array(collect_list(struct(lightness, word))), 1, {max_tokens}).word AS heaviest"
            ),
        )
    )
    label_sql = (
        "array_join(sort_array(IF(size(universal) > 0, universal, heaviest)), ' ')"
    )
    labelled = clusters.frame.join(common_tokens, "leader_key", "left").select(
        "leader_key",
        "members",
        "weight",
        title_case(expr(f"coalesce(nullif({label_sql}, ''), spelling)")).alias("label"),
        title_case("spelling").alias("suggestion"),
    )
    return clusters.part(labelled)


def review_table(
    feed: DataFrame,
    matches: DataFrame,
    threshold: float = THRESHOLD,
    min_share: float = 0.6,
    max_tokens: int = 3,
) -> DataFrame:
    """Return each advertiser and brand spelling in the review pool with its cluster's label and suggestion."""
    pool = checkpoint(build_compact_pool(feed, matches)).frame
    members = cluster_names(pool, threshold)
    labelled = _build_labelled_clusters(members, min_share, max_tokens)
    member_labels = join_lookup(
        members.drop("weight"), labelled, ["leader_key"]
    ).select("cluster_key", "label", "suggestion")
    spellings = pool.select(*FEED_NAME_COLUMNS, "cluster_key").distinct()
    return join_lookup(spellings, member_labels, ["cluster_key"]).select(
        *FEED_NAME_COLUMNS, "label", "suggestion"
    )


def write_review_table(
    feed: DataFrame,
    matches: DataFrame,
    out_dir: str,
    threshold: float = THRESHOLD,
    min_share: float = 0.6,
    max_tokens: int = 3,
) -> DataFrame:
    """Write the review table, sorted so that each cluster's spellings are adjacent."""
    table = review_table(feed, matches, threshold, min_share, max_tokens)
    return write_table(
        table.orderBy("suggestion", "feed_brand", "feed_advertiser"),
        f"{out_dir}/review_table",
    )


def find_similar_brands(
    feed: DataFrame, threshold: float = THRESHOLD, minhash: MinHash | None = None
) -> DataFrame:
    """Find pairs of similar cluster keys across the feed. The search is exhaustive unless ``minhash`` is given."""
    names = (
        feed.select("feed_brand")
        .distinct()
        .select(cluster_key("feed_brand").alias("name"))
    )
    return find_token_set_pairs(names, threshold, minhash).toDF(
        "key_a", "key_b", "score"
    )


def find_near_misses(
    alias_matches: DataFrame,
    known_aliases: Checkpoint,
    min_score: float = NEAR_MISS_THRESHOLD,
) -> DataFrame:
    """Find the closest alias scoring at least ``min_score`` for each unmatched brand, using approximate search."""
    brands = alias_matches.filter("match_type = 'none' AND brand_key != ''").select(
        "brand_key", "n"
    )
    candidates = token_set_join(
        brands.selectExpr("brand_key AS name"),
        known_aliases.frame.selectExpr("alias_key AS name"),
        min_score,
        minhash=LOOSE_MINHASH,
    )
    closest = first_per_key(candidates, ["left_name"], ["-score", "right_name"])
    return brands.join(
        closest.toDF("brand_key", "nearest_key", "near_score"), "brand_key", "left"
    )

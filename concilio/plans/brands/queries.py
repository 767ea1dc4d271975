"""Brand queries over a directory of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.brands import feed, fixpoint, master, matching, review, spend
from concilio.plans.brands.matching import THRESHOLD
from concilio.plans.rates.queries import load_recorded_history
from concilio.sources.landing import get_latest_files, deliveries
from concilio.sources.sinks import write_table
from concilio.sources.tables import Tables
from concilio.sources.warehouse import Connection
from concilio.workspace import (
    Checkpoint,
    checkpoint,
    checkpoint_all,
    run_concurrently,
    output_folder,
)


def advertiser_brand_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the warehouse's distinct advertiser and brand pairs."""
    source = Connection("parquet", {"path": data_dir})
    target = Connection("parquet", {"path": output_folder(spark, out_dir)}).table(
        "advertiser_brands"
    )
    tags = {"job": "advertiser_brand_extract", **(tags or {})}
    return feed.extract_advertiser_brands(
        spark, source, "ad_brands.parquet", target, tags
    )


def brand_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match key and cluster key for each brand spelling."""
    return feed.build_name_keys(Tables(spark, data_dir)["ad_brands"])


def brand_name_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolver hint for each brand and advertiser name."""
    return feed.build_name_hints(Tables(spark, data_dir)["ad_brands"])


def brand_placeholder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ad lines that contain a placeholder instead of a name."""
    return feed.flag_placeholders(Tables(spark, data_dir)["ad_brands"])


def brand_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity between the feed and warehouse spellings of each brand."""
    return feed.score_brand_pairs(Tables(spark, data_dir)["ad_brands"])


def brand_variant_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one row per brand key."""
    return feed.deduplicate_variants(Tables(spark, data_dir)["ad_brands"])


def brand_sheet_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Import manually maintained sheets into the master schema and report those that do not conform."""
    sheets = get_latest_files(
        deliveries(Tables(spark, data_dir)["landing_files"], "brand_sheets")
    )
    return master.import_sheets(sheets, output_folder(spark, out_dir))


def brand_master_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the master by alias, clean brand and advertiser."""
    return master.build_master_index(Tables(spark, data_dir)["brand_master"])


def brand_master_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master rows that are silently shadowed by an earlier, conflicting row with the same alias."""
    return master.find_alias_conflicts(Tables(spark, data_dir)["brand_master"])


def brand_fuzzy_match(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the best fuzzy match for each name with no exact match, and whether it passes the guard."""
    tables = Tables(spark, data_dir)
    variants = feed.deduplicate_variants(tables["ad_brands"], descriptions=[])
    return matching.find_best_fuzzy_matches(
        checkpoint(variants).frame,
        matching.PreparedMaster.of(tables["brand_master"]),
        threshold,
    )


def brand_standardize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    guard: bool = True,
) -> DataFrame:
    """Match the feed to the master, by brand and then by advertiser, and flag the new spellings."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return matching.standardize(
        tables["ad_brands"], tables["brand_master"], out_dir, threshold, guard
    )


def brand_flag_new_aliases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alias_col: str = "feed_brand",
) -> DataFrame:
    """Write the master with the fuzzy-matched spellings added and flagged."""
    tables = Tables(spark, data_dir)
    matches = matching.match_brands(
        tables["ad_brands"], tables["brand_master"], descriptions=[alias_col]
    )
    flagged = master.flag_new_aliases(tables["brand_master"], matches, alias_col)
    return write_table(flagged, f"{output_folder(spark, out_dir)}/flagged_master")


def brand_alias_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    brand_column: str = "feed_brand",
    threshold: float = THRESHOLD,
    learn_mode: str | None = "fuzzy_only",
) -> DataFrame:
    """Match a name column against the master's aliases and learn the accepted spellings as new aliases."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return matching.match_and_learn(
        tables["ad_brands"],
        tables["brand_master"],
        out_dir,
        brand_column,
        threshold,
        learn_mode,
    )


def brand_learn_aliases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    modes: Sequence[str] = tuple(master.LEARN_MODES),
) -> DataFrame:
    """Write the updated master for each selected learning mode, partitioned by mode."""
    matches, known_aliases = _build_alias_matches(Tables(spark, data_dir))
    updated_masters = master.learn_aliases(known_aliases.frame, matches, modes)
    path = f"{output_folder(spark, out_dir)}/learned_masters"
    return write_table(updated_masters, path, partition_by=["learn_mode"]).select(
        *updated_masters.columns
    )


def brand_alias_fixpoint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn aliases iteratively until convergence and return the lineage of each alias."""
    tables = Tables(spark, data_dir)
    return fixpoint.expand_master(
        tables["ad_brands"], tables["brand_master"], output_folder(spark, out_dir)
    )


def brand_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similar alias for each unmatched brand."""
    return review.find_near_misses(*_build_alias_matches(Tables(spark, data_dir)))


def brand_review_queue(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    """Return the top unmatched brands by ad line count for review."""
    return review.build_review_queue(build_match_table(Tables(spark, data_dir)), size)


def brand_review_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine unmatched brands and unclassified ad lines into a review pool."""
    tables = Tables(spark, data_dir)
    return review.build_review_pool(tables["ad_brands"], build_match_table(tables))


def brand_leader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the names in the review pool, using the most frequent spellings as leaders."""
    tables = Tables(spark, data_dir)
    return review.cluster_names(
        review.build_compact_pool(tables["ad_brands"], build_match_table(tables))
    )


def brand_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a label and a suggested name to each cluster."""
    return review.label_clusters(brand_leader_clusters(spark, data_dir))


def brand_review_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = THRESHOLD,
    min_share: float = 0.6,
    max_tokens: int = 3,
) -> DataFrame:
    """Write each unmatched or unclassified spelling with its cluster's label and suggestion."""
    tables = Tables(spark, data_dir)
    out_dir = output_folder(spark, out_dir)
    return review.write_review_table(
        tables["ad_brands"],
        build_match_table(tables),
        out_dir,
        threshold,
        min_share,
        max_tokens,
    )


def brand_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Find every pair of similar brand names in the feed."""
    return review.find_similar_brands(Tables(spark, data_dir)["ad_brands"], threshold)


def brand_similar_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all similar brand pairs using MinHash, which generates fewer false-positive candidates."""
    return review.find_similar_brands(
        Tables(spark, data_dir)["ad_brands"], minhash=review.STRICT_MINHASH
    )


def ad_lines_standardized(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed with the standardized brand and advertiser on every ad line."""
    tables = Tables(spark, data_dir)
    lines = spend.standardize_lines(tables["ad_brands"], build_match_table(tables))
    written = write_table(lines, f"{output_folder(spark, out_dir)}/ad_lines")
    return written.select("row_id", "brand_key", *spend.STANDARD_COLUMNS)


def ad_spend_by_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate USD spend by standardized advertiser, country and month."""
    tables = Tables(spark, data_dir)
    matches, rates = run_concurrently(
        spark,
        lambda: build_match_table(tables),
        lambda: checkpoint(load_recorded_history(tables)),
    )
    return spend.aggregate_spend_by_advertiser(
        tables["ad_brands"], matches, rates.frame
    )


def build_match_table(tables: Tables) -> DataFrame:
    """Build the match table for downstream steps, excluding the warehouse's description columns."""
    return matching.match_brands(
        tables["ad_brands"], tables["brand_master"], descriptions=feed.FEED_NAME_COLUMNS
    )


def _build_alias_matches(tables: Tables) -> tuple[DataFrame, Checkpoint]:
    spellings, known_aliases = checkpoint_all(
        feed.deduplicate_spellings(tables["ad_brands"]),
        master.get_unique_aliases(tables["brand_master"]),
    )
    return matching.match_aliases(spellings.frame, known_aliases), known_aliases

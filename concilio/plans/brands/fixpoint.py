"""Iterative alias learning: match against newly learned aliases until a fixpoint is reached."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.operators.aggregates import first_per_key
from concilio.operators.token_join import TokenSetSearch, build_token_index
from concilio.plans.brands.feed import deduplicate_variants
from concilio.plans.brands.master import (
    conform_master,
    build_match_candidates,
    append_master_rows,
)
from concilio.plans.brands.matching import THRESHOLD, with_token_overlap_guard
from concilio.sources.sinks import write_table
from concilio.workspace import Checkpoint, checkpoint_all, checkpoint_as_table


def expand_master(
    feed: DataFrame, master: DataFrame, out_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Write the master with all learned aliases appended, and return the lineage of each learned alias."""
    variants, candidates = checkpoint_all(
        deduplicate_variants(feed, ["feed_brand"]).drop("advertiser_key"),
        build_match_candidates(master)
        .filter("match_scope = 'brand'")
        .select("name", "clean_brand", "advertiser"),
    )
    learned = learn_to_fixpoint(variants, candidates, threshold)
    new_aliases = learned.join(variants.hint(), "brand_key").withColumnRenamed(
        "feed_brand", "brand_alias"
    )
    expanded_master = append_master_rows(
        conform_master(master), new_aliases, ["round_no", "brand_key"]
    )
    write_table(expanded_master, f"{out_dir}/grown_master")
    return learned


def learn_to_fixpoint(
    variants: Checkpoint, candidates: Checkpoint, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each brand key learned by iterative matching, with its round number and the key it matched.

    Each round compares only the most recently learned keys (the frontier) with the unmatched names. Each name's best
    match carries over between rounds, because a match rejected by the token overlap guard must still block weaker
    ones. A cluster of near-duplicates is learned in a single round, so its members are never compared with each other.
    """
    known_names = candidates.frame.select("name")
    search = TokenSetSearch(threshold)
    name_index = build_token_index(
        known_names.union(variants.frame.select("brand_key"))
    )
    unmatched_index = name_index.among(candidates, "left_anti")

    best_matches = None
    learned = candidates.part(known_names.limit(0))
    frontier = candidates
    for round_no in count(1):
        similar_pairs = search.pairs(
            name_index.among(frontier), unmatched_index.among(learned, "left_anti")
        )
        new_matches = similar_pairs.join(
            frontier.hint(), expr("left_name = name")
        ).selectExpr(
            "left_name",
            "right_name",
            "score",
            "clean_brand",
            "advertiser",
            f"{round_no} AS round_no",
        )
        combined_matches = (
            new_matches
            if best_matches is None
            else new_matches.unionByName(best_matches.frame.drop("accepted"))
        )
        best_matches = checkpoint_as_table(
            with_token_overlap_guard(
                first_per_key(combined_matches, ["right_name"], ["-score", "left_name"])
            ),
            just_learned=f"count_if(accepted AND round_no = {round_no})",
        )
        accepted = best_matches.frame.filter("accepted").withColumnRenamed(
            "right_name", "name"
        )
        if not best_matches.measures["just_learned"]:
            break
        learned = best_matches.part(accepted.select("name"))
        frontier = best_matches.part(
            accepted.filter(f"round_no = {round_no}").select(*candidates.frame.columns)
        )
    return accepted.selectExpr(
        "name AS brand_key",
        "round_no",
        "left_name AS via_key",
        "int(score) AS score",
        "clean_brand",
        "advertiser",
    )

"""Match feed brands to the master list, using exact matching with a fuzzy fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from concilio.operators.aggregates import first_per_key
from concilio.operators.lookup import join_lookup
from concilio.operators.scoring import shared_tokens, token_jaccard
from concilio.operators.signatures import NameIndex
from concilio.operators.token_join import (
    TokenSetSearch,
    token_set_join,
    build_token_index,
)
from concilio.plans.brands.feed import (
    DESCRIPTION_COLUMNS,
    deduplicate_spellings,
    deduplicate_variants,
)
from concilio.plans.brands.master import (
    NAME_COLUMNS,
    get_unique_aliases,
    flag_new_aliases,
    learn_aliases,
    build_match_candidates,
)
from concilio.sources.sinks import write_tables
from concilio.workspace import Checkpoint, checkpoint, checkpoint_all, run_concurrently

THRESHOLD = 90

# Decision values and match type labels, as used in the team's spreadsheets.
MATCHED, TO_REVIEW = "COINCIDE", "NUEVO/REVISAR"
LABELS = {"exact": "EXACTA", "fuzzy": "FUZZY", "none": "SIN MATCH"}

_DECISION = f"IF(match_type = 'none', '{TO_REVIEW}', '{MATCHED}') AS decision"
_SCOPED_NAME_COLUMNS = ["match_scope", "name"]


@dataclass(frozen=True)
class PreparedMaster:
    """A master's checkpointed ``build_match_candidates`` output and its token index, built once for reuse."""

    candidates: Checkpoint

    @classmethod
    def of(cls, master: DataFrame) -> PreparedMaster:
        return cls(checkpoint(build_match_candidates(master)))

    @cached_property
    def names(self) -> NameIndex:
        return build_token_index(self.candidates.frame, ["match_scope"])


def standardize(
    feed: DataFrame,
    master: DataFrame,
    out_dir: str,
    threshold: float = THRESHOLD,
    guard: bool = True,
) -> DataFrame:
    """Write the match table and the master with new aliases flagged; return the match table."""
    matches = match_brands(feed, master, threshold, guard)
    outputs = {
        "brand_matches": matches,
        "flagged_master": flag_new_aliases(master, matches),
    }
    return write_tables(outputs, out_dir)["brand_matches"]


def match_brands(
    feed: DataFrame,
    master: DataFrame,
    threshold: float = THRESHOLD,
    guard: bool = True,
    descriptions: Sequence[str] = DESCRIPTION_COLUMNS,
) -> DataFrame:
    """Build the match table: one row per feed brand, with its ``descriptions`` and the matched master columns."""
    variants, known = run_concurrently(
        feed.sparkSession,
        lambda: checkpoint(deduplicate_variants(feed, descriptions)),
        lambda: PreparedMaster.of(master),
    )
    return match_variants(variants.frame, known, threshold, guard)


def match_variants(
    variants: DataFrame,
    known: PreparedMaster,
    threshold: float = THRESHOLD,
    guard: bool = True,
) -> DataFrame:
    """Match rows on ``brand_key``, exact then fuzzy, falling back to ``advertiser_key``.

    An advertiser match identifies the brand's owner but not its name, so the brand name columns are left
    blank. With ``guard``, the best fuzzy match is used only if ``find_best_fuzzy_matches`` marks it ``accepted``.
    """
    candidates = known.candidates
    unmatched_variants = variants.selectExpr(
        "'brand' AS match_scope", "brand_key AS name", "brand_key", "advertiser_key"
    ).join(candidates.hint(), _SCOPED_NAME_COLUMNS, "left_anti")
    best_matches = find_best_fuzzy_matches(
        unmatched_variants.drop(*_SCOPED_NAME_COLUMNS), known, threshold
    )
    fuzzy_matches = (
        (best_matches.filter("accepted") if guard else best_matches)
        .withColumnRenamed("winner_key", "name")
        .join(candidates.hint(), _SCOPED_NAME_COLUMNS)
        .selectExpr(
            "match_scope",
            "name_key",
            "'fuzzy' AS match_type",
            "score",
            "name AS matched_key",
            *NAME_COLUMNS,
        )
    )
    exact_matches = candidates.frame.selectExpr(
        "match_scope", "name", "'exact'", "100", "name", *NAME_COLUMNS
    )
    match_lookup = checkpoint(fuzzy_matches.union(exact_matches))

    joined = variants
    for scope in ("brand", "advertiser"):
        scope_matches = match_lookup.frame.filter(f"match_scope = '{scope}'")
        scope_lookup = scope_matches.selectExpr(
            f"name_key AS {scope}_key", f"struct(*) AS by_{scope}"
        )
        joined = join_lookup(joined, match_lookup.part(scope_lookup), [f"{scope}_key"])
    return label_matches(
        joined.selectExpr("*", "coalesce(by_brand, by_advertiser) AS hit").selectExpr(
            *variants.columns,
            "hit.match_scope",
            "coalesce(hit.match_type, 'none') AS match_type",
            "coalesce(hit.score, 0) AS score",
            "IF(by_brand IS NULL, '', hit.brand_alias) AS master_alias",
            "IF(by_brand IS NULL, '', hit.clean_brand) AS clean_brand",
            "IF(hit IS NULL, '', hit.advertiser) AS master_advertiser",
            "by_brand.matched_key AS matched_brand_key",
            "IF(by_brand IS NULL, hit.matched_key, NULL) AS matched_advertiser_key",
        )
    )


def find_best_fuzzy_matches(
    variants: DataFrame, known: PreparedMaster, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the best candidate for each brand or advertiser key with no exact match; ties go to the smallest key."""
    unmatched_names = (
        variants.selectExpr(
            "stack(2, 'brand', brand_key, 'advertiser', advertiser_key) AS (match_scope, name)"
        )
        .filter("name != ''")
        .distinct()
        .join(known.candidates.hint(), _SCOPED_NAME_COLUMNS, "left_anti")
    )
    indexes = run_concurrently(
        unmatched_names.sparkSession,
        lambda: build_token_index(unmatched_names, ["match_scope"]),
        lambda: known.names,
    )
    similar_pairs = TokenSetSearch(threshold).pairs(*indexes)
    return with_token_overlap_guard(
        first_per_key(
            similar_pairs, ["match_scope", "left_name"], ["-score", "right_name"]
        )
    ).selectExpr(
        "match_scope",
        "left_name AS name_key",
        "right_name AS winner_key",
        "int(score) AS score",
        "accepted",
    )


def with_token_overlap_guard(pairs: DataFrame) -> DataFrame:
    """Add ``accepted``: true if the names share at least two tokens or have a Jaccard similarity of at least 0.5.

    A name scores 100 against any longer name that contains it, so the score alone would match 'BANCO' to any bank.
    """
    name_columns = ("left_name", "right_name")
    return pairs.withColumn(
        "accepted",
        (shared_tokens(*name_columns) >= 2) | (token_jaccard(*name_columns) >= 0.5),
    )


def label_matches(matches: DataFrame) -> DataFrame:
    """Add ``new_variant``, ``decision`` and ``label``, derived from the match scope and type."""
    when_clauses = " ".join(
        f"WHEN '{match_type}' THEN '{label}'" for match_type, label in LABELS.items()
    )
    return matches.selectExpr(
        "*",
        "match_scope <=> 'brand' AND match_type = 'fuzzy' AS new_variant",
        _DECISION,
        f"CASE match_type {when_clauses} END AS label",
    )


def unmatched(matches: DataFrame) -> DataFrame:
    """Return rows unmatched by scope, decision or label, ignoring case and padding to allow for manual edits."""
    return matches.filter(
        f"""coalesce(lower(trim(match_scope)), 'none') = 'none'
            OR lower(trim(decision)) = '{TO_REVIEW.lower()}' OR lower(trim(label)) = '{LABELS["none"].lower()}'"""
    )


def match_and_learn(
    feed: DataFrame,
    master: DataFrame,
    out_dir: str,
    brand_column: str = "feed_brand",
    threshold: float = THRESHOLD,
    learn_mode: str | None = "fuzzy_only",
) -> DataFrame:
    """Write the alias matches, sorted for review, and the updated master; return the matches.

    ``learn_mode`` is a key of ``LEARN_MODES``, or None to disable alias learning.
    """
    spellings, known = checkpoint_all(
        deduplicate_spellings(feed, brand_column), get_unique_aliases(master)
    )
    matches = match_aliases(spellings.frame, known, threshold)
    updated_master = (
        learn_aliases(known.frame, matches, [learn_mode]) if learn_mode else known.frame
    )
    outputs = {
        "alias_matches": matches.orderBy(
            "match_type", desc("score"), desc("n"), "brand_key"
        ),
        "updated_master": updated_master.select("alias_key", *NAME_COLUMNS),
    }
    return write_tables(outputs, out_dir)["alias_matches"]


def match_aliases(
    spellings: DataFrame, known: Checkpoint, threshold: float = THRESHOLD
) -> DataFrame:
    """Match ``deduplicate_spellings`` output to ``get_unique_aliases`` only, breaking ties by lowest ``row_id``.

    No token overlap guard is applied. ``near_score`` is null; use ``find_near_misses`` for scores below the threshold.
    """
    candidates = known.frame.selectExpr("alias_key AS name")
    unmatched_names = spellings.selectExpr("brand_key AS name").join(
        known.hint(candidates), "name", "left_anti"
    )
    similar_pairs = token_set_join(unmatched_names, candidates, threshold).join(
        known.hint(), expr("right_name = alias_key")
    )
    fuzzy_matches = first_per_key(
        similar_pairs, ["left_name"], ["-score", "row_id"]
    ).selectExpr(
        "left_name AS brand_key",
        "'fuzzy' AS found_as",
        "int(score) AS score",
        *NAME_COLUMNS,
    )
    match_lookup = checkpoint(
        fuzzy_matches.union(
            known.frame.selectExpr("alias_key", "'exact'", "100", *NAME_COLUMNS)
        )
    )
    return (
        spellings.join(match_lookup.hint(), "brand_key", "left")
        .selectExpr(
            *spellings.columns,
            "coalesce(found_as, 'none') AS match_type",
            "score",
            "int(NULL) AS near_score",
            *(f"IF(found_as IS NULL, '', {name}) AS {name}" for name in NAME_COLUMNS),
        )
        .selectExpr("*", _DECISION)
    )

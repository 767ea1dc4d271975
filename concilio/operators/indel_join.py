"""String similarity joins on the indel score that avoid comparing all pairs.

The longer string of a pair is split evenly into one more segment than the maximum number of edits, so at least one
segment is unchanged. One of the unchanged segments has an index equal to the number of edits before it (Li, Deng,
Wang and Feng 2011, "Pass-Join"). The shorter string therefore only needs to probe one position for each partner
length and each feasible number of preceding deletions on either side. This method is exact. With ``MinHash``, LSH
bands replace the segments, which produces far fewer false-positive candidates but may miss a pair.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, xxhash64

from concilio.operators.aggregates import first_per_key
from concilio.operators.scoring import with_indel_score
from concilio.operators.signatures import (
    SignatureFamilies,
    MinHash,
    NameIndex,
    validate_threshold,
    char_indel_filter,
    join_by_signature_family,
    bigram_indel_filter,
)
from concilio.workspace import Checkpoint, checkpoint, run_concurrently

# With more segments than this, unrelated strings nearly always share one. Such long strings use only their
# length as the signature, which generates each candidate pair once instead of many times.
_MAX_SEGMENTS = 33
# At this threshold, segments are twice as long as at 80, so few strings share one by chance.
_CLOSE_MATCH_SCORE = 90


def indel_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block: Sequence[str] = (),
    minhash: MinHash | None = None,
) -> DataFrame:
    """Return ``left_name``, ``right_name`` and ``score`` for all pairs scoring at or above the threshold.

    Distinct ``name`` values are compared only if their blocking keys, the ``block`` columns, are equal and non-null.
    """
    validate_threshold(threshold)
    return _scored(*_prepare_join_sides(left, right, block), threshold, minhash)


def best_indel_match(
    names: DataFrame,
    candidates: Checkpoint,
    threshold: float,
    minhash: MinHash | None = None,
) -> DataFrame:
    """Return the best candidate's columns and ``score`` for each ``name`` with a match at or above the threshold.

    Candidates must have a distinct ``name`` and a ``tie_order``; the lowest ``tie_order`` breaks score ties.
    Only identical strings score 100, so names with an exact match skip the similarity join.
    """
    validate_threshold(threshold)
    payload_columns = [name for name in candidates.frame.columns if name != "name"]
    keys_df = candidates.frame.select("name")
    exact_df = candidates.frame.join(names, "name", "left_semi").selectExpr(
        "name", *payload_columns, "100D AS score"
    )
    sides = _prepare_join_sides(
        names.join(candidates.hint(keys_df), "name", "left_anti"), keys_df
    )
    pairs_df = (
        _scored(*sides, threshold, minhash)
        if minhash
        else _match_closest_first(*sides, threshold)
    )
    joined_df = pairs_df.join(candidates.hint(), expr("right_name = name"))
    fuzzy_df = joined_df.selectExpr("left_name AS name", *payload_columns, "score")
    return exact_df.union(first_per_key(fuzzy_df, ["name"], ["-score", "tie_order"]))


def _prepare_join_sides(
    left: DataFrame, right: DataFrame, block: Sequence[str] = ()
) -> list[NameIndex]:
    return run_concurrently(
        left.sparkSession,
        lambda: NameIndex.of(left, block),
        lambda: NameIndex.of(right, block),
    )


def _scored(
    left: NameIndex, right: NameIndex, threshold: float, minhash: MinHash | None = None
) -> DataFrame:
    """Score candidate pairs in the task that generates them, so only pairs that meet the threshold are shuffled."""
    candidates_df = (
        _find_candidates_by_lsh(left, right, threshold, minhash)
        if minhash
        else _find_candidates_by_segments(left, right, threshold)
    )
    return (
        with_indel_score(candidates_df, "left_name", "right_name")
        .filter(f"score >= {threshold}D")
        .distinct()
    )


def _match_closest_first(
    left: NameIndex, right: NameIndex, threshold: float
) -> DataFrame:
    """Return pairs that include each left name's best match, widening the search only for names with no close match."""
    if threshold >= _CLOSE_MATCH_SCORE:
        return _scored(left, right, threshold)
    close_matches = checkpoint(_scored(left, right, _CLOSE_MATCH_SCORE))
    unmatched = left.among(
        close_matches.part(close_matches.frame.selectExpr("left_name AS name")),
        "left_anti",
    )
    return close_matches.frame.union(_scored(unmatched, right, threshold))


def _find_candidates_by_lsh(
    left: NameIndex, right: NameIndex, threshold: float, minhash: MinHash
) -> DataFrame:
    index, probes = (
        SignatureFamilies.of_bands(names, minhash, left) for names in (left, right)
    )
    pairs_df = join_by_signature_family(
        index, probes, _candidate_filter_sql(threshold), left.count * minhash.bands
    )
    return pairs_df.selectExpr(
        *(f"a.{name}" for name in left.block),
        "a.name AS left_name",
        "b.name AS right_name",
    )


def _find_candidates_by_segments(
    left: NameIndex, right: NameIndex, threshold: float
) -> DataFrame:
    """Index the segments of both sides and probe each with the other, since either may have the longer string.

    A signature family is identified by the length and the side of the longer string.
    """

    def build_families(
        names: NameIndex,
        df: DataFrame,
        segment_fn: Callable,
        size: str,
        is_left: str,
        count_sql: str,
    ) -> SignatureFamilies:
        signature_count_sql = (
            f"IF({_is_segmented_sql(size, threshold)}, {count_sql}, 1) AS signs"
        )
        return SignatureFamilies(
            names,
            df.selectExpr(
                "*", f"2L * {size} + int({is_left}) AS family", signature_count_sql
            ),
            lambda partitioned_df: segment_fn(partitioned_df, threshold).withColumn(
                "sign", xxhash64("piece", "sign")
            ),
        )

    combined_df = left.all.selectExpr("*", "true AS is_left").unionByName(
        right.all.selectExpr("*", "false AS is_left")
    )
    partner_sizes = f"sequence(size, int(size * {200 - threshold}D / {threshold}D))"
    # For strings of equal length, only the left side needs to probe.
    probe_df = combined_df.withColumn(
        "partner_size", explode(expr(partner_sizes))
    ).filter("is_left OR partner_size > size")
    min_common = _min_common_chars_sql(threshold)
    probe_count_sql = (
        f"greatest(1, (size - {min_common} + 1) * (partner_size - {min_common} + 1))"
    )
    index = build_families(
        left,
        combined_df,
        _build_index_segments,
        "size",
        "is_left",
        f"{_max_edits_sql('size', threshold)} + 1",
    )
    probes = build_families(
        right,
        probe_df,
        _build_probe_segments,
        "partner_size",
        "NOT is_left",
        probe_count_sql,
    )
    estimated_segments = (
        2 * (left.count + right.count)
        + (left.characters + right.characters) * (100 - threshold) / 50
    )
    return join_by_signature_family(
        index, probes, _candidate_filter_sql(threshold), estimated_segments, "is_left"
    ).selectExpr(
        *(f"a.{name}" for name in left.block),
        "IF(is_left, a.name, b.name) AS left_name",
        "IF(is_left, b.name, a.name) AS right_name",
    )


def _candidate_filter_sql(threshold: float) -> str:
    return f"{char_indel_filter(threshold)} AND {bigram_indel_filter(threshold)}"


def _max_edits_sql(size: str, threshold: float) -> str:
    """Return SQL for the maximum edit distance between a string of length ``size`` and a match that is not longer."""
    return f"int({size} * {100 - threshold}D / 50)"


def _min_common_chars_sql(threshold: float) -> str:
    """Return SQL for the minimum number of characters shared by matching strings of ``size`` and ``partner_size``."""
    return f"int(ceil({threshold}D * (size + partner_size) / 200))"


def _is_segmented_sql(size: str, threshold: float) -> str:
    """Return SQL for whether strings of this length are segmented. Below a threshold of 50, segments would be empty."""
    return (
        f"{_max_edits_sql(size, threshold)} < {_MAX_SEGMENTS}"
        if threshold >= 50
        else "false"
    )


def _explode_range_sql(upper_bound: str, size: str, threshold: float) -> str:
    """Return SQL for one row per integer from 0 to ``upper_bound``, or just 0 if this length is not segmented."""
    return f"explode(sequence(0, IF({_is_segmented_sql(size, threshold)}, {upper_bound}, 0)))"


def _segment_text_sql(size: str, threshold: float, offset: str = "0") -> str:
    """Return SQL for the substring at segment index ``piece`` of a string of this length, shifted by ``offset``."""
    start, end = (
        f"int({segment} * {size} / ({_max_edits_sql(size, threshold)} + 1))"
        for segment in ("piece", "(piece + 1)")
    )
    return f"IF({_is_segmented_sql(size, threshold)}, substring(text, {start} + 1 + {offset}, {end} - {start}), '')"


def _build_index_segments(names: DataFrame, threshold: float) -> DataFrame:
    """Segment each string as the longer one of a pair. A string that is not segmented gets one empty segment."""
    numbered_df = names.selectExpr(
        "*",
        f"{_explode_range_sql(_max_edits_sql('size', threshold), 'size', threshold)} AS piece",
    )
    return numbered_df.selectExpr(
        "*", f"{_segment_text_sql('size', threshold)} AS sign"
    )


def _build_probe_segments(names: DataFrame, threshold: float) -> DataFrame:
    """Generate each string's substrings that could match a segment of an equal or longer partner of ``partner_size``.

    The two lengths determine how many characters the strings must share. ``own`` and ``theirs`` count the characters
    deleted before the segment, from this string and from its partner respectively.
    """
    min_common = _min_common_chars_sql(threshold)
    return (
        names.selectExpr(
            "*",
            f"{_explode_range_sql(f'size - {min_common}', 'partner_size', threshold)} AS own",
        )
        .selectExpr(
            "*",
            f"{_explode_range_sql(f'partner_size - {min_common}', 'partner_size', threshold)} AS theirs",
        )
        .selectExpr("*", "own + theirs AS piece")
        .selectExpr(
            "*",
            f"{_segment_text_sql('partner_size', threshold, 'own - theirs')} AS sign",
        )
    )

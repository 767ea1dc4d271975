"""Similarity scores, from 0 to 100, for a table of string pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, array_union, greatest, lit, size

from concilio.functions.kernels import lcs_length
from concilio.functions.text import ColumnLike, quoted, sorted_distinct_words


def shared_tokens(left: ColumnLike, right: ColumnLike) -> Column:
    """Count the distinct tokens that two strings have in common."""
    return size(
        array_intersect(sorted_distinct_words(left), sorted_distinct_words(right))
    )


def token_jaccard(left: ColumnLike, right: ColumnLike) -> Column:
    """Return the Jaccard similarity (0 to 1) of the two token sets, or 0 if both are empty."""
    union_size = size(
        array_union(sorted_distinct_words(left), sorted_distinct_words(right))
    )
    return shared_tokens(left, right) / greatest(union_size, lit(1))


def with_indel_score(
    pairs_df: DataFrame, left_col: str, right_col: str, output_col: str = "score"
) -> DataFrame:
    """Add the indel similarity: 200 * longest common subsequence / total length. Two empty strings score 100."""
    score_sql = f"coalesce(try_divide(200D * _common, length({quoted(left_col)}) + length({quoted(right_col)})), 100D)"
    return pairs_df.withColumn("_common", lcs_length(left_col, right_col)).selectExpr(
        *map(quoted, pairs_df.columns), f"{score_sql} AS {quoted(output_col)}"
    )


def with_token_set_score(
    pairs_df: DataFrame, left_col: str, right_col: str, output_col: str = "score"
) -> DataFrame:
    """Add the token-set similarity, which ignores token order and duplicates.

    Each string is rewritten as the shared tokens followed by its remaining tokens, both sorted. The score is
    the highest indel score among the two rewritten strings and the shared tokens alone. It is 0 if either string
    has no tokens, and otherwise 100 if one token set contains the other. The shared tokens form a common prefix,
    so only the remaining tokens have to be aligned.
    """
    features_df = (
        pairs_df.withColumns(
            {
                "_left": sorted_distinct_words(left_col),
                "_right": sorted_distinct_words(right_col),
            }
        )
        .selectExpr(
            "*",
            "length(array_join(_left, ' ')) AS _left_size",
            "length(array_join(_right, ' ')) AS _right_size",
            "length(array_join(array_intersect(_left, _right), ' ')) AS _shared",
            "array_join(array_except(_left, _right), ' ') AS _left_own",
            "array_join(array_except(_right, _left), ' ') AS _right_own",
        )
        .withColumn("_common", lcs_length("_left_own", "_right_own"))
    )
    score_sql = """
        CASE least(_left_size, _right_size)
            WHEN 0 THEN 0D
            WHEN _shared THEN 100D
            ELSE greatest(
                200D * _shared / (_shared + least(_left_size, _right_size)),
                200D * (_shared + least(_shared, 1) + _common) / (_left_size + _right_size))
        END"""
    return features_df.selectExpr(
        *map(quoted, pairs_df.columns), f"{score_sql} AS {quoted(output_col)}"
    )

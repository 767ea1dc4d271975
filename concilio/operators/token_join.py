"""Similarity joins of names on their token-set score, avoiding an all-pairs comparison.

Two names can reach a threshold in two ways, each with its own signature scheme.

* Containment: most of the shorter name consists of shared tokens. The names then share one of its rarest tokens:
  those left after dropping as many frequent tokens as could not reach the threshold alone (prefix
  filtering, Chaudhuri, Ganti and Kaushik 2006).
* Small edit distance: the names differ in few characters. Regardless of token order, their character counts then
  agree over much of the alphabet. A name's signatures hash its length band with its counts for several such subsets.

Both filters are exact. With ``MinHash``, the second is replaced by LSH bands, which also work at low thresholds but
may miss pairs; every returned pair still has its exact score.

Long names saturate the character counts and all collide, so they are pruned with a wide bigram sketch.

At low thresholds the exact filters pass a large fraction of all pairs. It is then cheaper to brute-force chunks of
the two sides against each other inside tasks, so that only matching pairs are materialized.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, explode, expr, lit, pmod

from concilio.functions.kernels import find_token_set_matches
from concilio.functions.text import sorted_distinct_words
from concilio.operators.scoring import with_token_set_score
from concilio.operators.signatures import (
    FOLDED_BIGRAM_SKETCH,
    MAX_MASKS,
    MinHash,
    NameIndex,
    validate_threshold,
    folded_indel_filter,
    folded_containment_filter,
    char_indel_filter,
    containment_filter,
    join_on_signature,
    resolve_pair_names,
    repartition_for_compute,
    build_char_count_masks,
    wide_sketch_filter,
    with_wide_sketch,
)
from concilio.workspace import run_concurrently

# At this many edits or more, every character class may differ, so all longer names share one length band.
_MAX_BAND = 32
_MASKS = json.dumps([build_char_count_masks(edits) for edits in range(_MAX_BAND + 1)])
# Salt buckets per token, so that the frequency join for a common token is spread across tasks.
_NUM_WORD_SALTS = 1024
# Below this threshold, character-count signatures produce too many collisions for names of typical length.
_MIN_SIGNATURE_THRESHOLD = 80
_LEFT_PER_TASK = 16_384
_RIGHT_PER_TASK = 65_536
_LEFT_PER_BATCH = 32


def token_set_join(
    left: DataFrame,
    right: DataFrame,
    threshold: float,
    block: Sequence[str] = (),
    minhash: MinHash | None = None,
) -> DataFrame:
    """Return ``left_name``, ``right_name`` and ``score`` for all pairs scoring at or above the threshold.

    Distinct ``name`` values are compared only when their blocking keys (``block``) are equal and non-null.
    """
    search = TokenSetSearch(threshold, minhash)
    return search.pairs(
        *run_concurrently(
            left.sparkSession,
            lambda: build_token_index(left, block),
            lambda: build_token_index(right, block),
        )
    )


def find_token_set_pairs(
    names_df: DataFrame, threshold: float, minhash: MinHash | None = None
) -> DataFrame:
    """Return each similar pair of distinct ``name`` values once, with ``left_name`` < ``right_name``."""
    return (
        TokenSetSearch(threshold, minhash)
        .pairs_within(build_token_index(names_df))
        .selectExpr(
            "least(left_name, right_name) AS left_name",
            "greatest(left_name, right_name) AS right_name",
            "score",
        )
    )


def build_token_index(rows: DataFrame, block: Sequence[str] = ()) -> NameIndex:
    """Index one side of a ``TokenSetSearch``. Each name's ``words`` are sorted by ascending document frequency."""
    salt = pmod(F.hash("name"), lit(_NUM_WORD_SALTS)).alias("salt")
    tokens_df = rows.select(
        *block, "name", salt, explode(sorted_distinct_words("name")).alias("word")
    )
    frequencies_df = tokens_df.groupBy("word", "salt").agg(
        F.sum(count("*")).over(Window.partitionBy("word")).alias("holders")
    )
    texts_df = (
        repartition_for_compute(
            tokens_df.join(frequencies_df.hint("merge"), ["word", "salt"]), 0, "name"
        )
        .groupBy(*block, "name")
        .agg(
            expr(
                "sort_array(collect_set(struct(holders, -length(word), word))).word AS words"
            )
        )
        .withColumn("text", expr("array_join(sort_array(words), ' ')"))
    )
    return NameIndex.of_texts(with_wide_sketch(texts_df), block)


@dataclass(frozen=True)
class TokenSetSearch:
    """Similarity joins over indexes from ``build_token_index``, which a loop or stream can build once and reuse."""

    threshold: float
    minhash: MinHash | None = None

    def __post_init__(self) -> None:
        validate_threshold(self.threshold)

    def pairs(self, left: NameIndex, right: NameIndex) -> DataFrame:
        """Return the matching ``left_name`` and ``right_name`` pairs with their ``score``."""
        if self.threshold < _MIN_SIGNATURE_THRESHOLD and not (
            self.minhash or left.block
        ):
            return _brute_force_pairs(left, right, self.threshold)
        return self._scored(left, right, self.signed(right, "right", "left"), "true")

    def pairs_within(
        self, names: NameIndex, subset: NameIndex | None = None
    ) -> DataFrame:
        """Return each similar pair of distinct ``names`` once, optionally only pairs with a name in ``subset``."""
        probe_df = self.signed(names, "right", "left")
        if subset is None:
            return self._scored(names, names, probe_df, "a.id < b.id")
        subset_flags_df = subset.stored.hint(
            subset.all.selectExpr("id", "true AS is_chosen")
        )
        return self._scored(
            subset,
            names,
            probe_df.join(subset_flags_df, "id", "left"),
            "(a.id < b.id OR is_chosen IS NULL)",
        )

    def signed(
        self, names: NameIndex, side: str, other_side: str | None = None
    ) -> DataFrame:
        """Generate token signatures and character-count or MinHash signatures for each name.

        A name emits its prefix tokens in case it is the shorter of a pair and, if ``other_side`` is given,
        all of its tokens in case the other name is shorter.
        """
        tokens_by_side = {
            side: f"slice(words, 1, {_prefix_length_sql(self.threshold)})",
            other_side: "words",
        }
        token_signatures = (
            f"transform({tokens}, word -> xxhash64(word, '{label}'))"
            for label, tokens in tokens_by_side.items()
            if label
        )
        signature_cols = {
            "word_signs": concat(*map(expr, token_signatures)),
            "letter_signs": (
                self.minhash.of("text")
                if self.minhash
                else _char_count_signatures(self.threshold)
            ),
        }
        signatures_df = names.all.withColumns(signature_cols).selectExpr(
            "*", "posexplode(word_signs || letter_signs) AS (nth, sign)"
        )
        return names.signed(
            signatures_df,
            "sign",
            "nth < size(word_signs) AS by_word",
            FOLDED_BIGRAM_SKETCH,
            "wide",
        )

    def _scored(
        self, left: NameIndex, right: NameIndex, probe_df: DataFrame, pair_filter: str
    ) -> DataFrame:
        condition = f"{pair_filter} AND {self._may_be_similar()} AND {wide_sketch_filter(self.threshold)}"
        candidates_df = join_on_signature(
            self.signed(left, "left", "right"),
            probe_df,
            condition,
            self._most_index_rows(left),
        )
        pairs_df = resolve_pair_names(
            candidates_df.selectExpr("a.id AS left_id", "b.id AS right_id"), left, right
        )
        return with_token_set_score(pairs_df, "left_name", "right_name").filter(
            f"score >= {self.threshold}D"
        )

    def _may_be_similar(self) -> str:
        """Return the SQL candidate filter. Unrelated names often share enough characters, but rarely enough bigrams."""
        containment_sql = folded_containment_filter(self.threshold)
        indel_sql = folded_indel_filter(self.threshold)
        if self.minhash:
            # A pair missed by the LSH bands can still be found through a shared token.
            containment_sql = f"({containment_sql} OR {indel_sql})"
        return f"IF(a.by_word, {containment_sql} AND {containment_filter(self.threshold)}, {char_indel_filter(self.threshold)} AND {indel_sql})"

    def _most_index_rows(self, names: NameIndex) -> float:
        max_length_bands = 2 * names.count + names.characters * (
            100 - self.threshold
        ) ** 2 / (25 * self.threshold)
        # Each token yields at most two signatures and occupies at least two characters.
        return names.characters + (
            names.count * self.minhash.bands
            if self.minhash
            else max_length_bands * MAX_MASKS
        )


def _brute_force_pairs(
    left: NameIndex, right: NameIndex, threshold: float
) -> DataFrame:
    """Score all pairs, with each task comparing one chunk of left names against one chunk of right names."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        table = pa.Table.from_batches(input_batches)
        is_left = table["is_left"].to_numpy()
        left_table = table.filter(is_left).combine_chunks()
        right_table = table.filter(~is_left).combine_chunks()
        matches = find_token_set_matches(
            left_table["text"].to_pylist(), right_table["text"].to_pylist(), threshold
        )
        while match_batch := list(islice(matches, _LEFT_PER_BATCH)):
            left_indices, right_indices, scores = map(np.concatenate, zip(*match_batch))
            pairs = {
                "left_name": left_table["name"].take(left_indices),
                "right_name": right_table["name"].take(right_indices),
                "score": scores,
            }
            yield from pa.table(pairs).to_batches(_RIGHT_PER_TASK)

    num_cores = left.all.sparkSession.sparkContext.defaultParallelism
    grid_columns = max(1, ceil(right.count / _RIGHT_PER_TASK))
    grid_rows = max(ceil(left.count / _LEFT_PER_TASK), ceil(num_cores / grid_columns))
    left_df = left.all.selectExpr(
        "name", "text", "true AS is_left", f"pmod(hash(name), {grid_rows}) AS grid_row"
    ).withColumn("grid_column", expr(f"explode(sequence(0, {grid_columns - 1}))"))
    right_df = right.all.selectExpr(
        "name",
        "text",
        "false",
        f"explode(sequence(0, {grid_rows - 1}))",
        f"pmod(hash(name), {grid_columns})",
    )
    return (
        left_df.union(right_df)
        .repartitionById(
            grid_rows * grid_columns, expr(f"grid_row * {grid_columns} + grid_column")
        )
        .mapInArrow(
            score_partition, "left_name string, right_name string, score double"
        )
    )


def _prefix_length_sql(threshold: float) -> str:
    """Return SQL for the prefix length: enough of the rarest tokens that the rest cannot reach the threshold alone."""
    max_unshared_chars = f"size * {2 * (100 - threshold)}D / {200 - threshold}D"
    return f"""
        aggregate(words, struct(0 AS words, 0 AS characters), (taken, word) ->
            IF(taken.characters > {max_unshared_chars}, taken,
               struct(taken.words + 1 AS words, taken.characters + length(word) + 1 AS characters))
        ).words"""


def _char_count_signatures(threshold: float) -> Column:
    """Return a name's character-count signatures for every length band it can match in.

    A pair's band is the maximum number of edits allowed by its longer name, so each name also emits signatures
    for the bands of longer potential matches.
    """

    def length_band_sql(size_sql: str) -> str:
        return f"int(least({size_sql} * {100 - threshold}D / 50, {_MAX_BAND}))"

    bands = f"sequence({length_band_sql('size')}, {length_band_sql(f'floor(size * {200 - threshold}D / {threshold}D)')})"
    masks = f"from_json('{_MASKS}', 'array<array<array<bigint>>>')[band]"
    signature = "xxhash64(band, nth, letters_0 & mask[0], letters_1 & mask[1])"
    return expr(
        f"flatten(transform({bands}, band -> transform({masks}, (mask, nth) -> {signature})))"
    )

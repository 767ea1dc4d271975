"""Bloom filter for dropping rows that cannot match a join before they are shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from concilio.functions.text import quoted
from concilio.workspace import checkpoint

# This load factor gives a false positive rate of about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4
# Keeps the filter small enough to broadcast. Beyond this capacity, the false positive rate increases.
_MAX_FILTER_WORDS = 2**20


class KeyBloomFilter:
    """A Bloom filter on ``keys``, sized for ``expected_count`` rows and stored as a table of 64-bit words.

    Keys are compared as strings.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], expected_count: int):
        self._size = min(_MAX_FILTER_WORDS, expected_count // _KEYS_PER_WORD + 1)
        word_index, bitmask = self._place(keys)
        words_df = rows.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bitmask}) AS _bits")
        )
        self._words = checkpoint(words_df).frame

    def sift(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Keep the rows whose ``keys`` may be in the filter. False positives remain, so an exact join must follow."""
        word_index, bitmask = self._place(keys)
        return rows.join(
            broadcast(self._words),
            expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0"),
            "left_semi",
        )

    def _place(self, keys: Sequence[str]) -> tuple[str, str]:
        """Return SQL expressions for a key's word index and its bitmask within that word."""
        key_strings = ", ".join(f"string({quoted(key)})" for key in keys)
        key_hash = f"xxhash64({key_strings})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        return (
            f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {self._size})",
            f"({' | '.join(bits)})",
        )

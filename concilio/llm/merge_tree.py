"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` stores ``rank * width + i`` for the pair starting at symbol ``i``, and each internal node stores the minimum
of its children, so the root identifies the leftmost lowest-rank merge. A merge updates three leaves, each in
``log2(width)`` steps. Symbols form a circular linked list with at least one separator, so each has two neighbours.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from concilio.llm.batches import lookup_sorted, segment_sum

SEPARATOR_ID = (1 << 31) - 1
# Words up to this padded width are merged in vectorized batches; longer words are too rare to benefit.
_MAX_VECTORIZED_WIDTH = 256


class MergeRules:
    """BPE merge rules ``(left, right, merged)`` over token ids, in ascending rank order."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]) -> None:
        self.rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self.no_rank = len(rules)
        self.pairs = np.array(sorted(self.rank_of), np.int64)
        self.ranks = np.array(
            [self.rank_of[pair] for pair in self.pairs.tolist()], np.int64
        )
        self.merged = np.array([merged for _, _, merged in rules], np.int64)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word until no rule applies. Returns the tokens and the word offsets into them."""
        symbols = symbols.astype(np.int32)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths).tolist():
            word_mask = widths == width
            symbol_mask = np.repeat(word_mask, lengths)
            non_padding_mask = np.arange(width) < lengths[word_mask, None]
            words = np.full(non_padding_mask.shape, SEPARATOR_ID, np.int64)
            words[non_padding_mask] = symbols[symbol_mask]
            if width <= _MAX_VECTORIZED_WIDTH:
                words = self._merge_in_step(words)
            else:
                words = np.array([self._merge_one(word) for word in words.tolist()])
            symbols[symbol_mask] = words[non_padding_mask]
        is_token = symbols != SEPARATOR_ID
        return symbols[is_token], np.concatenate(
            [[0], np.cumsum(segment_sum(is_token, offsets))]
        )

    def _merge_one(self, symbols: list[int]) -> list[int]:
        width = len(symbols)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def leaf_value(pos: int) -> int:
            return (
                self.rank_of.get(
                    symbols[pos] << 32 | symbols[next_pos[pos]], self.no_rank
                )
                * width
                + pos
            )

        tree = [0] * width + [leaf_value(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self.no_rank * width:
            rank, pos = divmod(tree[1], width)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = int(self.merged[rank]), SEPARATOR_ID
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos, right_pos):
                node = width + changed_pos
                value = leaf_value(changed_pos)
                while node and tree[node] != value:
                    tree[node] = value
                    node, value = node >> 1, min(value, tree[node ^ 1])
        return symbols

    def _merge_in_step(self, words: np.ndarray) -> np.ndarray:
        """Vectorized ``_merge_one`` over all rows. ``levels[k]`` concatenates level ``k`` of every row's tree."""
        width, symbols = words.shape[1], words.ravel()
        positions = np.arange(symbols.size)
        next_pos, prev_pos = (
            np.roll(positions.reshape(words.shape), shift, axis=1).ravel()
            for shift in (-1, 1)
        )

        def leaf_values(positions: np.ndarray) -> np.ndarray:
            pairs = symbols[positions] << 32 | symbols[next_pos[positions]]
            return lookup_sorted(
                self.pairs, self.ranks, pairs, self.no_rank
            ) * width + (positions & width - 1)

        levels = [leaf_values(positions)]
        while levels[-1].size > len(words):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while (rows := np.flatnonzero(roots < self.no_rank * width)).size:
            ranks, positions = np.divmod(roots[rows], width)
            positions += rows * width
            right_positions = next_pos[positions]
            symbols[positions], symbols[right_positions] = (
                self.merged[ranks],
                SEPARATOR_ID,
            )
            next_pos[positions], prev_pos[next_pos[right_positions]] = (
                next_pos[right_positions],
                positions,
            )
            nodes = np.concatenate([prev_pos[positions], positions, right_positions])
            levels[0][nodes] = values = leaf_values(nodes)
            for child_level, level in zip(levels, levels[1:]):
                nodes, values = nodes >> 1, np.minimum(values, child_level[nodes ^ 1])
                level[nodes] = values
        return symbols.reshape(words.shape)

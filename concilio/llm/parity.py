"""Parity sketches of shingle sets.

Each shingle flips one bit of its set's sketch, so the Hamming distance between two sketches is at most the size of the
sets' symmetric difference. Sketches are split into 8-bit blocks. Sets that differ by at most ``d`` shingles differ in
at most ``d`` blocks, so at least one of any ``d + 1`` blocks must match. A sketch's width depends on its size band.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from concilio.llm.batches import (
    Utf8Buffer,
    to_utf8_bytes,
    find_run_starts,
    rolling_hashes,
)

# The bits of a block signature that store its band.
BAND_MASK = 0xF
# Band ``b`` has 2 ** (6 + 2 * b) blocks and holds sets of up to that many shingles.
_SMALLEST_BAND_BITS, _BAND_STEP_BITS = 6, 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and parity sketches a similarity of 60 to 100 percent."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingles as sorted 64-bit hashes, ignoring ASCII case. A short text is one shingle."""
        words, offsets = Utf8Buffer.of(
            [text.lower() + b" " for text in to_utf8_bytes(texts)]
        ).words()
        padding = self.shingle_words - 1
        shingles = rolling_hashes(
            np.insert(words, np.repeat(offsets[1:], padding), 0), self.shingle_words
        )
        n_words = np.diff(offsets)
        starts = offsets[:-1] + padding * np.arange(n_words.size)
        ends = starts + np.maximum(n_words - padding, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return [hashes[find_run_starts(hashes)] for hashes in sorted_shingles]

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> range:
        """Return a set's own band and those of any larger matches, as pairs are compared in the larger set's band."""
        return (
            range(_band_for_size(size), _band_for_size(size * 100 // self.percent) + 1)
            if size
            else range(0)
        )

    def signatures(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return the signatures of a sketch's non-empty blocks, and how many can be dropped without missing a match.

        A signature uses the XOR of the full hashes of the block's shingles, since eight bits alone would collide too
        often. A sketch with too few non-empty blocks is padded with its first empty ones.
        """
        bits = _block_bits(band)
        min_blocks = (
            self.max_difference(
                shingles.size, min(shingles.size * 100 // self.percent, 1 << bits)
            )
            + 1
        )
        block_starts = find_run_starts(shingles >> 64 - bits)
        blocks = shingles[block_starts] >> 64 - bits
        parities = np.bitwise_xor.reduceat(shingles, block_starts)
        if blocks.size < min_blocks:
            empty_blocks = np.setdiff1d(np.arange(min_blocks, dtype=np.uint64), blocks)[
                : min_blocks - blocks.size
            ]
            blocks = np.concatenate([blocks, empty_blocks])
            parities = np.concatenate([parities, np.zeros_like(empty_blocks)])
        block_signatures = (
            blocks << 64 - bits | parities & (1 << 64 - bits) - 1 - BAND_MASK | band
        )
        return block_signatures.view(np.int64), block_signatures.size - min_blocks

    def connect(
        self, sets: Sequence[np.ndarray], components: np.ndarray, is_probe: np.ndarray
    ) -> np.ndarray:
        """Merge the connected ``components`` of ``sets`` for every matching pair that includes a probe set.

        Sketches filter out most pairs, and the rest are verified against the full sets. Sets in the same component are
        not compared, so a large cluster of near-duplicates costs one comparison per member.
        """
        components = components.copy()
        sizes = np.array([shingles.size for shingles in sets])
        bands = [self.bands(size) for size in sizes.tolist()]
        for band in set().union(*bands):
            members = np.array(
                [index for index, set_bands in enumerate(bands) if band in set_bands]
            )
            members = members[np.argsort(~is_probe[members], kind="stable")]
            sketches = np.stack([sketch(sets[member], band) for member in members])
            for position, probe in enumerate(members[is_probe[members]].tolist()):
                unconnected = position + np.flatnonzero(
                    components[members[position:]] != components[probe]
                )
                distances = np.bitwise_count(
                    sketches[unconnected] ^ sketches[position]
                ).sum(axis=1)
                for candidate in members[
                    unconnected[
                        distances
                        <= self.max_difference(
                            sizes[probe], sizes[members[unconnected]]
                        )
                    ]
                ]:
                    low, high = sorted((components[probe], components[candidate]))
                    if low != high and self._links(sets[probe], sets[candidate]):
                        components[components == high] = low
        return components

    def _links(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.intersect1d(left, right, assume_unique=True).size
        return 100 * intersection_size >= self.percent * (
            left.size + right.size - intersection_size
        )


def sketch(shingles: np.ndarray, band: int) -> np.ndarray:
    """Compute the parity sketch of a shingle set as an array of 64-bit words."""
    positions = shingles >> 64 - _block_bits(band) - 3
    blocks = np.zeros(1 << _block_bits(band), np.uint8)
    np.bitwise_xor.at(blocks, positions >> 3, (1 << (positions & 7)).astype(np.uint8))
    return blocks.view(np.uint64)


def _band_for_size(size: int) -> int:
    return max(0, -((_SMALLEST_BAND_BITS - (size - 1).bit_length()) // _BAND_STEP_BITS))


def _block_bits(band: int) -> int:
    return _SMALLEST_BAND_BITS + _BAND_STEP_BITS * band

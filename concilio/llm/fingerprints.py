"""Similarity digests based on statistically improbable features (Roussev 2010).

Every 64-byte window of a text is ranked by how rare its entropy is in the corpus. A window that outranks its
neighbours for enough consecutive positions is selected as a feature. Features are inserted in order into a sequence
of Bloom filters. The similarity of two digests is the overlap of their filters beyond that expected by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from concilio.llm.batches import (
    Utf8Buffer,
    sizes_to_offsets,
    to_utf8_bytes,
    map_slices,
    segment_positions,
    find_run_starts,
    mix64,
    iter_slices,
)
from concilio.llm.corpus import sanitize_text

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
# To be a feature, a window must rank first in at least this many sliding ranges of ``WINDOW_BYTES`` windows.
MIN_POPULARITY = 16
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_FILTER_BITS = 8 * FILTER_BYTES
# Separator lines and padding have low entropy. They are rare but do not distinguish texts, so these classes rank last.
_LOW_ENTROPY_CLASSES = 100
# Bit overlap only counts when it is more than this many standard deviations above chance.
_NOISE_MARGIN = 3
# Windows are ranked in chunks addressable by this many bits, to bound memory use and fit in the CPU cache.
_POSITION_BITS = 18
_STRETCH = (1 << _POSITION_BITS) - 2 * WINDOW_BYTES
# Decrease in a window's entropy, in 1/4096 of a class, when a byte's count goes from n to n + 1.
_FIXED_POINT_SCALE = 4096
_ENTROPY_DELTAS = np.diff(
    [
        round(
            _FIXED_POINT_SCALE
            * 1000
            * n
            * math.log(max(n, 1), WINDOW_BYTES)
            / WINDOW_BYTES
        )
        for n in range(WINDOW_BYTES + 1)
    ]
).astype(np.int32)


@dataclass(frozen=True)
class EntropyRanks:
    """The rank of each entropy class, 0 for the rarest. Digests are only comparable if built with the same ranks."""

    ranks: Sequence[int]

    @classmethod
    def of(cls, counts: np.ndarray) -> EntropyRanks:
        is_low_entropy = np.arange(ENTROPY_CLASSES) <= _LOW_ENTROPY_CLASSES
        return cls(np.argsort(np.lexsort((counts, is_low_entropy))).tolist())


def fit_entropy_ranks(docs: DataFrame) -> EntropyRanks:
    """Rank entropy classes by their window count across all texts in ``docs``."""

    def count_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for batch_slice in iter_slices(batch):
                for _, classes in iter_entropy_classes(
                    _to_padded_buffer(to_utf8_bytes(batch_slice["text"]))
                ):
                    counts += np.bincount(
                        classes[WINDOW_BYTES - 1 : 1 - WINDOW_BYTES],
                        minlength=counts.size,
                    )
        yield pa.record_batch(
            {"entropy_class": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    partition_counts = docs.select(sanitize_text()).mapInArrow(
        count_classes, "entropy_class long, windows long"
    )
    totals = dict(partition_counts.groupBy("entropy_class").sum("windows").collect())
    return EntropyRanks.of(
        np.array(
            [totals.get(entropy_class, 0) for entropy_class in range(ENTROPY_CLASSES)]
        )
    )


def add_fingerprints(
    docs: DataFrame, entropy_ranks: EntropyRanks, others: Sequence[str] = ()
) -> DataFrame:
    """Replace ``text`` with its ``digest``, a sequence of 256-byte Bloom filters. Requires no shuffle.

    Each text column in ``others`` is replaced with ``<name>_digest`` and ``<name>_likeness``, its similarity to
    ``text``. Remaining columns are preserved. Identical texts have identical digests. Null text is treated as empty,
    and a text shorter than one window is a single feature, so it only matches identical texts.
    """
    text_cols = ["text", *others]

    def fingerprint_batch(batch: pa.RecordBatch) -> list[list]:
        columns = [to_utf8_bytes(batch[name]) for name in text_cols]
        unique_texts = list(
            dict.fromkeys(text for column in columns for text in column)
        )
        digest_by_text = dict(
            zip(unique_texts, compute_digests(unique_texts, entropy_ranks))
        )
        text_digests, *other_digests = (
            [digest_by_text[text] for text in column] for column in columns
        )
        return [
            text_digests,
            *(
                values
                for other in other_digests
                for values in (other, list(map(digest_likeness, text_digests, other)))
            ),
        ]

    added_schema = ", ".join(
        [
            "digest binary",
            *(f"{name}_digest binary, {name}_likeness double" for name in others),
        ]
    )
    return map_slices(
        docs.withColumns({name: sanitize_text(name) for name in text_cols}),
        fingerprint_batch,
        added_schema,
        consumed=text_cols,
    )


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Apply ``digest_likeness`` to two columns of stored digests. Returns null if either digest is null."""

    def compare(digests: pa.Array, others: pa.Array) -> pa.Array:
        pairs = zip(digests.to_pylist(), others.to_pylist())
        return pa.array(
            [None if None in pair else digest_likeness(*pair) for pair in pairs],
            pa.float64(),
        )

    return arrow_udf(compare, "double")(one, other)


def compute_digests(texts: Sequence[bytes], entropy_ranks: EntropyRanks) -> list[bytes]:
    buffer = _to_padded_buffer(texts)
    starts = select_feature_positions(buffer, entropy_ranks)
    text_indices = np.searchsorted(buffer.bounds, starts, "right") - 1
    hashes = np.zeros(starts.size, np.uint64)
    uint64_words = buffer.eights()
    for offset in range(0, WINDOW_BYTES, 8):
        hashes = mix64(hashes + uint64_words[starts + offset] + np.uint64(1))
    unique_indices = np.sort(
        np.unique(hashes ^ mix64(text_indices.view(np.uint64)), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    text_indices = text_indices[unique_indices]

    n_features = np.bincount(text_indices, minlength=len(texts))
    digest_offsets = (
        sizes_to_offsets(-(-n_features // FEATURES_PER_FILTER)) * FILTER_BYTES
    )
    filter_starts = (
        digest_offsets[text_indices]
        + segment_positions(n_features) // FEATURES_PER_FILTER * FILTER_BYTES
    )
    filters = np.zeros(digest_offsets[-1], np.uint8)
    for _ in range(BITS_PER_FEATURE):
        hashes, bits = np.divmod(hashes, np.uint64(_FILTER_BITS))
        np.bitwise_or.at(
            filters,
            filter_starts + (bits >> 3).view(np.int64),
            (1 << (bits & 7)).astype(np.uint8),
        )
    return [digest.tobytes() for digest in np.split(filters, digest_offsets[1:-1])]


def digest_likeness(one: bytes, other: bytes) -> float:
    """Return the chance-corrected containment of the smaller digest in the larger one, from 0 to 1."""
    if one == other:
        return 1.0
    (total_bits, smaller), (_, larger) = sorted(map(_parse_bloom_filters, (one, other)))
    matched_bits = 0.0
    for bits in smaller:
        overlaps = [
            0.0,
            *(_filter_overlap_score(bits, other_bits) for other_bits in larger),
            0.0,
        ]
        # The same run of features may span two adjacent filters in the other digest.
        matched_bits += bits.bit_count() * min(
            1.0, max(map(sum, zip(overlaps, overlaps[1:])))
        )
    return matched_bits / max(total_bits, 1)


def iter_entropy_classes(text: Utf8Buffer) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start position and entropy classes of each chunk of windows.

    Chunks include a margin of ``WINDOW_BYTES - 1`` windows on each side. A window that is not fully inside one text
    gets the sentinel class ``ENTROPY_CLASSES``.
    """
    margin = WINDOW_BYTES - 1
    data = np.pad(text.data, (margin, 2 * margin))
    is_valid = np.pad(np.ones(text.data.size, bool), margin)
    is_valid[text.bounds[1:, None] + np.arange(margin)] = False
    for start in range(0, text.data.size, _STRETCH):
        chunk = data[start : start + _STRETCH + 3 * margin]
        # Count the repeats of each byte within one window length after and before it.
        repeats_after, repeats_before = np.zeros((2, chunk.size), np.uint8)
        for distance in range(1, WINDOW_BYTES):
            matches = (chunk[distance:] == chunk[:-distance]).view(np.uint8)
            repeats_after[:-distance] += matches
            repeats_before[distance:] += matches
        deltas = _ENTROPY_DELTAS.take(repeats_before)
        deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(repeats_after[:-WINDOW_BYTES])
        classes = (
            1000 * _FIXED_POINT_SCALE - np.cumsum(deltas, dtype=np.int32)[margin:]
        ) // _FIXED_POINT_SCALE
        yield start - margin, np.where(
            is_valid[start : start + classes.size], classes, ENTROPY_CLASSES
        )


def select_feature_positions(
    text: Utf8Buffer, entropy_ranks: EntropyRanks
) -> np.ndarray:
    """Return the positions of windows that reach ``MIN_POPULARITY``. Rank ties go to the leftmost window."""
    ranks = (
        np.array([*entropy_ranks.ranks, ENTROPY_CLASSES], np.int32) << _POSITION_BITS
    )
    starts = []
    for chunk_start, classes in iter_entropy_classes(text):
        rolling_min = ranks.take(classes) | np.arange(classes.size, dtype=np.int32)
        for level in range(WINDOW_BYTES.bit_length() - 1):
            rolling_min = np.minimum(
                rolling_min[: -(1 << level)], rolling_min[1 << level :]
            )
        run_starts = find_run_starts(rolling_min)
        candidates = (
            rolling_min[
                run_starts[
                    np.diff(run_starts, append=rolling_min.size) >= MIN_POPULARITY
                ]
            ]
            & (1 << _POSITION_BITS) - 1
        )
        is_valid = (
            (candidates >= WINDOW_BYTES - 1)
            & (candidates <= classes.size - WINDOW_BYTES)
            & (classes[candidates] < ENTROPY_CLASSES)
        )
        starts.append(chunk_start + candidates[is_valid].astype(np.int64))
    return np.concatenate(starts)


def _to_padded_buffer(texts: Sequence[bytes]) -> Utf8Buffer:
    """Build a buffer, padding short texts to one window with a byte that never occurs in UTF-8."""
    return Utf8Buffer.of([text.ljust(WINDOW_BYTES, b"\xff") for text in texts])


def _parse_bloom_filters(digest: bytes) -> tuple[int, list[int]]:
    """Return the total number of set bits and the Bloom filters as integers."""
    filters = [
        int.from_bytes(digest[start : start + FILTER_BYTES])
        for start in range(0, len(digest), FILTER_BYTES)
    ]
    return sum(bits.bit_count() for bits in filters), filters


def _filter_overlap_score(bits: int, other_bits: int) -> float:
    """Return the chance-corrected fraction of a filter's set bits that are also set in another filter."""
    n_set_bits = bits.bit_count()
    density = other_bits.bit_count() / _FILTER_BITS
    expected = n_set_bits * density
    observed = (bits & other_bits).bit_count()
    if observed <= expected + max(
        _NOISE_MARGIN * math.sqrt(expected * (1 - density)), BITS_PER_FEATURE - 1
    ):
        return 0.0
    return (observed - expected) / (n_set_bits - expected)

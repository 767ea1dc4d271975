"""String kernels with no Spark built-in equivalent, vectorised over Arrow batches.

Longest common subsequence (LCS) lengths use the bit-vector recurrence of Crochemore et al. (2001). All strings in
a batch are packed into one arbitrary-precision integer, with one bit per character and a separator bit between
strings, so a single addition advances every comparison and string length is unlimited.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEPARATOR_CODE = 0
_TEXTS_SIDE_BY_SIDE = 2048


def lcs_length(left: Column | str, right: Column | str) -> Column:
    """Return the length of the longest common subsequence in code points. Null is treated as ''."""

    def compute_lcs_lengths(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return pa.array(
            pairwise_lcs(_to_string_list(left_texts), _to_string_list(right_texts)),
            pa.int32(),
        )

    # Mark the UDF non-deterministic so that Spark does not re-evaluate it in a downstream filter.
    return arrow_udf(compute_lcs_lengths, IntegerType()).asNondeterministic()(
        left, right
    )


def minhash_bands(text: Column | str, bands: int, rows: int) -> Column:
    """Return one MinHash LSH hash per band.

    Texts whose character bigrams have Jaccard similarity J collide in a given band with probability J^rows.
    """

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        hashes = bigram_minhash(_to_string_list(texts), bands, rows)
        return pa.ListArray.from_arrays(
            np.arange(0, hashes.size + 1, bands, dtype=np.int32), hashes.ravel()
        )

    return arrow_udf(compute_band_hashes, ArrayType(LongType()))(text)


def pairwise_lcs(left_texts: Sequence[str], right_texts: Sequence[str]) -> np.ndarray:
    """Return the LCS length of each left text and the right text at the same index."""
    lcs_lengths = np.zeros(len(left_texts), np.int32)
    # Bucket pairs by length so that one long text does not add iterations for the whole batch.
    length_buckets = np.array([len(text).bit_length() for text in right_texts])
    for bucket in np.unique(length_buckets[length_buckets > 0]):
        indices = sorted(
            np.flatnonzero(length_buckets == bucket).tolist(),
            key=lambda i: -len(right_texts[i]),
        )
        lcs_lengths[indices] = _vectorized_lcs(
            [left_texts[i] for i in indices], [right_texts[i] for i in indices]
        )
    return lcs_lengths


def iter_lcs_lengths(
    texts: Sequence[str], others: Sequence[str]
) -> Iterator[np.ndarray]:
    """For each string in ``others``, yield its LCS lengths against all ``texts``."""
    codes, starts, _ = _pack_code_points(texts)
    char_masks = {
        chr(code - 1): _to_bitmask(codes == code)
        for code in np.unique(codes[codes != _SEPARATOR_CODE])
    }
    text_mask = _to_bitmask(codes != _SEPARATOR_CODE)
    for other in others:
        unmatched = text_mask
        for char in other:
            unmatched = _advance_lcs_state(
                unmatched, char_masks.get(char, 0), text_mask
            )
        yield _popcount_per_text(text_mask ^ unmatched, starts, codes.size)


def find_best_indel_matches(
    names: Sequence[str], others: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index in ``others`` and the indel score of each name's best match. Ties go to the lowest index.

    Candidates are scored in buckets of similar length. A bucket is pruned for a name when its length-based upper
    bound is below that name's current best score.
    """
    lengths, other_lengths = (
        np.fromiter(map(len, texts), np.int64) for texts in (names, others)
    )
    best_scores = np.full(lengths.size, -1.0)
    best_indices = np.zeros(lengths.size, np.int64)
    length_order = np.argsort(other_lengths)
    bucket_starts = range(0, length_order.size, _TEXTS_SIDE_BY_SIDE)
    for start in sorted(
        bucket_starts, key=lambda start: abs(2 * start - length_order.size)
    ):
        bucket = np.sort(length_order[start : start + _TEXTS_SIDE_BY_SIDE])
        closest_lengths = lengths.clip(
            other_lengths[bucket].min(), other_lengths[bucket].max()
        )
        active_indices = np.flatnonzero(
            _compute_indel_scores(
                np.minimum(lengths, closest_lengths), lengths + closest_lengths
            )
            >= best_scores
        )
        lcs_rows = iter_lcs_lengths(
            [others[i] for i in bucket],
            [names[name_idx] for name_idx in active_indices],
        )
        for name_idx, lcs_lengths in zip(active_indices, lcs_rows):
            scores = _compute_indel_scores(
                lcs_lengths, lengths[name_idx] + other_lengths[bucket]
            )
            if (scores.max(), -bucket[scores.argmax()]) > (
                best_scores[name_idx],
                -best_indices[name_idx],
            ):
                best_scores[name_idx], best_indices[name_idx] = (
                    scores.max(),
                    bucket[scores.argmax()],
                )
    return best_indices, best_scores


def find_token_set_matches(
    texts: Sequence[str], others: Sequence[str], threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ``texts`` indices, ``others`` indices and token-set scores of pairs scoring at least ``threshold``.

    Each input string must consist of one or more distinct, sorted words separated by single spaces.
    """
    lengths = np.fromiter(map(len, others), np.int64)
    length_order = np.argsort(lengths)
    buckets = np.split(
        length_order, np.searchsorted(lengths[length_order], (16, 32, 64))
    )
    for bucket, mask_dtype in zip(buckets, (np.uint16, np.uint32, np.uint64, object)):
        if bucket.size:
            for text_idx, indices, scores in _token_set_scan(
                texts, [others[i] for i in bucket], mask_dtype, threshold
            ):
                yield np.full(indices.size, text_idx), bucket[indices], scores


def bigram_minhash(texts: Sequence[str], bands: int, rows: int) -> np.ndarray:
    """Return a ``(len(texts), bands)`` matrix of band hashes, each combining ``rows`` MinHash values."""
    hashes = np.zeros((len(texts), bands), np.uint64)
    if texts:
        codes, starts, _ = _pack_code_points([f" {text} " for text in texts])
        is_bigram = (codes[:-1] != _SEPARATOR_CODE) & (codes[1:] != _SEPARATOR_CODE)
        bigrams = (codes[:-1].astype(np.uint64) << 21 | codes[1:])[is_bigram]
        unique_bigrams, inverse = np.unique(bigrams, return_inverse=True)
        bigram_starts = starts - 2 * np.arange(len(texts))
        for seed in range(bands * rows):
            min_hashes = np.minimum.reduceat(
                _mix64(unique_bigrams + ((seed + 1) << 42))[inverse], bigram_starts
            )
            hashes[:, seed // rows] = _mix64(hashes[:, seed // rows] ^ min_hashes)
    return hashes.view(np.int64)


def _vectorized_lcs(
    left_texts: Sequence[str], right_texts: Sequence[str]
) -> np.ndarray:
    """Compute pairwise LCS lengths. ``right_texts`` must be sorted longest first, so active pairs form a prefix."""
    codes, starts, widths = _pack_code_points(left_texts)
    right_codes, right_starts, right_widths = _pack_code_points(right_texts)
    unmatched = text_mask = _to_bitmask(codes != _SEPARATOR_CODE)
    min_dtype = np.min_scalar_type(max(codes.max(), right_codes.max()))
    codes = codes.astype(min_dtype)
    right_codes = right_codes.astype(min_dtype)
    for step, num_active in enumerate(
        np.searchsorted(-right_widths, -np.arange(1, right_widths[0]))
    ):
        step_codes = np.repeat(
            right_codes[right_starts[:num_active] + step], widths[:num_active]
        )
        unmatched = _advance_lcs_state(
            unmatched, _to_bitmask(codes[: step_codes.size] == step_codes), text_mask
        )
    return _popcount_per_text(text_mask ^ unmatched, starts, codes.size)


def _token_set_scan(
    texts: Sequence[str], others: Sequence[str], mask_dtype: type, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with matches, yield its index, the matching ``others`` indices and their token-set scores.

    ``others`` must be sorted shortest first. Each is encoded as one integer with a bit per character, including a
    space after every word. Words shared by a pair are masked in the other string and skipped in the text, so only
    the unshared words are aligned.
    """
    lengths = np.fromiter(map(len, others), np.int64)
    inverted_index = defaultdict(lambda: defaultdict(int))
    for other_idx, other in enumerate(others):
        bit = 1
        for word in other.split(" "):
            inverted_index[f"{word} "][other_idx] = (bit << len(word) + 1) - bit
            for char in f"{word} ":
                inverted_index[char][other_idx] |= bit
                bit <<= 1

    @cache
    def get_postings(term: str) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(inverted_index[term], np.int64), np.fromiter(
            inverted_index[term].values(), mask_dtype
        )

    @lru_cache(maxsize=128)
    def get_char_masks(char: str) -> np.ndarray:
        masks = np.zeros(lengths.size, mask_dtype)
        masks.put(*get_postings(char))
        return masks

    for size, length_group in groupby(
        sorted(enumerate(texts), key=lambda text: len(text[1])),
        lambda text: len(text[1]),
    ):
        length_candidates = np.flatnonzero(
            _compute_indel_scores(np.minimum(size, lengths), size + lengths)
            >= threshold
        )
        window = (
            slice(length_candidates[0], length_candidates[-1] + 1)
            if length_candidates.size
            else slice(0, 0)
        )
        min_lcs = np.ceil(threshold * (size + lengths[window]) / 200 - 1e-6).astype(
            np.min_scalar_type(size)
        )
        for text_idx, text in length_group:
            word_postings = {
                f"{word} ": get_postings(f"{word} ") for word in text.split(" ")
            }
            unshared, unmatched = ~np.zeros((2, lengths.size), mask_dtype)
            for other_indices, masks in word_postings.values():
                unshared[other_indices] ^= masks
            for word, (other_indices, _) in (
                word_postings.items() if length_candidates.size else ()
            ):
                state = unmatched[window]
                saved_state = unmatched[other_indices]
                for char in word:
                    matches = state & unshared[window] & get_char_masks(char)[window]
                    state = (state + matches) | (state ^ matches)
                unmatched[window] = state
                unmatched[other_indices] = saved_state
            matched = ~(unmatched & unshared)
            lcs_candidates = length_candidates[
                np.bitwise_count(matched[window]) > min_lcs
            ]
            candidates = np.concatenate(
                [
                    lcs_candidates,
                    *(other_indices for other_indices, _ in word_postings.values()),
                ]
            )
            shared_lengths, matched_lengths = (
                np.bitwise_count(masks).astype(np.int64) - 1
                for masks in (~unshared[candidates], matched[candidates])
            )
            shared_lengths = np.maximum(shared_lengths, 0)
            candidate_lengths = lengths[candidates]
            scores = np.maximum(
                200.0
                * shared_lengths
                / (shared_lengths + np.minimum(size, candidate_lengths)),
                200.0 * matched_lengths / (size + candidate_lengths),
            )
            if (passing := np.flatnonzero(scores >= threshold)).size:
                match_indices, first_occurrences = np.unique(
                    candidates[passing], return_index=True
                )
                yield text_idx, match_indices, scores[passing[first_occurrences]]


def _compute_indel_scores(
    lcs_lengths: np.ndarray, total_lengths: np.ndarray
) -> np.ndarray:
    return np.where(
        total_lengths, 200.0 * lcs_lengths / np.maximum(total_lengths, 1), 100.0
    )


def _to_string_list(batch: pa.Array) -> list[str]:
    return [text or "" for text in batch.to_numpy(zero_copy_only=False)]


def _pack_code_points(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack all code points, incremented by one, into a single array with a separator after each text.

    Return the array along with each text's start offset and width (including the separator).
    """
    widths = np.fromiter((len(text) + 1 for text in texts), np.int64, len(texts))
    ends = np.cumsum(widths)
    codes = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), "<u4") + 1
    codes[ends - 1] = _SEPARATOR_CODE
    return codes, ends - widths, widths


def _advance_lcs_state(unmatched: int, match_mask: int, text_mask: int) -> int:
    matches = unmatched & match_mask
    return ((unmatched + matches) | (unmatched ^ matches)) & text_mask


def _to_bitmask(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _popcount_per_text(bitmask: int, starts: np.ndarray, size: int) -> np.ndarray:
    flags = np.unpackbits(
        np.frombuffer(bitmask.to_bytes(size // 8 + 1, "little"), np.uint8),
        bitorder="little",
    )
    return np.add.reduceat(flags, starts, dtype=np.int32)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood 2014)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

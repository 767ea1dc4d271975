"""Exact and near-duplicate detection with MinHash LSH (Broder 1997), which avoids shuffling the texts.

Texts whose signatures match in a band share a bucket. Each text is compared only with the smallest-id text in each of
its buckets, so the cost is linear in the group size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, substring, xxhash64

from concilio.llm.batches import (
    Utf8Buffer,
    sizes_to_offsets,
    to_utf8_bytes,
    map_slices,
    segment_positions,
    mix64,
    rolling_hashes,
)
from concilio.llm.components import connected_components
from concilio.llm.corpus import releasing_shuffles
from concilio.operators.lookup import join_lookup
from concilio.workspace import Checkpoint, checkpoint

SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.5

_MINHASH_MULTIPLIERS = mix64(np.arange(1, 129, dtype=np.uint64)).astype(np.uint32) | 1
# Signatures store two bytes per MinHash value, so each band covers four values.
_BANDS, _BAND_BYTES = 24, 8


def find_duplicate_groups(texts: DataFrame) -> Checkpoint:
    """Return each ``text_id`` that has an exact or near duplicate, with the smallest id in its group as ``group_id``.

    Rows with the same ``lang`` and ``text`` must share a ``text_id``; none of these may be null. Near duplicates have
    the same language and an estimated shingle Jaccard similarity of at least ``MIN_SIMILARITY``. Grouping is transitive.
    """
    with releasing_shuffles(texts.sparkSession):
        signatures = checkpoint(
            map_slices(
                texts.select("text_id", "lang", "text"),
                _compute_signatures,
                "signature binary",
            )
            .groupBy("text_id", "lang", "signature")
            .count()
        ).frame
        near_duplicates = connected_components(
            _links(signatures.filter("signature IS NOT NULL"))
        ).frame.toDF("text_id", "group_id")
        exact_duplicates = signatures.filter("count > 1").selectExpr(
            "text_id", "text_id AS group_id"
        )
        return checkpoint(
            near_duplicates.union(exact_duplicates)
            .groupBy("text_id")
            .agg(expr("min(group_id) AS group_id"))
        )


def _links(signatures: DataFrame) -> DataFrame:
    """Return near-duplicate pairs, verified on full signatures because one shared passage can make a band match."""
    bands = (
        xxhash64("lang", substring("signature", 1 + _BAND_BYTES * band, _BAND_BYTES))
        for band in range(_BANDS)
    )
    bucketed = signatures.select("text_id", explode(array(*bands)).alias("bucket"))
    representatives = (
        bucketed.groupBy("bucket")
        .agg(expr("min(text_id) AS first_id"), expr("count(*) AS n"))
        .filter("n > 1")
    )
    candidates = join_lookup(
        bucketed, representatives.drop("n"), ["bucket"], "inner"
    ).filter("text_id != first_id")
    pairs = checkpoint(candidates.select("text_id", "first_id").distinct()).frame
    candidate_ids = pairs.selectExpr(
        "explode(array(text_id, first_id)) AS text_id"
    ).distinct()
    left_signatures = checkpoint(
        join_lookup(
            signatures.select("text_id", "signature"),
            candidate_ids,
            ["text_id"],
            "semi",
        )
    )
    right_signatures = left_signatures.part(
        left_signatures.frame.toDF("first_id", "first_signature")
    )
    signature_pairs = join_lookup(
        join_lookup(pairs, left_signatures, ["text_id"]), right_signatures, ["first_id"]
    )
    scored_pairs = map_slices(
        signature_pairs,
        _estimate_jaccard,
        "similarity double",
        consumed=["signature", "first_signature"],
    )
    return scored_pairs.filter(col("similarity") >= MIN_SIMILARITY).drop("similarity")


def _compute_signatures(batch: pa.RecordBatch) -> list:
    """Compute each text's MinHash signature, or null if the text is shorter than one shingle."""
    words, offsets = Utf8Buffer.of(
        [text + b" " for text in to_utf8_bytes(batch["text"])]
    ).words()
    shingle_counts = np.maximum(np.diff(offsets) - SHINGLE_WORDS + 1, 0)
    starts = np.repeat(offsets[:-1], shingle_counts) + segment_positions(shingle_counts)
    shingles = rolling_hashes(words, SHINGLE_WORDS)[starts].astype(np.uint32)
    shingle_offsets = sizes_to_offsets(shingle_counts)[:-1][shingle_counts > 0]
    minhashes = [
        np.minimum.reduceat(shingles * multiplier, shingle_offsets)
        for multiplier in _MINHASH_MULTIPLIERS
    ]
    signatures = iter(np.stack(minhashes, axis=1).astype("<u2"))
    return [[next(signatures).tobytes() if count else None for count in shingle_counts]]


def _estimate_jaccard(batch: pa.RecordBatch) -> list:
    left, right = (
        np.frombuffer(b"".join(to_utf8_bytes(batch[name])), "<u2")
        for name in ("signature", "first_signature")
    )
    return [(left == right).reshape(-1, _MINHASH_MULTIPLIERS.size).mean(axis=1)]

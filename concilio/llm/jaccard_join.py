"""Near-duplicate document grouping using an exact Jaccard self-join on parity sketches.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. The remaining sketches are joined on their block signatures. Each document prunes its most frequent blocks (prefix
   filtering), so a widely shared passage produces no candidates unless it makes up most of their texts.
3. Documents that still share a block are verified in size-bounded tiles, which return components rather than pairs.
   The first pass connects each dense cluster at linear cost. The second compares documents that still share a block
   across components, so no match is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from concilio.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    map_arrow_batches,
    map_slices,
    find_run_starts,
    mix64,
    iter_slices,
)
from concilio.llm.components import connected_components
from concilio.llm.corpus import releasing_shuffles, sanitize_text, join_decisions
from concilio.llm.parity import BAND_MASK, SimilarityConfig
from concilio.operators.lookup import join_lookup
from concilio.settings import IntSetting
from concilio.workspace import Checkpoint, checkpoint

# Target number of shingles on each side of a tile. Does not affect results.
TILE_SHINGLES = IntSetting("spark.concilio.tileShingles", 250_000)

# Signatures are shuffled as one array per bucket and batch slice; one row per signature would double the shuffle size.
_BUCKET_SIGNATURES, _MIN_BUCKETS = 1 << 20, 512
# Fixed per-set overhead, added to the shingle count when sizing tiles.
_SET_OVERHEAD = 64
# Blocks shared by at most this many documents rank as equally rare.
_RARE_BLOCK_THRESHOLD = 8


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the group) for each row of ``docs``.

    Words are split on ASCII whitespace, and shingles are compared by their 64-bit hashes. Null texts and texts without
    words match nothing. Rows that share a ``doc_id`` are versions of one document, which gets the matches of all its
    versions. Rows with a null ``doc_id`` cannot be matched and get a null component.
    """
    texts = docs.select(_doc_id_column(), sanitize_text())
    with releasing_shuffles(docs.sparkSession):
        profiles = checkpoint(
            _build_set_profiles(texts, similarity),
            shingles="coalesce(sum(n_shingles), 0)",
        )
        valid_profiles = profiles.frame.filter("doc_id IS NOT NULL AND n_shingles > 0")
        exact_duplicates = checkpoint(_find_exact_duplicates(valid_profiles))
        redundant_ids = exact_duplicates.part(
            exact_duplicates.frame.filter("is_mere_copy").select("doc_id")
        )
        deduplicated_texts = join_lookup(
            texts.filter("doc_id IS NOT NULL"), redundant_ids, ["doc_id"], "anti"
        )

        shared_blocks = _find_shared_blocks(
            deduplicated_texts, similarity, profiles.measures["shingles"]
        )
        candidates = checkpoint(_select_rarest_blocks(shared_blocks, valid_profiles))
        postings = candidates.frame.selectExpr(
            "doc_id", "size(blocks) AS reach", "explode(blocks) AS block"
        )
        sets = _build_shingle_sets(
            join_lookup(
                texts, candidates.frame.select("doc_id").distinct(), ["doc_id"], "semi"
            ),
            similarity,
        )

        initial_components = connected_components(
            _verified_links(_group_by_leader(postings), sets, similarity)
        )
        cross_edges = _verified_links(
            _group_across_components(postings, initial_components), sets, similarity
        )
        components = connected_components(
            initial_components.frame.union(cross_edges).union(
                exact_duplicates.frame.drop("is_mere_copy")
            )
        )
    grouped = join_lookup(
        profiles.frame.select("doc_id", "n_shingles"), components, ["doc_id"]
    )
    return grouped.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Ties on that id are broken by the lowest row hash. Rows with a null id are always kept.
    """
    duplicates = checkpoint(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", expr("doc_id = component_id AS leads"))
        .count()
        .filter("NOT leads OR (leads AND count > 1)")
    )
    ids = duplicates.frame.select("doc_id", "leads")
    unique_rows = join_decisions(docs, duplicates.part(ids), [_doc_id_column()], "anti")
    tied_rows = join_decisions(
        docs, duplicates.part(ids.filter("leads")), [_doc_id_column()], "semi"
    )
    selected_rows = tied_rows.groupBy("doc_id").agg(
        expr("min_by(row, xxhash64(string(row))) AS row")
    )
    return unique_rows.select("row.*").union(selected_rows.select("row.*"))


def _doc_id_column() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _build_set_profiles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, 128-bit digest and number of prunable blocks per band."""

    def build_profile(shingles: np.ndarray) -> tuple:
        prunable_counts = [
            (band, similarity.signatures(shingles, band)[1])
            for band in similarity.bands(shingles.size)
        ]
        return (
            shingles.size,
            xxhash.xxh3_128_digest(shingles.tobytes()),
            prunable_counts,
        )

    return map_slices(
        texts,
        lambda batch: list(
            zip(*map(build_profile, similarity.shingle_sets(batch["text"])))
        ),
        "n_shingles long, digest binary, spares array<struct<band: int, spare: int>>",
    )


def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Return edges from each duplicate ``doc_id`` to ``first_id``, the smallest id with an identical shingle set.

    ``is_mere_copy`` is true if the document has no other version.
    """
    duplicate_groups = (
        profiles.groupBy("digest")
        .agg(expr("min(doc_id) AS first_id"), expr("max(doc_id) AS last_id"))
        .filter("first_id < last_id")
    )
    multi_version_ids = (
        profiles.groupBy("doc_id")
        .agg(expr("min(digest) <> max(digest) AS varies"))
        .filter("varies")
    )
    duplicates = join_lookup(
        profiles.select("doc_id", "digest"), duplicate_groups, ["digest"], "inner"
    ).filter("doc_id > first_id")
    return join_lookup(duplicates, multi_version_ids, ["doc_id"]).selectExpr(
        "doc_id", "first_id", "varies IS NULL AS is_mere_copy"
    )


def _find_shared_blocks(
    texts: DataFrame, similarity: SimilarityConfig, n_shingles: int
) -> DataFrame:
    """Return ``doc_id`` and ``block`` for every signature that occurs more than once."""
    n_buckets = max(_MIN_BUCKETS, n_shingles // _BUCKET_SIGNATURES)

    def bucket_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() + 1
        for batch in batches:
            for batch_slice in iter_slices(batch, BATCH_BYTES):
                yield _partition_into_buckets(
                    *_compute_block_signatures(batch_slice, similarity), n_buckets, salt
                )

    def filter_shared_blocks(bucket: pa.Table) -> pa.Table:
        ids, blocks = (
            bucket[name].combine_chunks().flatten().to_numpy()
            for name in ("ids", "blocks")
        )
        is_duplicate = _find_duplicate_blocks(blocks)[0]
        return pa.table({"doc_id": ids[is_duplicate], "block": blocks[is_duplicate]})

    bucketed = map_arrow_batches(
        texts, bucket_signatures, "bucket long, ids array<long>, blocks array<long>"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        filter_shared_blocks, "doc_id long, block long"
    )


def _compute_block_signatures(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    ids, blocks = [0], [np.empty(0, np.int64)]
    for batch_slice in iter_slices(batch):
        for doc_id, shingles in zip(
            batch_slice["doc_id"].to_pylist(),
            similarity.shingle_sets(batch_slice["text"]),
        ):
            for band in similarity.bands(shingles.size):
                ids.append(doc_id)
                blocks.append(similarity.signatures(shingles, band)[0])
    return np.repeat(ids, [signatures.size for signatures in blocks]), np.concatenate(
        blocks
    )


def _find_duplicate_blocks(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: blocks that occur more than once, and one representative of each distinct block."""
    order = np.argsort(blocks)
    starts = find_run_starts(blocks[order])
    sizes = np.diff(starts, append=blocks.size)
    is_duplicate, is_representative = np.zeros((2, blocks.size), bool)
    is_duplicate[order], is_representative[order[starts]] = (
        np.repeat(sizes > 1, sizes),
        True,
    )
    return is_duplicate, is_representative


def _partition_into_buckets(
    ids: np.ndarray, blocks: np.ndarray, n_buckets: int, salt: int
) -> pa.RecordBatch:
    """Hash-partition signatures into one row per bucket, salting hot keys to avoid skew.

    A signature's hash bucket receives one representative from this slice. Signatures repeated within the slice are
    already known to be shared, so all their occurrences are also sent to a bucket offset by the per-task ``salt``.
    """
    is_duplicate, is_representative = _find_duplicate_blocks(blocks)
    hash_buckets = (mix64(blocks.view(np.uint64)) % np.uint64(n_buckets)).view(np.int64)
    buckets = np.concatenate(
        [
            hash_buckets[is_representative],
            (hash_buckets[is_duplicate] + salt) % n_buckets,
        ]
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    indices = np.concatenate(
        [np.flatnonzero(is_representative), np.flatnonzero(is_duplicate)]
    )[order]
    starts = find_run_starts(buckets[order])
    offsets = np.append(starts, order.size)
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]],
            "ids": to_list_array(ids[indices], offsets),
            "blocks": to_list_array(blocks[indices], offsets),
        }
    )


def _select_rarest_blocks(shared_blocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the shared ``blocks`` per document and band after pruning the most frequent ones (prefix filtering).

    All documents use the same block ordering, so two matching documents both keep their rarest common block.
    """
    doc_blocks = checkpoint(
        shared_blocks.withColumn("band", expr(f"int(block & {BAND_MASK})"))
        .unionByName(
            profiles.selectExpr("doc_id", "inline(spares)"), allowMissingColumns=True
        )
        .groupBy("doc_id", "band")
        .agg(expr("collect_set(block) AS blocks"), expr("min(spare) AS spare"))
        .filter("size(blocks) > spare")
    ).frame.selectExpr(
        "doc_id", "band", "size(blocks) - spare AS kept", "explode(blocks) AS block"
    )
    frequent_blocks = (
        doc_blocks.groupBy("block")
        .agg(expr("count(*) AS holders"))
        .filter(f"holders > {_RARE_BLOCK_THRESHOLD}")
    )
    return (
        join_lookup(doc_blocks, frequent_blocks, ["block"])
        .groupBy("doc_id", "band", "kept")
        .agg(
            expr(
                "slice(sort_array(collect_list(struct(holders, block))).block, 1, kept) AS blocks"
            )
        )
        .select("doc_id", "blocks")
    )


def _build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def serialize_sets(batch: pa.RecordBatch) -> list[list]:
        sets = similarity.shingle_sets(batch["text"])
        return [
            [shingles.size + _SET_OVERHEAD for shingles in sets],
            [shingles.tobytes() for shingles in sets],
        ]

    return checkpoint(
        map_slices(texts.distinct(), serialize_sets, "weight long, shingles binary")
    ).frame


def _group_by_leader(postings: DataFrame) -> DataFrame:
    """Assign each document to the candidate group (``circle``) of the neighbour that retains the most shared blocks.

    That neighbour is the group's leader. The leader and a sample of the group are used as probes.
    """
    leaders = (
        postings.groupBy("block")
        .agg(expr("max(struct(reach, doc_id)) AS leader"), expr("count(*) AS holders"))
        .filter("holders > 1")
        .drop("holders")
    )
    return (
        join_lookup(postings.drop("reach"), leaders, ["block"], "inner")
        .groupBy("doc_id")
        .agg(expr("max(leader).doc_id AS circle"))
        .selectExpr("circle", "explode(array(doc_id, circle)) AS doc_id")
        .distinct()
        .selectExpr(
            "circle",
            "doc_id",
            "doc_id AS component_id",
            "doc_id = circle AS is_probe",
            "true AS is_sampled",
        )
    )


def _group_across_components(postings: DataFrame, components: Checkpoint) -> DataFrame:
    """Assign documents that share a block across components to the candidate group (``circle``) of the largest one.

    Documents outside that component are used as probes.
    """
    component_sizes = components.frame.groupBy("component_id").agg(
        expr("count(*) AS members")
    )
    labelled_postings = join_lookup(
        postings,
        join_lookup(components.frame, component_sizes, ["component_id"]),
        ["doc_id"],
    ).selectExpr(
        "block", "doc_id", "coalesce(component_id, doc_id) AS component_id", "members"
    )
    cross_component_blocks = (
        labelled_postings.groupBy("block")
        .agg(
            expr("max(struct(members, component_id)).component_id AS circle"),
            expr("min(component_id) < max(component_id) AS is_contested"),
        )
        .filter("is_contested")
    )
    return (
        join_lookup(labelled_postings, cross_component_blocks, ["block"], "inner")
        .selectExpr(
            "circle",
            "doc_id",
            "component_id",
            "component_id <> circle AS is_probe",
            "false AS is_sampled",
        )
        .distinct()
    )


def _verified_links(
    circles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components whose documents match within a candidate group (``circle``).

    Only pairs with at least one probe are compared. Each group is partitioned into a grid of tiles, with each probe
    replicated across one row and each member down one column. If ``is_sampled`` is set, the members of the first
    column are also probes.
    """
    tile_size = TILE_SHINGLES.of(circles.sparkSession)
    circles = checkpoint(circles).frame
    grids = (
        circles.join(sets.select("doc_id", "weight"), "doc_id")
        .groupBy("circle")
        .agg(
            expr(
                f"int(ceil(sum(weight) FILTER (WHERE is_probe) / {tile_size})) AS n_rows"
            ),
            expr(f"int(ceil(sum(weight) / {tile_size})) AS n_columns"),
        )
        .filter("n_columns > 1")
    )
    tile_assignments = (
        join_lookup(circles, grids, ["circle"])
        .fillna(1, ["n_rows", "n_columns"])
        .selectExpr(
            "*",
            "pmod(hash(doc_id), n_rows) AS own_row",
            "pmod(hash(doc_id), n_columns) AS own_column",
        )
        .withColumn("is_probe", expr("is_probe OR (is_sampled AND own_column = 0)"))
        .selectExpr(
            "circle",
            "doc_id",
            "component_id",
            """concat(
                if(is_probe, transform(sequence(0, n_columns - 1), c -> (own_row AS r, c, true AS probes)), array()),
                filter(
                    transform(sequence(0, n_rows - 1), r -> (r, own_column AS c, false AS probes)),
                    seat -> NOT is_probe OR seat.r <> own_row)
            ) AS seats""",
        )
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["component_id"].to_numpy()
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        new_labels = similarity.connect(
            shingle_sets, old_labels, tile["probes"].to_numpy()
        )
        merged_ids, indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "doc_id": merged_ids,
                "component_id": new_labels[old_labels != new_labels][indices],
            }
        )

    tiles = tile_assignments.join(sets.drop("weight"), "doc_id").selectExpr(
        "circle", "component_id", "shingles", "inline(seats)"
    )
    return tiles.groupBy("circle", "r", "c").applyInArrow(
        verify_tile, "doc_id long, component_id long"
    )

"""Leader clustering: assign each name to a similar, higher-weight name that leads its cluster."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from concilio.operators.lookup import join_lookup
from concilio.operators.signatures import NameIndex, estimate_signature_counts
from concilio.operators.token_join import TokenSetSearch, build_token_index
from concilio.settings import CLUSTER_BLOCK_PAIRS
from concilio.workspace import Checkpoint, checkpoint

_RANK_EXPR = "struct(-weight AS lightness, name)"
# A signature is hot if the number of names that share it exceeds this multiple of the current round's quota.
_HOT_SIGNATURE_FACTOR = 128
_QUOTA_GROWTH_FACTOR = 4
# Detect hot signatures from a 1-in-N sample of names. This only affects when a name is compared, never its leader.
_HOT_SIGNATURE_SAMPLE_STEP = 4


def cluster_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Cluster distinct, weighted names by token-set score, following the rules of ``assign_cluster_leaders``.

    A large group of near-duplicates would produce quadratically many pairs, but pairs of two followers never affect
    the result. Names are therefore compared in rounds. Each round takes only the top-ranked names of each hot
    signature, up to a quota that grows every round. Names matched to a round's leaders are left out of later rounds.
    """
    names_checkpoint = checkpoint(names)
    search = TokenSetSearch(threshold)
    uncompared = unassigned = build_token_index(names_checkpoint.frame)
    pairs, quota = None, 1

    def accumulate_pairs(batch: NameIndex) -> Checkpoint:
        new_pairs_df = _orient_pairs_by_rank(
            search.pairs_within(uncompared, None if batch is uncompared else batch),
            names_checkpoint,
        )
        return checkpoint(
            new_pairs_df if pairs is None else pairs.frame.union(new_pairs_df)
        )

    while (
        hot_signatures := checkpoint(
            _find_hot_signatures(search.signed(unassigned, "left"), quota)
        )
    ).rows:
        deferred = checkpoint(
            _find_names_over_quota(
                search.signed(unassigned, "left"),
                hot_signatures,
                unassigned,
                names_checkpoint,
                quota,
            )
        )
        batch = unassigned.among(deferred, "left_anti")
        pairs = accumulate_pairs(batch)
        followers_df = (
            _with_tops(pairs)
            .filter("senior_is_top")
            .selectExpr("junior AS name")
            .distinct()
        )
        remaining = checkpoint(
            join_lookup(deferred.frame, pairs.part(followers_df), ["name"], "left_anti")
        )
        uncompared = uncompared.among(batch.stored, "left_anti")
        unassigned = unassigned.among(remaining)
        quota = quota * _QUOTA_GROWTH_FACTOR
    return _with_leaders(names_checkpoint, accumulate_pairs(unassigned))


def assign_cluster_leaders(names: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add a ``leader`` for each ``name``, given its ``weight`` and the similar ``left_name``, ``right_name`` pairs.

    Equivalent to visiting the names by descending weight, then by name, and making each unassigned one the
    leader of all unassigned names similar to it. Similarity is not transitive, so clusters are not connected
    components: the leaders form the greedy maximal independent set, computed in parallel passes (Blelloch,
    Fineman and Shun 2012). Every other name is then assigned to the top-ranked leader it is similar to.
    """
    names_checkpoint = checkpoint(names)
    return _with_leaders(
        names_checkpoint, checkpoint(_orient_pairs_by_rank(pairs_df, names_checkpoint))
    )


def _with_leaders(names: Checkpoint, edges: Checkpoint) -> DataFrame:
    assignments_df = (
        _exclude_edges(edges.frame, "senior", edges.part(_find_followers(edges)))
        .groupBy(col("junior").alias("name"))
        .agg(expr("min(struct(senior_lightness, senior)).senior AS leader"))
    )
    return join_lookup(names.frame, assignments_df, ["name"]).withColumn(
        "leader", expr("coalesce(leader, name)")
    )


def _find_hot_signatures(signatures_df: DataFrame, quota: int) -> DataFrame:
    return (
        estimate_signature_counts(signatures_df, _HOT_SIGNATURE_SAMPLE_STEP)
        .filter(f"holders > {_HOT_SIGNATURE_FACTOR * quota}")
        .select("signature")
    )


def _find_names_over_quota(
    signatures_df: DataFrame,
    hot_signatures: Checkpoint,
    unassigned: NameIndex,
    names: Checkpoint,
    quota: int,
) -> DataFrame:
    """Return the unassigned names that rank outside the top ``quota`` for any of their hot signatures."""
    ranks_df = (
        unassigned.all.select("id", "name")
        .join(names.hint(), "name")
        .selectExpr("id", f"{_RANK_EXPR} AS rank")
    )
    hot_names_df = join_lookup(
        signatures_df.select("signature", "id"),
        hot_signatures,
        ["signature"],
        "left_semi",
    ).join(names.hint(ranks_df), "id")
    # Spark applies the window limit within each task before the shuffle, so a hot signature does not cause skew.
    cutoffs_df = (
        hot_names_df.withColumn(
            "place", row_number().over(Window.partitionBy("signature").orderBy("rank"))
        )
        .filter(f"place = {quota}")
        .selectExpr("signature", "rank AS last_rank")
    )
    return (
        hot_names_df.join(cutoffs_df, "signature")
        .filter("rank > last_rank")
        .select("rank.name")
        .distinct()
    )


def _orient_pairs_by_rank(pairs_df: DataFrame, names: Checkpoint) -> DataFrame:
    """Turn each pair into an edge from the higher-ranked ``senior`` to the ``junior``, with their negated weights."""
    for side in ("left", "right"):
        ranks_df = names.frame.selectExpr(
            f"name AS {side}_name", f"{_RANK_EXPR} AS {side}_rank"
        )
        pairs_df = pairs_df.join(names.hint(ranks_df), f"{side}_name")
    ordered_df = pairs_df.selectExpr(
        "least(left_rank, right_rank) AS high", "greatest(left_rank, right_rank) AS low"
    )
    return ordered_df.selectExpr(
        "high.name AS senior",
        "high.lightness AS senior_lightness",
        "low.name AS junior",
        "low.lightness",
    )


def _with_tops(edges: Checkpoint) -> DataFrame:
    """Add ``senior_is_top``, which is true if the senior has no incoming edge and is therefore a leader."""
    juniors_df = edges.frame.selectExpr(
        "junior AS senior", "false AS senior_is_top"
    ).distinct()
    return join_lookup(edges.frame, edges.part(juniors_df), ["senior"]).fillna(
        {"senior_is_top": True}
    )


def _find_followers(edges: Checkpoint) -> DataFrame:
    """Return the names that are not cluster leaders.

    Each pass range-partitions the unresolved names by rank. Each task processes its partition in rank order, so a
    dependency chain of any length is resolved in one pass as long as it stays within one partition.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_leader: dict[str, bool] = {}
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for junior, incoming_edges in groupby(rows, itemgetter(0)):
            leader_flags = {
                is_top or is_leader.get(senior) for _, senior, is_top in incoming_edges
            }
            if True in leader_flags or None not in leader_flags:
                is_leader[junior] = True not in leader_flags
        yield pa.record_batch(
            {
                "junior": pa.array(
                    [name for name in is_leader if not is_leader[name]], pa.string()
                )
            }
        )

    pairs_per_partition = CLUSTER_BLOCK_PAIRS.of(edges.frame.sparkSession)
    followers_df = edges.frame.select("junior").limit(0)
    while edges.rows:
        partitioned_df = _with_tops(edges).repartitionByRange(
            -(-edges.rows // pairs_per_partition), "lightness", "junior"
        )
        sorted_df = partitioned_df.sortWithinPartitions("lightness", "junior").select(
            "junior", "senior", "senior_is_top"
        )
        new_followers = checkpoint(
            sorted_df.mapInArrow(resolve_partition, "junior string")
        )
        followers_df = followers_df.union(new_followers.frame)
        edges = checkpoint(
            _exclude_edges(
                _exclude_edges(edges.frame, "senior", new_followers),
                "junior",
                new_followers,
            )
        )
    return followers_df


def _exclude_edges(edges: DataFrame, endpoint: str, names: Checkpoint) -> DataFrame:
    """Drop the edges whose ``endpoint`` column has a value in ``names``."""
    return join_lookup(
        edges, names.part(names.frame.toDF(endpoint)), [endpoint], "left_anti"
    )

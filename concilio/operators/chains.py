"""Resolve chains of source-to-target links to their final targets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from concilio.operators.lookup import join_lookup
from concilio.workspace import checkpoint_as_table


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Return the final ``target`` and the number of ``hops`` for each ``source``. Sources must be unique.

    A chain ends at a target that is not itself a source. Both results are null if the chain runs into a cycle.
    Pointer jumping resolves a chain of n links in about log2(n) iterations, and only unresolved rows are
    rewritten. Once an iteration resolves no rows, all remaining rows lead into cycles.
    """
    initial = checkpoint_as_table(
        links_df.selectExpr("source", "target", "1L AS hops", "false AS ended")
    )
    paths_df = unresolved_df = initial.frame
    resolved_df = paths_df.limit(0)
    while True:
        next_hop_df = paths_df.toDF("target", "next_target", "next_hops", "next_ended")
        updated = checkpoint_as_table(
            join_lookup(
                unresolved_df, initial.part(next_hop_df), ["target"]
            ).selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            ),
            ended="count_if(ended)",
        )
        resolved_df = resolved_df.union(updated.frame.filter("ended"))
        unresolved_df = updated.frame.filter("NOT ended")
        paths_df = resolved_df.union(unresolved_df)
        if updated.measures["ended"] in (0, updated.rows):
            return paths_df.selectExpr(
                "source",
                "IF(ended, target, NULL) AS target",
                "IF(ended, hops, NULL) AS hops",
            )

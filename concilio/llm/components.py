"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.operators.lookup import join_lookup
from concilio.workspace import Checkpoint, checkpoint, checkpoint_as_table


def connected_components(edge_list: DataFrame) -> Checkpoint:
    """Return the ``component_id`` of every ``doc_id`` connected to another in ``edge_list`` (two id columns).

    The ``component_id`` is the smallest id in the component. The iteration count is logarithmic in the longest path.
    Neighbours are aggregated rather than collected into lists, so a high-degree node costs no more than its edges.
    """
    edges = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    while True:
        edges = checkpoint_as_table(edges.filter("high > low").distinct()).frame
        nodes = checkpoint(
            edges.selectExpr("stack(2, high, low, low, high) AS (doc_id, neighbour)")
            .groupBy("doc_id")
            .agg(
                expr("least(doc_id, min(neighbour)) AS component_id"),
                expr(
                    "min(neighbour) > doc_id OR min(neighbour) = max(neighbour) AS in_star"
                ),
            ),
            unsettled="count_if(NOT in_star)",
        )
        if not nodes.measures["unsettled"]:
            return nodes.part(nodes.frame.drop("in_star"))
        min_neighbours = nodes.part(
            nodes.frame.selectExpr("doc_id AS low", "component_id")
        )
        large_star = join_lookup(edges, min_neighbours, ["low"]).selectExpr(
            "high", "component_id AS low"
        )
        centres = large_star.groupBy("high").agg(expr("min(low) AS centre"))
        edges = join_lookup(large_star, centres, ["high"]).selectExpr(
            "explode(array(high, low)) AS high", "centre AS low"
        )

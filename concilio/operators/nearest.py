"""Nearest-neighbor search: find the most similar candidate for each name in a short list, with no minimum score."""

from __future__ import annotations

from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

from concilio.functions.kernels import find_best_indel_matches
from concilio.operators.aggregates import first_per_key
from concilio.operators.indel_join import best_indel_match
from concilio.workspace import Checkpoint, checkpoint

_NAMES_PER_TASK = 1024
_CANDIDATES_PER_TASK = 50_000
# At or above this score, a signature join finds a name's best candidate far more cheaply than a full scan.
_MIN_JOIN_THRESHOLD = 80


def nearest_by_indel(names: Checkpoint, candidates: Checkpoint) -> DataFrame:
    """Like ``best_indel_match``, but without a threshold. The ``name`` values must be distinct.

    Signatures cannot prune candidates for a name with no similar candidate, so a full scan is required. One scan
    handles 1,024 names; for longer lists, only names left unmatched by the similarity join fall back to scanning.
    """
    if names.rows <= _NAMES_PER_TASK:
        return _brute_force_nearest(names, candidates)
    matched = checkpoint(best_indel_match(names.frame, candidates, _MIN_JOIN_THRESHOLD))
    unmatched = checkpoint(names.frame.join(matched.hint(), "name", "left_anti"))
    return matched.frame.unionByName(_brute_force_nearest(unmatched, candidates))


def _brute_force_nearest(names: Checkpoint, candidates: Checkpoint) -> DataFrame:
    """Compare all pairs. Each task handles one name bucket and one candidate bucket and emits one match per name."""

    def find_best_matches(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("tie_order")
        queries = query_table["name"].to_pylist() if len(candidate_table) else []
        indices, scores = find_best_indel_matches(
            queries, candidate_table["name"].to_pylist()
        )
        best_matches = (
            candidate_table.drop_columns("name")
            .take(indices)
            .append_column("score", pa.array(scores))
        )
        return best_matches.add_column(
            0, "name", pa.array(queries, query_table["name"].type)
        )

    parallelism = names.frame.sparkSession.sparkContext.defaultParallelism
    name_buckets = max(1, ceil(names.rows / _NAMES_PER_TASK))
    candidate_buckets = max(
        ceil(candidates.rows / _CANDIDATES_PER_TASK), ceil(parallelism / name_buckets)
    )
    num_tasks = name_buckets * candidate_buckets
    # Task t processes name bucket t % name_buckets and candidate bucket t DIV name_buckets.
    queries_df = names.frame.selectExpr(
        "name",
        f"explode(sequence(pmod(hash(name), {name_buckets}), {num_tasks - 1}, {name_buckets})) AS task",
    )
    first_task = f"pmod(hash(name), {candidate_buckets}) * {name_buckets}"
    candidates_df = candidates.frame.selectExpr(
        "*",
        f"explode(sequence({first_task}, {first_task} + {name_buckets - 1})) AS task",
    )
    task_matches_df = (
        queries_df.repartitionById(num_tasks, "task")
        .groupBy("task")
        .cogroup(candidates_df.repartitionById(num_tasks, "task").groupBy("task"))
        .applyInArrow(
            find_best_matches,
            f"name string, {candidates_df.drop('name').schema.toDDL()}, score double",
        )
    )
    return first_per_key(
        task_matches_df.drop("task"), ["name"], ["-score", "tie_order"]
    )

"""Streaming aggregations over viewing events.

A view can be redelivered at any time, so view ids are kept in the deduplication state indefinitely. The
state is evenly distributed across partitions; use the RocksDB state store, as ``build_session`` does, to
keep it off the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.operators.lookup import join_lookup
from concilio.plans.viewing.backfill import VIEWED_TITLE_KEY, filter_missing_ids
from concilio.sources.versioned import UpsertTable
from concilio.streaming.runner import StreamJob
from concilio.workspace import checkpoint


def missing_id_queue(viewing_df: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that tracks the view count and first and last received times for each title viewed without an id."""
    table = UpsertTable(
        viewing_df.sparkSession, f"{out_dir}/missing_id_queue", VIEWED_TITLE_KEY
    )
    queue_df = (
        filter_missing_ids(viewing_df)
        .select("view_id", *VIEWED_TITLE_KEY, "received_at")
        .dropDuplicates(["view_id"])
        .groupBy(*VIEWED_TITLE_KEY)
        .agg(
            expr("count(*) AS n_views"),
            expr("min(received_at) AS first_received_at"),
            expr("max(received_at) AS last_received_at"),
        )
    )
    return StreamJob(queue_df, table.upsert, table, queue_df.schema.toDDL(), "update")


def id_coverage(viewing_df: DataFrame, titles_df: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that counts views per date and platform by id status: missing, in the registry, or unknown."""
    table = UpsertTable(
        titles_df.sparkSession, f"{out_dir}/id_coverage", ["view_date", "platform"]
    )
    known_ids = checkpoint(
        titles_df.selectExpr("title_id AS external_id", "true AS known")
    )
    views_df = viewing_df.selectExpr(
        "view_id", "date(viewed_at) AS view_date", "platform", "external_id"
    )
    count_conditions = {
        "n_views": "true",
        "n_missing": "external_id IS NULL",
        "n_known": "known",
        "n_unknown": "external_id IS NOT NULL AND known IS NULL",
    }

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*table.keys).agg(
            *(expr(f"sum({name}) AS {name}") for name in count_conditions)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate before the join to reduce each hot key to one row per date and platform.
        id_counts_df = checkpoint(
            batch_df.groupBy(*table.keys, "external_id").count()
        ).frame
        counts_df = join_lookup(id_counts_df, known_ids, ["external_id"]).selectExpr(
            *table.keys,
            *(
                f"IF({condition}, count, 0) AS {name}"
                for name, condition in count_conditions.items()
            ),
        )
        table.merge(counts_df, batch_id, sum_counts)

    schema = ", ".join(
        [
            "view_date date",
            "platform string",
            *(f"{name} bigint" for name in count_conditions),
        ]
    )
    return StreamJob(views_df.dropDuplicates(["view_id"]), process_batch, table, schema)

"""Run a streaming query that writes to an upsert table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from concilio.sources.versioned import UpsertTable
from concilio.sources.warehouse import empty_table


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` handler, and the target table with its schema."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    table: UpsertTable
    schema: str
    output_mode: str = "append"

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, e.g. with ``processingTime="1 minute"``. Checkpoints are stored next to the table."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.table.path}_progress")
            .foreachBatch(self.on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table, which is empty if no file has arrived yet."""
        self.start(availableNow=True).awaitTermination()
        return (
            self.table.read()
            if self.table.exists()
            else empty_table(self.table.spark, self.schema)
        )

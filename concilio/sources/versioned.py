"""Versioned Parquet tables that a job can both read and rewrite.

Each write goes to a new version folder and readers only see committed versions, so a job that fails
midway leaves the table unchanged. This module never deletes data: expire old versions with the
storage system's retention policy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from concilio.operators.aggregates import last_per_key
from concilio.operators.lookup import equi_join
from concilio.sources.paths import find_files
from concilio.sources.sinks import write_table
from concilio.workspace import checkpoint


@dataclass(frozen=True)
class _VersionedStore:
    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        success_markers = find_files(self.spark, self.path, "v[0-9]*/_SUCCESS")
        return sorted(int(marker.split("/")[-2][1:]) for marker in success_markers)

    def exists(self) -> bool:
        return bool(self.versions())

    def latest(self) -> int:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return versions[-1]

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}"


@dataclass(frozen=True)
class VersionedTable(_VersionedStore):
    """A table in which every version is a full snapshot."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._folder(self.latest()))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new version and read it back. The rows may be derived from the current version."""
        return write_table(rows, self._folder(max(self.versions(), default=0) + 1))


@dataclass(frozen=True)
class UpsertTable(_VersionedStore):
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each batch writes only its changed rows, and reads return the latest row per key. A full snapshot
    is written every ``snapshot_every`` batches, which limits the number of versions a reader must merge.
    """

    keys: Sequence[str]
    snapshot_every: int = 20

    def read(self) -> DataFrame:
        return self._as_of(self.latest()).drop("batch_id")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch with at most one row per key. Idempotent: a replayed batch is not written again."""
        if batch_id in self.versions():
            # The batch must still be consumed for the stream to commit its state.
            updates_df.write.format("noop").mode("append").save()
            return
        updates_df = updates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            updates_df = last_per_key(
                self._as_of(batch_id - 1).unionByName(updates_df),
                self.keys,
                ["batch_id"],
            )
        write_table(updates_df, self._folder(batch_id))

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a micro-batch into the table. ``combine`` must return one row per key and accept its own output."""
        updates_df = combine(batch_df)
        if batch_id > 0:
            batch_checkpoint = checkpoint(updates_df)
            updates_df = combine(
                batch_checkpoint.frame.unionByName(
                    self.before(batch_id, batch_checkpoint)
                )
            )
        self.upsert(updates_df, batch_id)

    def before(self, batch_id: int, updated_keys: Checkpoint) -> DataFrame:
        """Return the rows for ``updated_keys`` as of the previous batch. Requires ``batch_id > 0``."""
        return equi_join(
            self._as_of(batch_id - 1), updated_keys.hint(), self.keys, "left_semi", True
        ).drop("batch_id")

    def _as_of(self, batch_id: int) -> DataFrame:
        snapshot_id = batch_id - batch_id % self.snapshot_every
        df = self.spark.read.parquet(
            *map(self._folder, range(snapshot_id, batch_id + 1))
        )
        return (
            df if snapshot_id == batch_id else last_per_key(df, self.keys, ["batch_id"])
        )

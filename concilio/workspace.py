"""Intermediate results that outlive an executor, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from concilio.functions.text import quoted
from concilio.settings import BROADCAST_BYTES
from concilio.sources.paths import qualify_path

_FIELD_BYTES = 12
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType, VariantType)


def get_shared_dir(spark: SparkSession) -> str:
    """Set up and return the checkpoint folder shared by all executors. Only local mode falls back to a temp folder."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = context.getCheckpointDir()
    folder = configured_dir or active_dir
    if folder is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="concilio-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if (
        active_dir is None
        or configured_dir
        and not active_dir.startswith(
            f"{qualify_path(spark, configured_dir).rstrip('/')}/"
        )
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    return out_dir or f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def fits_broadcast(spark: SparkSession, size_bytes: float) -> bool:
    return size_bytes <= BROADCAST_BYTES.of(spark)


@dataclass(frozen=True)
class Checkpoint:
    """A materialized DataFrame with observed size statistics that are reliable for choosing a join strategy."""

    frame: DataFrame
    rows: int
    size_bytes: int
    measures: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.frame.sparkSession, self.size_bytes)

    def part(self, subset_df: DataFrame) -> Checkpoint:
        """Wrap a subset of the rows or columns, reusing this checkpoint's statistics as upper bounds."""
        return replace(self, frame=subset_df)

    def bound(self, derived_df: DataFrame) -> Checkpoint:
        """Wrap a lookup no larger than this table, checkpointing it only if this table is too large to broadcast."""
        return self.part(derived_df) if self.is_small else checkpoint(derived_df)

    def hint(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return ``frame``, or a ``derived_df`` no larger than it, with a broadcast hint if this checkpoint is small."""
        frame = self.frame if derived_df is None else derived_df
        return broadcast(frame) if self.is_small else frame


def checkpoint(frame: DataFrame | Checkpoint, **measures: str) -> Checkpoint:
    """Materialize ``frame`` in the shared folder, collecting its row count and size in the same pass.

    ``measures`` are additional SQL aggregates to observe. An existing ``Checkpoint`` is returned unchanged.
    """
    if isinstance(frame, Checkpoint):
        return frame
    get_shared_dir(frame.sparkSession)
    return _checkpoint_with_metrics(
        frame, measures, lambda observed_df: observed_df.checkpoint()
    )


def checkpoint_as_table(frame: DataFrame, **measures: str) -> Checkpoint:
    """Checkpoint ``frame`` as a Parquet table, for use in iterative self-joins.

    A regular checkpoint inherits the optimizer's size estimate, which is squared on each iteration until
    the number is so large that query planning stalls. A Parquet table reports its actual size.
    """

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        path = output_folder(frame.sparkSession)
        observed_df.write.parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    return _checkpoint_with_metrics(frame, measures, write_and_reload)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def checkpoint_all(*frames: DataFrame) -> list[Checkpoint]:
    """Checkpoint independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession,
        *(lambda frame=frame: checkpoint(frame) for frame in frames),
    )


def _checkpoint_with_metrics(
    frame: DataFrame,
    measures: Mapping[str, str],
    materialize: Callable[[DataFrame], DataFrame],
) -> Checkpoint:
    size_exprs = [f"{_FIELD_BYTES * (len(frame.schema) + 1)}L"] + [
        f"coalesce(octet_length(CAST({quoted(field.name)} AS string)), 0)"
        for field in frame.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    agg_exprs = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({' + '.join(size_exprs)}), 0)",
        **measures,
    }
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
    )
    metrics = observation.get
    return Checkpoint(
        materialized_df, metrics.pop("_rows"), metrics.pop("_bytes"), metrics
    )

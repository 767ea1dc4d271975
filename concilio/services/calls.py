"""External service clients backed by a call log. Jobs submit requests, then read the responses from the log.

A recorded service only replays an existing log. A live service calls a provider from the executors and
appends to its log, so the same DataFrame logic handles both.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_extract, when

from concilio.sources.paths import is_write_complete
from concilio.sources.sinks import write_table
from concilio.sources.warehouse import empty_table
from concilio.workspace import Checkpoint, checkpoint, output_folder

# Takes a request and returns the HTTP status and response body. May raise an exception.
Provider = Callable[[str], tuple[int | None, str | None]]
# Adds the boolean column ``succeeded`` to a DataFrame of calls.
ResponseValidator = Callable[[DataFrame], DataFrame]

CALL_ORDER = ("called_at", "call_id")
HTTP_TOO_MANY_REQUESTS = 429

_LOG_SCHEMA = """
    call_id bigint, called_at timestamp_ntz, request string, http_status int, reply string, attempt int"""
_RETRY_DELAY_PATTERN = r"""retryDelay['"]?\s*:\s*['"]?0*([1-9][0-9]*)(?:\.[0-9]+)?s"""
_CALLS_PER_WORKER_MINUTE = 30
_MAX_WORKERS = 1000


def status_ok(calls: DataFrame) -> DataFrame:
    """Mark calls with HTTP status 200 as succeeded. This is the default ``ResponseValidator``."""
    return calls.selectExpr("*", "http_status <=> 200 AS succeeded")


def backoff_seconds() -> Column:
    """Return the retry delay: the one a rate-limit response specifies, otherwise capped exponential backoff."""
    requested_delay = regexp_extract("reply", _RETRY_DELAY_PATTERN, 1).try_cast(
        "bigint"
    )
    rate_limit_delay = coalesce(
        requested_delay, expr("bigint(least(60, 2 * pow(2, attempt)))")
    )
    return when(
        col("http_status") == HTTP_TOO_MANY_REQUESTS, rate_limit_delay
    ).otherwise(expr("bigint(least(30, pow(2, attempt)))"))


class Service(Protocol):
    is_live: bool

    def ask(
        self, requests: DataFrame, validator: ResponseValidator = status_ok
    ) -> None:
        """Ensure that each ``request`` has been attempted."""

    def calls(self) -> DataFrame:
        """Return the call log: ``call_id``, ``called_at``, ``request``, ``http_status`` and ``reply``."""

    def attempts(self) -> DataFrame:
        """Return the calls within the retry limit, each with its zero-based ``attempt`` number."""


@dataclass(frozen=True)
class RecordedService:
    """Replays one service's calls from a ``service_calls`` table, without sending requests or sleeping."""

    service_calls: DataFrame
    name: str
    max_attempts: int = 6
    is_live = False

    def ask(
        self, requests: DataFrame, validator: ResponseValidator = status_ok
    ) -> None:
        """Do nothing, since a recorded service cannot send new requests."""

    def calls(self) -> DataFrame:
        return self.service_calls.filter(col("service") == self.name).drop("service")

    def attempts(self) -> DataFrame:
        # Spark applies the limit per task before the shuffle, so a heavily repeated request does not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("request").orderBy(*CALL_ORDER)
        )
        return (
            self.calls()
            .withColumn("attempt", row_number)
            .filter(f"attempt <= {self.max_attempts}")
            .withColumn("attempt", expr("attempt - 1"))
        )


@dataclass(frozen=True)
class LiveService:
    """Calls ``provider`` with a global rate limit and retries, and logs every call to ``log_dir``.

    Calls are committed to the log every few minutes and successful requests are never resent, so a restart
    loses little work. Losing an executor repeats its uncommitted calls, so providers must tolerate duplicates.
    """

    spark: SparkSession
    provider: Provider
    log_dir: str
    calls_per_minute: int = 8
    max_attempts: int = 6
    minutes_per_commit: float = 5
    sleep: Callable[[float], None] = time.sleep
    is_live = True

    def ask(
        self, requests: DataFrame, validator: ResponseValidator = status_ok
    ) -> None:
        pending = requests.select("request").distinct()
        for attempt in range(self.max_attempts):
            to_send = self._unanswered(pending, validator)
            if not to_send.rows:
                return
            num_commits = ceil(
                to_send.rows / (self.calls_per_minute * self.minutes_per_commit)
            )
            # Each worker is one task that sends requests sequentially, with an equal share of the rate limit.
            num_workers = min(
                ceil(
                    min(self.calls_per_minute, to_send.rows) / _CALLS_PER_WORKER_MINUTE
                ),
                _MAX_WORKERS,
            )
            # Partition by commit so that each commit reads only its own requests.
            partitioned = to_send.frame.withColumn(
                "commit", expr(f"pmod(hash(request), {num_commits})")
            ).repartition("commit")
            staged = write_table(
                partitioned, output_folder(self.spark), partition_by=["commit"]
            )
            for commit_id in range(num_commits):
                self._call(
                    staged.filter(col("commit") == commit_id), attempt, num_workers
                )
            pending = to_send.frame.select("request")

    def calls(self) -> DataFrame:
        return self.attempts().drop("attempt")

    def attempts(self) -> DataFrame:
        if not is_write_complete(self.spark, self.log_dir):
            return empty_table(self.spark, _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_dir)

    def _unanswered(
        self, requests: DataFrame, validator: ResponseValidator
    ) -> Checkpoint:
        """Return the requests without a successful call, each with its backoff expiry in epoch seconds."""
        called_at_seconds = expr(
            "timestampdiff(MILLISECOND, TIMESTAMP_NTZ '1970-01-01', called_at) / 1000"
        )
        request_status = (
            validator(self.attempts())
            .groupBy("request")
            .agg(
                F.max("succeeded").alias("answered"),
                F.max(called_at_seconds + backoff_seconds()).alias("not_before"),
            )
        )
        return checkpoint(
            requests.join(request_status, "request", "left")
            .filter("answered IS NOT TRUE")
            .selectExpr("request", "coalesce(not_before, 0) AS not_before")
        )

    def _call(self, requests: DataFrame, attempt: int, num_workers: int) -> None:
        interval = 60 / (self.calls_per_minute // num_workers)
        provider, sleep = self.provider, self.sleep

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker_id = TaskContext.get().partitionId()
            last_call_time = time.time()
            for row in (row for batch in batches for row in batch.to_pylist()):
                sleep(
                    max(
                        0.0,
                        max(last_call_time + interval, row["not_before"]) - time.time(),
                    )
                )
                last_call_time = time.time()
                try:
                    status, body = provider(row["request"])
                except Exception as error:
                    status, body = None, str(error)
                timestamp_us = time.time_ns() // 1000
                yield pa.record_batch(
                    {
                        "call_id": [timestamp_us * _MAX_WORKERS + worker_id],
                        "called_at": pa.array([timestamp_us], pa.timestamp("us")),
                        "request": [row["request"]],
                        "http_status": pa.array([status], pa.int32()),
                        "reply": pa.array([body], pa.string()),
                        "attempt": pa.array([attempt], pa.int32()),
                    }
                )

        partitioned = requests.repartition(num_workers).sortWithinPartitions(
            "not_before", "request"
        )
        partitioned.mapInArrow(send_requests, _LOG_SCHEMA).write.mode("append").parquet(
            self.log_dir
        )

"""Poll the exchange-rate service and parse its responses."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from concilio.functions.dates import from_epoch_seconds
from concilio.functions.json_text import (
    json_integer,
    json_is_true,
    json_number,
    json_text,
    parse_json,
    with_json_columns,
)
from concilio.operators.columns import with_pushdown_barrier
from concilio.services.calls import LiveService, Provider
from concilio.sources.sinks import write_tables
from concilio.sources.warehouse import literal_table

# Loosely typed fields stay VARIANT so that a single unexpected value cannot null out the whole payload.
PAYLOAD_SCHEMA = "struct<success: variant, timestamp: variant, source: string, quotes: variant, error: variant>"


def build_live_service(
    spark: SparkSession, provider: Provider, log_dir: str
) -> LiveService:
    return LiveService(spark, provider, log_dir, calls_per_minute=120, max_attempts=3)


def poll(
    spark: SparkSession,
    provider: Provider,
    base_currencies: Sequence[str],
    log_dir: str,
) -> DataFrame:
    """Request the current rates for each base currency and return the call log for this and all earlier polls."""
    service = build_live_service(spark, provider, f"{log_dir}/poll={time.time_ns()}")
    service.ask(literal_table(spark, base_currencies, "request"), with_payload)
    return spark.read.parquet(log_dir).drop("poll")


def with_payload(calls: DataFrame) -> DataFrame:
    """Add the parsed ``payload`` and a ``succeeded`` flag, true if the response is valid JSON that reports success."""
    parsed = with_json_columns(
        calls, payload=parse_json("reply").try_cast(PAYLOAD_SCHEMA)
    )
    return with_pushdown_barrier(parsed, "payload", parsed.payload).withColumn(
        "succeeded", json_is_true("payload.success")
    )


def quotes(calls: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per successful call and currency pair, with the call's ``passthrough_columns`` first."""
    return (
        with_payload(calls)
        .withColumn(
            "ts_utc", from_epoch_seconds(json_number("payload.timestamp", or_text=True))
        )
        .selectExpr(
            *passthrough_columns,
            "explode(IF(succeeded, try_cast(payload.quotes AS map<string, variant>), NULL)) AS (pair, quote)",
            "payload.source AS source_currency",
            "ts_utc",
        )
        .withColumn("rate", json_number("quote"))
        .selectExpr(
            *passthrough_columns,
            "pair",
            "right(pair, 3) AS currency",
            "rate",
            "source_currency",
            "ts_utc",
        )
    )


def with_error(parsed: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``error_info`` to the result of ``with_payload``; null if absent from the payload."""
    return parsed.withColumns(
        {
            "error_code": json_integer("payload.error", "$.code", "int", or_text=True),
            "error_info": json_text("payload.error", "$.info"),
        }
    )


def get_failed_calls(calls: DataFrame) -> DataFrame:
    """Return the failed calls with the error reported by the service."""
    return with_error(with_payload(calls).filter("NOT succeeded")).select(
        "call_id", "called_at", "request", "http_status", "error_code", "error_info"
    )


def load_quotes(calls: DataFrame, out_dir: str) -> DataFrame:
    """Write the parsed quotes and the failed calls, and return the quotes."""
    outputs = {
        "rate_quotes": quotes(calls, "call_id"),
        "failed_rate_calls": get_failed_calls(calls),
    }
    return write_tables(outputs, out_dir)["rate_quotes"]

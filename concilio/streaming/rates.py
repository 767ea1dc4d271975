"""Compute daily closing rates from a stream of polled API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from concilio.functions.dates import to_local_timestamp
from concilio.plans.rates.payloads import get_failed_calls, quotes
from concilio.sources.sinks import write_table
from concilio.sources.versioned import UpsertTable
from concilio.streaming.runner import StreamJob

_SCHEMA = "pair string, rate_date date, rate double, ts_utc timestamp, n_quotes bigint, call_id bigint"


def daily_rates(calls_df: DataFrame, out_dir: str) -> StreamJob:
    """Build a job that maintains the latest rate, its ``call_id`` and the quote count per pair and UTC quote date."""
    table = UpsertTable(
        calls_df.sparkSession, f"{out_dir}/daily_rates", ["pair", "rate_date"]
    )

    def aggregate_daily_rates(rates_df: DataFrame) -> DataFrame:
        return (
            rates_df.groupBy(*table.keys)
            .agg(
                expr("max(struct(ts_utc, call_id, rate)) AS latest"),
                expr("sum(n_quotes) AS n_quotes"),
            )
            .select(
                *table.keys,
                "latest.rate",
                "latest.ts_utc",
                "n_quotes",
                "latest.call_id",
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            get_failed_calls(batch_df),
            f"{out_dir}/failed_rate_calls/batch_id={batch_id}",
        )
        quotes_df = (
            quotes(batch_df, "call_id")
            .filter("rate IS NOT NULL AND ts_utc IS NOT NULL")
            .withColumn("rate_date", to_local_timestamp("ts_utc", "UTC").cast("date"))
            .selectExpr(*table.keys, "rate", "ts_utc", "1L AS n_quotes", "call_id")
        )
        table.merge(quotes_df, batch_id, aggregate_daily_rates)

    return StreamJob(calls_df, process_batch, table, _SCHEMA)

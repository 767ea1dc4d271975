"""Exchange-rate queries over a directory of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concilio.plans.rates import payloads, weekly
from concilio.plans.rates.weekly import CURRENCIES, RUN_DATE, YEAR
from concilio.services.calls import Provider, RecordedService
from concilio.sources.tables import Tables
from concilio.workspace import output_folder


def live_rate_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    provider: Provider | None = None,
    bases: Sequence[str] = ("USD",),
) -> DataFrame:
    """Flatten the polled payloads into quotes and report the failed calls.

    If given, ``provider`` is polled once per run for each base currency in ``bases``. The result includes earlier polls.
    """
    out_dir = output_folder(spark, out_dir)
    if provider:
        calls = payloads.poll(spark, provider, bases, f"{out_dir}/live_rate_calls")
    else:
        calls = RecordedService(
            Tables(spark, data_dir)["service_calls"], "rates_live"
        ).calls()
    return payloads.load_quotes(calls, out_dir)


def rate_calendar_status(
    spark: SparkSession, data_dir: str, year: int = YEAR, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fetch status of each Monday's rates."""
    return weekly.get_calendar_status(
        _build_recorded_service(Tables(spark, data_dir)).calls(), year, run_date
    )


def weekly_rate_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = YEAR,
    run_date: date = RUN_DATE,
    currencies: Sequence[str] = CURRENCIES,
    strict: bool = False,
    provider: Provider | None = None,
) -> DataFrame:
    """Write the weekly rates and their changes, from recorded calls or from a ``provider`` queried by ISO date."""
    out_dir = output_folder(spark, out_dir)
    if provider:
        service = payloads.build_live_service(spark, provider, f"{out_dir}/rate_calls")
    else:
        service = _build_recorded_service(Tables(spark, data_dir))
    return weekly.build_history(service, out_dir, year, run_date, currencies, strict)


def weekly_rate_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekly rates to wide format."""
    return weekly.pivot_rates(load_recorded_history(Tables(spark, data_dir)))


def weekly_change_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the weekly percentage changes to wide format."""
    return weekly.pivot_rate_changes(load_recorded_history(Tables(spark, data_dir)))


def load_recorded_history(tables: Tables) -> DataFrame:
    return weekly.history(_build_recorded_service(tables).calls())


def _build_recorded_service(tables: Tables) -> RecordedService:
    return RecordedService(tables["service_calls"], "rates_historical")

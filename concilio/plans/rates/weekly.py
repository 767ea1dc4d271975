"""Weekly (Monday) USD exchange rates for one year, with week-over-week changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from concilio.functions.dates import list_mondays, to_local_timestamp
from concilio.functions.numbers import as_percent
from concilio.operators.aggregates import last_per_key, pivot_wide
from concilio.operators.changes import with_period_change
from concilio.plans.rates.payloads import quotes, with_error, with_payload
from concilio.services.calls import CALL_ORDER, Service
from concilio.sources.sinks import write_table, write_tables
from concilio.workspace import checkpoint_all

YEAR = 2025
RUN_DATE = date(2026, 1, 1)
CURRENCIES = ("ARS", "BRL", "MXN", "COP", "PEN", "CLP")
LOCAL_ZONE = "America/Argentina/Buenos_Aires"


class MissingRatesError(RuntimeError):
    """Raised in strict mode when rates could not be fetched for one or more Mondays."""


def build_weekly_calendar(spark: SparkSession, year: int, run_date: date) -> DataFrame:
    """Return one row per Monday of the year to date, with its ``week_date`` and rates ``request``."""
    mondays = list_mondays(year, run_date)
    start_date = mondays[0] if mondays else run_date
    weeks = spark.range(len(mondays), numPartitions=1).selectExpr(
        f"DATE '{start_date}' + int(7 * id) AS week_date"
    )
    return weeks.selectExpr("week_date", "string(week_date) AS request")


def get_calendar_status(
    calls: DataFrame, year: int = YEAR, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each Monday's fetch status: 'ok', 'missing' (never requested) or 'failed' (with the last error)."""
    call_stats = (
        with_error(with_payload(_filter_monday_calls(calls, year, run_date)))
        .groupBy("request")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(succeeded) AS good"),
            expr(
                f"max(struct({', '.join(CALL_ORDER)}, error_code, error_info)) AS last"
            ),
        )
    )
    return (
        build_weekly_calendar(calls.sparkSession, year, run_date)
        .join(call_stats, "request", "left")
        .selectExpr(
            "week_date",
            "coalesce(calls, 0) AS n_calls",
            "coalesce(good, 0) AS n_good",
            "CASE WHEN good > 0 THEN 'ok' WHEN good = 0 THEN 'failed' ELSE 'missing' END AS status",
            "IF(good = 0, last.error_code, NULL) AS error_code",
            "IF(good = 0, last.error_info, NULL) AS error_info",
        )
    )


def history(
    calls: DataFrame,
    year: int = YEAR,
    run_date: date = RUN_DATE,
    currencies: Sequence[str] = CURRENCIES,
) -> DataFrame:
    """Return one rate per Monday and currency pair, with the change from the pair's previous available rate.

    Rates come from each Monday's latest successful payload.
    """
    successful_calls = with_payload(_filter_monday_calls(calls, year, run_date)).filter(
        "succeeded"
    )
    payloads = successful_calls.selectExpr(
        "try_cast(request AS date) AS week_date", *CALL_ORDER, "reply"
    )
    latest_payloads = last_per_key(payloads, ["week_date"], CALL_ORDER)
    rates = (
        quotes(latest_payloads, "week_date")
        .filter(expr("rate IS NOT NULL") & col("currency").isin(*currencies))
        .drop("source_currency")
        .withColumn("ts_local", to_local_timestamp("ts_utc", LOCAL_ZONE))
    )
    return with_period_change(
        rates, ["pair"], "week_date", "rate", relative="wow_change", absolute="delta"
    )


def pivot_rates(
    weekly_rates: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Pivot the rates to one column per currency."""
    return _pivot_by_currency(weekly_rates, "rate", currencies)


def pivot_rate_changes(
    weekly_rates: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Pivot the week-over-week percentage changes to one column per currency."""
    return _pivot_by_currency(
        weekly_rates.withColumn("change", as_percent("wow_change")),
        "change",
        currencies,
    )


def build_history(
    service: Service,
    out_dir: str,
    year: int = YEAR,
    run_date: date = RUN_DATE,
    currencies: Sequence[str] = CURRENCIES,
    strict: bool = False,
) -> DataFrame:
    """Fetch rates for any outstanding Mondays, then write the history, its pivoted views and the gap report.

    With ``strict``, a Monday without rates raises ``MissingRatesError`` before the stored history is modified.
    """
    service.ask(
        build_weekly_calendar(service.calls().sparkSession, year, run_date),
        with_payload,
    )
    calls = service.calls()
    weekly_rates, gaps = checkpoint_all(
        history(calls, year, run_date, currencies),
        get_calendar_status(calls, year, run_date).filter("status != 'ok'"),
    )
    if strict and gaps.rows:
        first_gap = (
            write_table(gaps.frame, f"{out_dir}/failed_mondays")
            .orderBy("week_date")
            .first()
        )
        raise MissingRatesError(
            f"{gaps.rows} Mondays have no rates; the first, {first_gap.week_date}, is {first_gap.status}"
            f" (code {first_gap.error_code}: {first_gap.error_info})"
        )
    outputs = {
        "weekly_rate_history": weekly_rates.frame,
        "weekly_rate_wide": pivot_rates(weekly_rates.frame, currencies),
        "weekly_change_wide": pivot_rate_changes(weekly_rates.frame, currencies),
        "failed_mondays": gaps.frame,
    }
    return write_tables(outputs, out_dir)["weekly_rate_history"]


def _filter_monday_calls(calls: DataFrame, year: int, run_date: date) -> DataFrame:
    date_literals = ", ".join(f"'{monday}'" for monday in list_mondays(year, run_date))
    return calls.filter(f"request IN ({date_literals})" if date_literals else "false")


def _pivot_by_currency(
    df: DataFrame, value_col: str, currencies: Sequence[str]
) -> DataFrame:
    return pivot_wide(
        df,
        "week_date",
        "currency",
        value_col,
        {code: code.lower() for code in sorted(currencies)},
    )

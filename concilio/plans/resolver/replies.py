"""Parse the resolver's call log into reply items, batch outcomes and per-case answers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from concilio.functions.json_text import (
    is_json_list,
    is_json_object,
    json_integer,
    json_number,
    json_string,
    json_text,
    parse_embedded_json,
    parse_json,
    with_json_columns,
)
from concilio.operators.aggregates import first_per_key, nulls_last
from concilio.plans.resolver.requests import CASE_NAME_COLUMNS
from concilio.services.calls import CALL_ORDER, Service, backoff_seconds

ANSWER_COLUMNS = ("ai_brand", "ai_advertiser", "confidence", "reason", "sources")
# Fallback SQL literals for ANSWER_COLUMNS, used when every attempt for a batch has failed.
FAILED_ANSWER = ("''", "'unknown'", "0D", "'retry_failed'", "NULL")


def with_verdict(calls: DataFrame) -> DataFrame:
    """Add a ``succeeded`` flag that is true if the call returned a JSON array, even an empty one."""
    return (
        _with_parsed_reply(calls)
        .withColumn("succeeded", is_json_list("document"))
        .drop("document")
    )


def parse_reply_items(calls: DataFrame) -> DataFrame:
    """Explode replies into one row per JSON object, standalone or in an array, with its unvalidated ``case_id``."""
    return (
        _with_parsed_reply(calls.filter("http_status = 200"))
        .selectExpr(
            "call_id",
            "document",
            "try_variant_get(document, '$', 'array<variant>') AS items",
        )
        .selectExpr(
            "call_id",
            "items IS NOT NULL AS in_list",
            "posexplode(coalesce(items, array(document))) AS (item_no, item)",
        )
        .filter(is_json_object("item"))
        .select(
            "call_id",
            "item_no",
            "in_list",
            json_integer("item", "$.id").alias("case_id"),
            json_string("item", "$.brand").alias("ai_brand"),
            json_string("item", "$.advertiser").alias("ai_advertiser"),
            json_number("item", "$.confidence", or_text=True).alias("confidence"),
            json_string("item", "$.reason").alias("reason"),
            json_string("item", "$.sources").alias("sources"),
        )
    )


def get_batch_outcomes(service: Service) -> DataFrame:
    """Return the outcome, attempt count and total scheduled backoff for each ``request``."""
    sorted_attempts_sql = (
        f"sort_array(collect_list(struct({', '.join(CALL_ORDER)}, succeeded, backoff)))"
    )
    return (
        with_verdict(service.attempts())
        .withColumn("backoff", backoff_seconds())
        .groupBy("request")
        .agg(expr(f"{sorted_attempts_sql} AS tries"))
        .selectExpr(
            "*", "nullif(int(array_position(tries.succeeded, true)), 0) AS success"
        )
        .selectExpr(
            "request",
            "tries[0].call_id AS first_call_id",
            "IF(success IS NULL, 'retry_failed', 'ok') AS outcome",
            "get(tries.call_id, success - 1) AS ok_call_id",
            "coalesce(success, size(tries)) AS attempts",
            """aggregate(slice(tries.backoff, 1, coalesce(success - 1, size(tries))), 0L,
                         (waited, backoff) -> waited + backoff) AS wait_seconds""",
        )
    )


def get_latest_answers(
    service: Service, key_cols: Sequence[str] = CASE_NAME_COLUMNS
) -> DataFrame:
    """Return the latest answer for each distinct case, keyed by the request fields in ``key_cols``.

    Reply items are joined only to the IDs in their own request, keeping the first item for each ID, so a
    malformed reply cannot duplicate cases or answer cases from another batch.
    """
    requested_cases = (
        with_json_columns(
            get_batch_outcomes(service),
            cases=parse_json("request").try_cast("array<variant>"),
        )
        .selectExpr(
            "first_call_id",
            "outcome",
            "ok_call_id AS call_id",
            "explode(cases) AS entry",
        )
        .filter(is_json_object("entry"))
        .withColumns({name: json_text("entry", f"$.{name}") for name in key_cols})
        .withColumn("case_id", json_integer("entry", "$.id"))
        .drop("entry")
    )
    reply_items = first_per_key(
        parse_reply_items(service.calls()), ["call_id", "case_id"], ["item_no"]
    )
    answer_exprs = [
        f"IF(outcome = 'ok', {name}, {fallback}) AS {name}"
        for name, fallback in zip(ANSWER_COLUMNS, FAILED_ANSWER)
    ]
    return (
        first_per_key(
            requested_cases, key_cols, ["-first_call_id", *nulls_last("case_id")]
        )
        .join(reply_items, ["call_id", "case_id"], "left")
        .selectExpr(*key_cols, "outcome", *answer_exprs)
    )


def _with_parsed_reply(calls: DataFrame) -> DataFrame:
    return with_json_columns(
        calls, document=when(expr("http_status = 200"), parse_embedded_json("reply"))
    )

"""Split cases into batches and build one resolver request per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, lit

from concilio.functions.names import name_hint
from concilio.operators.ordering import add_row_number
from concilio.plans.brands.matching import unmatched
from concilio.services.calls import Provider
from concilio.sources.sinks import write_table

BATCH_SIZE = 10
CASE_NAME_COLUMNS = ("brand_raw", "advertiser_raw")

INSTRUCTIONS = (
    "Each case below is a brand as an advertising feed spelled it. Name the brand in its standard spelling "
    "and the company that owns it. Answer with one JSON list that has an object per case, with the fields "
    "id, brand, advertiser, confidence (0 to 1), reason and sources."
)


def get_unmatched_cases(matches: DataFrame) -> DataFrame:
    """Select the unmatched brands from a match table as resolver cases."""
    return unmatched(matches).selectExpr(
        "brand_key", "feed_brand AS brand_raw", "feed_advertiser AS advertiser_raw"
    )


def batch_cases(
    cases: DataFrame, order_by: Sequence[str], batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based ``case_id`` ordered by ``order_by``, a ``batch_id``, and brand and advertiser hints."""
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one case, not {batch_size}")
    return (
        add_row_number(cases, order_by, "case_id", start=0)
        .selectExpr("case_id", f"case_id DIV {batch_size} AS batch_id", *cases.columns)
        .withColumns(
            {
                "brand_hint": name_hint("brand_raw"),
                "advertiser_hint": name_hint("advertiser_raw"),
            }
        )
    )


def build_batch_requests(batched_cases: DataFrame) -> DataFrame:
    """Serialize each batch's cases, sorted by ID, as a JSON array in the ``request`` column."""
    fields = ", ".join(
        name for name in batched_cases.columns if name not in ("case_id", "batch_id")
    )
    sorted_cases_sql = f"sort_array(collect_list(struct(case_id AS id, {fields})))"
    return batched_cases.groupBy("batch_id").agg(
        expr(
            f"to_json({sorted_cases_sql}, map('ignoreNullFields', 'false')) AS request"
        )
    )


def build_prompt_prefix(
    instructions: str = INSTRUCTIONS, examples: str | None = None
) -> str:
    """Build the prompt text that precedes the list of cases."""
    return "".join(f"{part}\n\n" for part in (instructions, examples) if part)


def wrap_with_prompt(
    provider: Provider, instructions: str = INSTRUCTIONS, examples: str | None = None
) -> Provider:
    """Wrap a provider to prepend the prompt prefix to each request, so the call log stores only the cases."""
    prefix = build_prompt_prefix(instructions, examples)
    return lambda cases_json: provider(prefix + cases_json)


def write_requests(
    matches: DataFrame,
    out_dir: str,
    batch_size: int = BATCH_SIZE,
    instructions: str = INSTRUCTIONS,
    examples: str | None = None,
) -> DataFrame:
    """Write the full prompt for each batch of unmatched brands and return the batched cases."""
    batched_cases = batch_cases(
        get_unmatched_cases(matches), ["brand_key"], batch_size
    ).drop("brand_key")
    prompt = concat(lit(build_prompt_prefix(instructions, examples)), "request")
    write_table(
        build_batch_requests(batched_cases).withColumn("request", prompt),
        f"{out_dir}/resolver_requests",
    )
    return batched_cases

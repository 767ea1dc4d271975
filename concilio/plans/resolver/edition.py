"""Build the next version of the brand master, prioritizing curated entries over fuzzy matches and resolver answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from concilio.functions.names import match_key
from concilio.functions.text import is_blank
from concilio.operators.aggregates import first_per_key
from concilio.operators.ordering import add_row_number
from concilio.plans.brands.master import (
    NAME_COLUMNS,
    conform_master,
    import_sheets,
    append_master_rows,
)
from concilio.plans.resolver.enrichment import METHOD

# Origin precedence when deduplicating by alias key, highest first.
ORIGINS = ("master", "sheet", "fuzzy", "resolver")


def append_sheets(master: DataFrame, sheet_files: DataFrame, out_dir: str) -> DataFrame:
    """Append rows from valid sheets to the master, tag each row with its ``origin`` and report invalid sheets."""
    master_rows = conform_master(master).withColumn("origin", lit("master"))
    sheet_rows = import_sheets(sheet_files, out_dir).withColumn("origin", lit("sheet"))
    return append_master_rows(master_rows, sheet_rows, ["file_name", "line_no"])


def build_next_edition(
    merged_master: DataFrame, enriched_matches: DataFrame
) -> DataFrame:
    """Add new aliases from ``enriched_matches`` to the master, deduplicate by ``alias_key`` and reassign ``row_id``."""
    fuzzy_aliases = enriched_matches.filter("new_variant").selectExpr(
        "NULL", "feed_brand", "clean_brand", "master_advertiser", "'fuzzy'"
    )
    resolver_aliases = (
        enriched_matches.filter(f"method = '{METHOD}' AND NOT needs_review")
        .filter(~is_blank("ai_brand"))
        .selectExpr(
            "NULL",
            "feed_brand",
            "ai_brand",
            "nullif(nullif(ai_advertiser, ''), 'unknown')",
            "'resolver'",
        )
    )
    entries = (
        merged_master.select("row_id", *NAME_COLUMNS, "origin")
        .union(fuzzy_aliases)
        .union(resolver_aliases)
        .select(
            match_key("brand_alias").alias("alias_key"),
            *NAME_COLUMNS,
            "origin",
            "row_id",
        )
        .filter("alias_key != ''")
    )
    order_by = [f"array_position(array{ORIGINS}, origin)", "row_id"]
    return add_row_number(
        first_per_key(entries, ["alias_key"], order_by),
        [*map(expr, order_by), "alias_key"],
        "row_id",
    )

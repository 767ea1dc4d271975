"""Import, index and extend the master list of brand aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from concilio.functions.names import match_key
from concilio.operators.aggregates import first_per_key, nulls_last
from concilio.operators.columns import drop_blank_keys, resolve_columns
from concilio.operators.lookup import join_lookup
from concilio.operators.ordering import add_row_number
from concilio.sources.delimited import Field, Layout
from concilio.sources.sinks import write_tables
from concilio.workspace import checkpoint

NAME_COLUMNS = ("brand_alias", "clean_brand", "advertiser")

# Headers and header substrings that identify the three name columns in manually maintained sheets.
SHEET_LAYOUT = Layout(
    [
        Field("brand_alias", headers=["marca"], fragments=["marca"], required=True),
        Field(
            "clean_brand",
            headers=["marca limpio", "marca limpia"],
            fragments=["limpio", "limpia", "estandar"],
            required=True,
        ),
        Field("advertiser", headers=["anunciante"], fragments=["anunc"], required=True),
    ]
)

# Match types whose spellings are added to the master in each learning mode.
LEARN_MODES = {
    "fuzzy_only": ("fuzzy",),
    "exact_only": ("exact",),
    "all": ("exact", "fuzzy"),
}


def import_sheets(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the valid sheets' rows that have a non-blank alias, and the rejected sheets with their headers."""
    sheets = files.select("file_name", "file_text")
    outputs = {
        "sheet_rows": drop_blank_keys(SHEET_LAYOUT.records(sheets), "brand_alias"),
        "rejected_sheets": SHEET_LAYOUT.unreadable(sheets),
    }
    return write_tables(outputs, out_dir)["sheet_rows"]


def conform_master(master: DataFrame) -> DataFrame:
    """Select ``row_id`` and the three name columns, resolving known header variants to their canonical names."""
    return resolve_columns(master, [Field("row_id", "bigint"), *SHEET_LAYOUT.fields])


def get_unique_aliases(master: DataFrame) -> DataFrame:
    """Return the first row for each non-empty ``alias_key``. Only these rows are used for matching."""
    return first_per_key(
        _with_alias_key(master).filter("alias_key != ''"), ["alias_key"], ["row_id"]
    )


def build_master_index(master: DataFrame) -> DataFrame:
    """Return the first unique alias row per ``kind`` ('alias', 'clean' or 'advertiser') and ``name_key``."""
    return first_per_key(_unpivot_names(master), ["kind", "name_key"], ["row_id"])


def build_match_candidates(master: DataFrame) -> DataFrame:
    """Return one candidate per ``match_scope`` and key (``name``). Brand aliases take precedence over clean names."""
    scoped_names = _unpivot_names(master).selectExpr(
        "IF(kind = 'advertiser', kind, 'brand') AS match_scope",
        "name_key AS name",
        "kind",
        "row_id",
        *NAME_COLUMNS,
    )
    return first_per_key(
        scoped_names, ["match_scope", "name"], ["kind != 'alias'", "row_id"]
    ).drop("kind", "row_id")


def find_alias_conflicts(master: DataFrame) -> DataFrame:
    """Return duplicate alias rows whose brand or advertiser conflicts with the first row, which matching uses."""
    keyed_master = checkpoint(
        _with_alias_key(master)
        .filter("alias_key != ''")
        .withColumns(
            {
                "clean_key": match_key("clean_brand"),
                "advertiser_key": match_key("advertiser"),
            }
        )
    ).frame
    first_rows = keyed_master.groupBy("alias_key").agg(
        expr("min_by(struct(* EXCEPT (alias_key)), row_id) AS kept")
    )
    return (
        join_lookup(keyed_master, first_rows, ["alias_key"], "inner")
        .filter("clean_key != kept.clean_key OR advertiser_key != kept.advertiser_key")
        .selectExpr(
            "alias_key",
            "row_id",
            *NAME_COLUMNS,
            *(f"kept.{name} AS kept_{name}" for name in ("row_id", *NAME_COLUMNS[1:])),
        )
    )


def learn_aliases(
    known_aliases: DataFrame, alias_matches: DataFrame, modes: Sequence[str]
) -> DataFrame:
    """For each ``learn_mode``, union the output of ``get_unique_aliases`` with the spellings that mode accepts.

    Rows are deduplicated on alias key, keeping the first by advertiser, clean brand and spelling.
    """
    for mode in modes:
        if mode not in LEARN_MODES:
            raise ValueError(
                f"Unknown learn mode {mode!r}; choose from {list(LEARN_MODES)}"
            )
    mode_exprs = [
        when(col("match_type").isin(*LEARN_MODES[mode]), mode) for mode in modes
    ]
    existing = known_aliases.select(
        explode(lit(list(modes))).alias("learn_mode"), "alias_key", *NAME_COLUMNS
    )
    learned = alias_matches.select(
        explode(array_compact(array(*mode_exprs))),
        "brand_key",
        "raw_brand",
        "clean_brand",
        "advertiser",
    )
    order_by = nulls_last("advertiser", "clean_brand", "brand_alias")
    return first_per_key(existing.union(learned), ["learn_mode", "alias_key"], order_by)


def flag_new_aliases(
    master: DataFrame, matches: DataFrame, alias_col: str = "feed_brand"
) -> DataFrame:
    """Return one row per ``alias_key``: the first master row, or else a new variant flagged with ``is_new``.

    A variant's alias is read from ``alias_col``. Ties between variants are broken by the smallest brand key.
    """
    existing = _with_alias_key(master).selectExpr(
        "alias_key", *NAME_COLUMNS, "false AS is_new", "row_id", "'' AS brand_key"
    )
    new_variants = (
        matches.filter("new_variant")
        .withColumns({"alias_key": match_key(alias_col), "brand_alias": col(alias_col)})
        .filter("alias_key != ''")
        .selectExpr(
            "alias_key",
            "brand_alias",
            "clean_brand",
            "master_advertiser",
            "true",
            "NULL",
            "brand_key",
        )
    )
    order_by = ["is_new", "row_id", "brand_key"]
    return first_per_key(existing.union(new_variants), ["alias_key"], order_by).drop(
        *order_by[1:]
    )


def append_master_rows(
    master: DataFrame, new_rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append ``new_rows`` to a conformed ``master``, continuing its ``row_id`` sequence in ``order_by`` order."""
    max_row_id = master.selectExpr("coalesce(max(row_id), 0)").first()[0]
    return master.union(
        add_row_number(new_rows, order_by, "row_id", start=max_row_id + 1).select(
            *master.columns
        )
    )


def _with_alias_key(master: DataFrame) -> DataFrame:
    return conform_master(master).withColumn("alias_key", match_key("brand_alias"))


def _unpivot_names(master: DataFrame) -> DataFrame:
    stack_expr = "stack(3, 'alias', brand_alias, 'clean', clean_brand, 'advertiser', advertiser) AS (kind, name)"
    return (
        get_unique_aliases(master)
        .selectExpr(stack_expr, "row_id", *NAME_COLUMNS)
        .select("kind", match_key("name").alias("name_key"), "row_id", *NAME_COLUMNS)
        .filter("name_key != ''")
    )

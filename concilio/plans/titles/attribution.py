"""Look up each title's distributor and studio by fuzzy matching against reference lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from concilio.functions.titles import title_key
from concilio.operators.indel_join import best_indel_match
from concilio.operators.nearest import nearest_by_indel
from concilio.sources.sinks import add_timestamp_suffix, write_table
from concilio.sources.warehouse import literal_table
from concilio.workspace import checkpoint, checkpoint_all

THRESHOLD = 80
# Maps each reference list to the column that holds the company name.
COMPANY_COLUMN_BY_LIST = {"box_office": "distributor", "survey": "studio"}


def get_title_list(title_lists: DataFrame, list_name: str) -> DataFrame:
    return title_lists.filter(col("list_name") == list_name)


def build_list_candidates(title_lists: DataFrame, list_name: str) -> DataFrame:
    """Deduplicate a list by title key (``name``), using the key's first ``row_id`` as its ``tie_order``.

    ``matched_title`` is the last spelling seen for the key, and ``company`` comes from that spelling's first row.
    """
    return (
        get_title_list(title_lists, list_name)
        .filter("title IS NOT NULL")
        .groupBy("title")
        .agg(
            expr("min(row_id) AS first_row"),
            expr("max(row_id) AS last_row"),
            expr(f"min_by({COMPANY_COLUMN_BY_LIST[list_name]}, row_id) AS company"),
        )
        .groupBy(title_key("title").alias("name"))
        .agg(
            expr("min(first_row) AS tie_order"),
            expr("max_by(title, last_row) AS matched_title"),
            expr("max_by(company, last_row) AS company"),
        )
    )


def attribute_titles(
    titles: DataFrame | Sequence[str],
    title_lists: DataFrame,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return each title with its best match, score and company from both reference lists.

    ``titles`` should be small: a DataFrame with ``row_id`` and ``title``, or a sequence of strings. The best score
    is reported even below the threshold, to distinguish near misses from titles that are absent from the list.
    """
    if not isinstance(titles, DataFrame):
        titles = literal_table(title_lists.sparkSession, titles, "title")
    attributed = titles.select("row_id", "title", title_key("title").alias("name"))
    title_keys, *candidate_lists = checkpoint_all(
        attributed.select("name").filter("name IS NOT NULL").distinct(),
        *(
            build_list_candidates(title_lists, list_name)
            for list_name in COMPANY_COLUMN_BY_LIST
        ),
    )
    for (list_name, company_col), candidates in zip(
        COMPANY_COLUMN_BY_LIST.items(), candidate_lists
    ):
        best_matches = nearest_by_indel(title_keys, candidates).selectExpr(
            "name",
            f"IF(score >= {threshold}D, matched_title, NULL) AS {list_name}_match",
            f"score AS {list_name}_score",
            f"IF(score >= {threshold}D, company, NULL) AS {company_col}",
        )
        attributed = attributed.join(best_matches, "name", "left")
    return attributed.drop("name")


def export_attribution(
    titles: DataFrame | Sequence[str],
    title_lists: DataFrame,
    out_dir: str,
    threshold: float = THRESHOLD,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the attribution as CSV to a path suffixed with the run time (to the minute), and return it."""
    attribution = checkpoint(attribute_titles(titles, title_lists, threshold)).frame
    output_name = add_timestamp_suffix(
        "title_attribution", run_time or datetime.now(timezone.utc)
    )
    write_table(attribution, f"{out_dir}/{output_name}", "csv")
    return attribution


def link_titles(
    titles: DataFrame,
    title_lists: DataFrame,
    list_name: str = "box_office",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Left join each distinct ``title`` to its best match in one list, if that match meets ``threshold``.

    Unlike ``attribute_titles``, this scales to large inputs.
    """
    distinct_titles, candidates = checkpoint_all(
        get_distinct_titles(titles), build_list_candidates(title_lists, list_name)
    )
    best_matches = best_indel_match(
        distinct_titles.frame.select("name"), candidates, threshold
    )
    return distinct_titles.frame.join(best_matches, "name", "left").selectExpr(
        "title",
        "matched_title",
        "score",
        f"company AS {COMPANY_COLUMN_BY_LIST[list_name]}",
    )


def get_distinct_titles(titles: DataFrame) -> DataFrame:
    """Return the distinct non-null ``title`` values, each with its normalized key as ``name``."""
    return (
        titles.select("title")
        .filter("title IS NOT NULL")
        .distinct()
        .withColumn("name", title_key("title"))
    )

"""Column expressions for film and series titles, their report file names and their registry IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from concilio.functions.text import ColumnLike, sentinel_to_null, strip

# English articles, in the order they are removed from a title.
ENGLISH_ARTICLES = ("the ", "a ", "an ")
# Portuguese articles that box-office listings move to the end of the title, after a comma.
PORTUGUESE_ARTICLES = ("o", "a", "os", "as", "um", "uma", "uns", "umas", "à")

# Patterns for extracting a registry ID from a URL. The first capture group is the ID.
TITLE_ID_PATTERNS = {
    "anywhere": r"(tt[0-9]{7,8})",
    "after_title": r"/title/(tt[0-9]{7,8})",
    "segment": r"(?:^|/)(tt[^/]*)",
}


def title_key(title: ColumnLike) -> Column:
    """Lower case without articles. They are cut even from word ends: 'The Ocean Road' gives 'oceroad'."""
    key = lower(title)
    for article in ENGLISH_ARTICLES:
        key = replace(key, lit(article))
    return strip(key)


def front_article(title: ColumnLike) -> Column:
    """Clean a title and move a trailing article to the front: 'Farol Azul, O' becomes 'O, Farol Azul'."""
    cleaned = btrim(strip(regexp_replace(title, r"[\r\n]", "")), lit('"'))
    head = strip(substring_index(cleaned, ",", 1))
    tail = strip(substring_index(cleaned, ",", -1))
    is_article = tail.rlike(rf"(?iu)^(?:{'|'.join(PORTUGUESE_ARTICLES)})\z")
    has_one_comma = regexp_count(cleaned, lit(",")) == 1
    return when(has_one_comma & is_article, concat(tail, lit(", "), head)).otherwise(
        cleaned
    )


def report_file_name(title: ColumnLike, year: int, extension: str = "csv") -> Column:
    """Build the file name used to look up and store a title's weekly report."""
    return concat(regexp_replace(title, "[:, ]", "_"), lit(f"_{year}.{extension}"))


def extract_title_id(url: ColumnLike, pattern_name: str) -> Column:
    """Extract the registry ID from a URL using one of ``TITLE_ID_PATTERNS``. Return null if there is no match."""
    return sentinel_to_null(regexp_extract(url, TITLE_ID_PATTERNS[pattern_name], 1))

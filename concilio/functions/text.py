"""General-purpose string expressions. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    initcap,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    transform,
    when,
)

ColumnLike = Column | str

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def column(value: ColumnLike) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def with_word_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` in word boundaries, treating Unicode letters, digits and '_' as word characters."""
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{pattern})(?![\p{{L}}\p{{N}}_])"


def strip(text: ColumnLike) -> Column:
    """Trim all Unicode whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def sentinel_to_null(text: ColumnLike, sentinel: str = "") -> Column:
    """Replace a missing-value sentinel, such as '' or 'ERROR', with null."""
    return nullif(text, lit(sentinel))


def is_blank(text: ColumnLike) -> Column:
    return sentinel_to_null(strip(text)).isNull()


def first_non_blank(*texts: ColumnLike) -> Column:
    """Return the first non-blank value, trimmed, or '' if all values are blank."""
    return coalesce(*(sentinel_to_null(strip(text)) for text in texts), lit(""))


def first_line(text: ColumnLike) -> Column:
    return regexp_extract(text, r"^[^\r\n]*", 0)


def decompose(text: ColumnLike) -> Column:
    """Apply Unicode NFKD normalisation using the ICU library bundled with Spark. ASCII text skips the call.

    Spark treats ``java_method`` as non-deterministic, so project any expression built on this one into a
    column before using it in an aggregate function or a join condition.
    """
    text = column(text)
    nfkd_text = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    return when(octet_length(text) > length(text), nfkd_text).otherwise(text)


def strip_accents(text: ColumnLike) -> Column:
    return regexp_replace(decompose(text), r"\p{M}+", "")


def fold_text(text: ColumnLike) -> Column:
    """Strip accents, lower-case and trim text in any script."""
    return strip(lower(strip_accents(text)))


def title_case(text: ColumnLike) -> Column:
    """Capitalise each run of letters: "ana-luz o'neil 3m" becomes "Ana-Luz O'Neil 3M"."""
    runs = regexp_extract_all(text, lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+"), 0)
    return array_join(transform(runs, lambda run: initcap(run)), "")


def sorted_distinct_words(text: ColumnLike) -> Column:
    """Split text on spaces and return a sorted array of its distinct words."""
    return sort_array(array_distinct(array_remove(split(text, " "), "")))

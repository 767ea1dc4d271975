"""Normalised keys, resolver hints and placeholder detection for brand and advertiser names."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    ifnull,
    lit,
    lower,
    regexp_replace,
    replace,
    translate,
    trim,
)

from concilio.functions.text import (
    ColumnLike,
    column,
    decompose,
    with_word_boundaries,
    strip_accents,
)

# Legal suffixes, articles and generic retail terms that do not distinguish brands.
CLUSTER_STOP_WORDS = (
    "SA",
    "SAS",
    "SRL",
    "LTDA",
    "LLC",
    "INC",
    "CORP",
    "CO",
    "SADECV",
    "SADE CV",
    "COMPANY",
    "GROUP",
    "HOLDING",
    "HOLDINGS",
    "THE",
    "EL",
    "LA",
    "LOS",
    "LAS",
    "TIENDA",
    "STORE",
)
# Matching also ignores the words that mark a brand's official account or branch.
MATCH_STOP_WORDS = (*CLUSTER_STOP_WORDS, "OFICIAL", "OFFICIAL", "SUCURSAL")

# Legal suffixes, with or without dots, that are removed from hints.
HINT_LEGAL_SUFFIX_PATTERN = (
    r"s\.?a\.?s?|s\.?r\.?l\.?|ltda|ltd|llc|inc|corp|gmbh|s\.? de r\.?l\.?"
)

# Placeholders that feeds use for unknown names. Narrow matches only the monitoring feed's; broad matches all known ones.
NARROW_PLACEHOLDER_PATTERN = r"no[- _]*classified"
BROAD_PLACEHOLDER_PATTERN = (
    r"(?:no|not)[- _]*classified|unclassified|no[- _]*clasificado|sin[- _]*clasificar"
    r"|not[- _]*set|undefined|n/?a"
)


def name_key(name: ColumnLike, stop_words: Sequence[str]) -> Column:
    """Normalise a name to upper-case ASCII words without punctuation or ``stop_words``. Null becomes ''."""
    ascii_only = regexp_replace(decompose(name), r"[^\x00-\x7F]+", "")
    uppercased = translate(ascii_only, string.ascii_lowercase, string.ascii_uppercase)
    words = regexp_replace(replace(uppercased, lit("&"), lit(" AND ")), r"\W+", " ")
    without_stop_words = regexp_replace(
        words, rf"(?:^| )(?:{'|'.join(stop_words)})\b", ""
    )
    return ifnull(trim(without_stop_words), lit(""))


def match_key(name: ColumnLike) -> Column:
    """Return the key used to look up a name in the master list."""
    return name_key(name, MATCH_STOP_WORDS)


def cluster_key(name: ColumnLike) -> Column:
    """Return the key used to cluster unmatched names."""
    return name_key(name, CLUSTER_STOP_WORDS)


def name_hint(name: ColumnLike) -> Column:
    """Return a normalised lower-case form that helps a resolver recognise the name. Null becomes ''."""
    without_suffixes = regexp_replace(
        strip_accents(lower(name)), with_word_boundaries(HINT_LEGAL_SUFFIX_PATTERN), ""
    )
    return ifnull(trim(regexp_replace(without_suffixes, "[^a-z0-9]+", " ")), lit(""))


def has_placeholder(
    *names: ColumnLike, pattern: str = BROAD_PLACEHOLDER_PATTERN
) -> Column:
    """Return whether any name contains a placeholder (whole-word, case-insensitive). The result is never null."""
    conditions = [
        column(name).rlike("(?iu)" + with_word_boundaries(pattern)) for name in names
    ]
    return reduce(lambda acc, condition: acc | condition, conditions).eqNullSafe(True)

"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.helpers import records

SYLLABLES = {
    "en": "th er on an re he in ed nd ha",
    "de": "sch ung ei ber keit ä ich zu",
    "es": "ción os ña que ll do í",
}
# Null, empty, whitespace-only, single-character, mixed-script with unusual whitespace, and two very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "a",
    "İSTANBUL ΟΔΟΣ Straße e\N{COMBINING ACUTE ACCENT} ǅ 日本語のテキスト 🛒🛒 a\xa0b c\x1cd\x85e\x00f",
    "x" * 300_000,
    "lorem ipsum dolor\n" * 70_000,
]
_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed, n_words=120, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, **extra_columns):
    """Build a documents DataFrame from texts (with IDs starting at 0) or from (doc_id, text[, lang]) tuples."""
    rows_with_ids = (
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    )
    full_rows = [
        (*(*row, "en")[:3], "web", len(row[1] or ""), *extra_columns.values())
        for row in rows_with_ids
    ]
    return spark.createDataFrame(
        full_rows, ", ".join([_SCHEMA, *(f"`{name}` int" for name in extra_columns)])
    )


def make_conflicting_columns(*names):
    """Return extra columns whose names collide with the operators' internal or output columns."""
    return dict.fromkeys(
        ("row", "text_hash", "count", "_salt", "_key_0", "a.b", *names), 7
    )


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in records(df)}

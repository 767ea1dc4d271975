"""Document quality filtering based on length, repetition and perplexity.

Perplexity is normalized per term (a run of letters and digits), so any noise between terms penalizes a text.
Gibberish and words padded with symbols have higher perplexity than normal prose, while boilerplate has lower
perplexity. Each language therefore has a lower and an upper bound around its median.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from concilio.llm.batches import (
    Utf8Buffer,
    to_utf8_bytes,
    is_word_byte,
    is_space,
    mix64,
    segment_sum,
    rolling_hashes,
)
from concilio.llm.copies import find_duplicate_groups
from concilio.llm.corpus import text_hash, sanitize_text, join_decisions
from concilio.llm.ngram_model import TextMetrics, NgramModel
from concilio.operators.lookup import join_lookup
from concilio.workspace import Checkpoint, checkpoint

SYMBOLS = b"#*$%&|<>"
UNKNOWN_LANGUAGE = "und"

_REPETITION_WINDOW = 3
# UTF-8 lead bytes of kana and Chinese characters. These scripts do not use spaces, so each character counts as a term.
_UNSPACED_FROM, _UNSPACED_TO = 0xE3, 0xE9
# Distance from the median to either quartile of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The log-perplexity band spans ``deviations`` robust standard deviations around the median.

    Even if a language's documents barely vary, the band extends above and below the median by at least the fractions
    ``min_above`` and ``min_below`` of it. The lower bound is lenient because good texts that share passages lower each
    other's perplexity.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    deviations: float = 5.0
    min_above: float = 0.25
    min_below: float = 0.45


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return quality metrics and a ``kept`` flag for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    in three-word windows that occur more than once. ``base_failed`` flags texts that are too short or too repetitive,
    including null and empty ones. The remaining texts are kept if their ``perplexity`` is between ``min_perplexity``
    and ``max_perplexity``. Both bounds are null for a language in which no text passes the base rules.

    If ``model`` is omitted, one is fitted on ``docs``. To stop a text from lowering its own perplexity, each group of
    exact and near duplicates counts once in both the model and the band, and the model backs off from singleton
    n-grams. Every row is still scored on its own text. A null language is treated as 'und'. If a language has only one
    document, that document is the median and so falls inside the band.
    """
    texts = docs.select("doc_id", _language_column(), text_hash(), sanitize_text())
    texts = texts.withColumn("text_id", xxhash64("lang", "text_hash"))
    duplicate_groups = find_duplicate_groups(texts)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    metrics = TextMetrics(
        [f"{name} long" for name in (*count_columns, "n_terms")], _compute_text_stats
    )
    scored = (
        model
        or NgramModel.fit(_deduplicate_texts(texts, duplicate_groups), min_count=2)
    ).score(texts, metrics)
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    derived_exprs = (
        f"{base_failed} AS base_failed",
        "surprisal / greatest(n_terms, 1) AS log_perplexity",
    )
    scored = checkpoint(scored.selectExpr("*", *derived_exprs)).frame
    return join_lookup(
        scored,
        _compute_perplexity_bands(
            scored.filter("NOT base_failed"), duplicate_groups, rules
        ),
        ["lang"],
    ).selectExpr(
        "doc_id",
        *(column.split()[0] for column in count_columns),
        "base_failed",
        "NOT base_failed AND log_perplexity BETWEEN lowest AND highest AS kept",
        "lang",
        "exp(log_perplexity) AS perplexity",
        "exp(lowest) AS min_perplexity",
        "exp(highest) AS max_perplexity",
        "text_hash",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns."""
    rejected = (
        evaluate_quality(docs, rules, model)
        .filter("NOT kept")
        .select("doc_id", "lang", "text_hash")
        .distinct()
    )
    return join_decisions(
        docs, rejected, ["doc_id", _language_column(), text_hash()], "anti"
    ).select("row.*")


def _language_column() -> Column:
    return coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")


def _deduplicate_texts(texts: DataFrame, duplicate_groups: Checkpoint) -> DataFrame:
    """Return one representative per duplicate group, plus the ungrouped texts, which do not need a shuffle."""
    representatives = duplicate_groups.part(
        duplicate_groups.frame.filter("text_id = group_id")
    )
    ungrouped = join_lookup(texts, duplicate_groups, ["text_id"], "anti").select(
        "lang", "text"
    )
    return ungrouped.union(
        join_lookup(texts, representatives, ["text_id"], "semi")
        .select("lang", "text")
        .distinct()
    )


def _compute_perplexity_bands(
    scored: DataFrame, duplicate_groups: Checkpoint, rules: QualityRules
) -> DataFrame:
    """Compute per-language log-perplexity bounds from exact quartiles, using one text per duplicate group.

    Rounding limits the number of distinct values that the aggregation holds for each language.
    """
    quartiles = expr(
        "percentile(round(log_perplexity, 2), array(0.25, 0.5, 0.75)) AS quartiles"
    )

    def margin_sql(quartile_index: int, min_fraction: float) -> str:
        robust_stddev = (
            f"abs(quartiles[{quartile_index}] - quartiles[1]) / {_QUARTILE_Z_SCORE}"
        )
        return f"greatest({rules.deviations} * {robust_stddev}, {min_fraction} * quartiles[1])"

    return (
        join_lookup(
            scored.select("lang", "text_id", "log_perplexity"),
            duplicate_groups,
            ["text_id"],
        )
        .groupBy("lang", coalesce("group_id", "text_id"))
        .agg(expr("min_by(log_perplexity, text_id) AS log_perplexity"))
        .groupBy("lang")
        .agg(quartiles)
        .withColumn("lowest", expr(f"quartiles[1] - {margin_sql(0, rules.min_below)}"))
        .withColumn("highest", expr(f"quartiles[1] + {margin_sql(2, rules.min_above)}"))
        .drop("quartiles")
    )


def _compute_text_stats(batch: pa.RecordBatch) -> list:
    texts = to_utf8_bytes(batch["text"])
    buffer = Utf8Buffer.of([text + b" " for text in texts])
    word_hashes, offsets = buffer.words()
    is_char_start = ~is_space(buffer.data) & (buffer.data & 0xC0 != 0x80)
    is_term_byte = is_word_byte(buffer.data)
    is_term_start = is_term_byte & ~np.roll(is_term_byte, 1) | (
        buffer.data >= _UNSPACED_FROM
    ) & (buffer.data <= _UNSPACED_TO)
    return [
        np.diff(offsets),
        segment_sum(is_char_start, buffer.bounds),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        segment_sum(_repeated_window_mask(word_hashes, offsets), offsets),
        segment_sum(is_term_start, buffer.bounds),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    doc_keys = np.repeat(
        mix64(np.arange(offsets.size - 1, dtype=np.uint64)), np.diff(offsets)
    )
    starts = np.flatnonzero(
        doc_keys[: 1 - _REPETITION_WINDOW] == doc_keys[_REPETITION_WINDOW - 1 :]
    )
    windows = pa.array(
        rolling_hashes(word_hashes, _REPETITION_WINDOW)[starts] ^ doc_keys[starts]
    ).dictionary_encode()
    window_ids = windows.indices.to_numpy()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(word_hashes.size, bool)
    mask[repeated_starts[:, None] + np.arange(_REPETITION_WINDOW)] = True
    return mask

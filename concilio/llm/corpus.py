"""Shared helpers for corpus operators: reading texts, sampling labels and joining decisions to documents."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from concilio.operators.lookup import join_lookup
from concilio.workspace import Checkpoint, checkpoint

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(name: str = "text") -> Column:
    """Sanitize a text column for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), so that results are deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def sample_labels(labels: DataFrame, max_rows: int) -> Checkpoint:
    """Sample at most ``max_rows`` distinct ``labels`` by the hash of their ``doc_id``."""
    labels = labels.dropna().distinct()
    # Pre-filter to keep the final sort small regardless of the number of partitions.
    oversample_fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    sample_key = uniform("doc_id")
    return checkpoint(
        labels.filter(sample_key < oversample_fraction)
        .orderBy(sample_key, *labels.columns)
        .limit(max_rows)
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    keys: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``decisions`` to ``docs`` on null-safe ``keys``.

    Document columns are nested in the ``row`` struct to avoid name collisions with the decision columns.
    """
    keyed_docs = docs.select(struct("*").alias("row"), *keys)
    return join_lookup(
        keyed_docs, decisions, keyed_docs.columns[1:], how, null_safe=True
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for steps that checkpoint their results."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

"""Soft domain membership from a naive Bayes classifier over hashed words. Runs entirely in the JVM."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    split,
    sqrt,
    when,
    xxhash64,
)

from concilio.llm.corpus import sample_labels, text_hash
from concilio.workspace import checkpoint

# The model has one row per bucket regardless of corpus size, so it can be broadcast.
WORD_BUCKETS = 1 << 16
# Log-probabilities are stored as integer thousandths, so their sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 1000
# Smoothing weight of a word's pooled probability across all domains, so that no single word can rule out a domain.
_POOLED_SMOOTHING_WEIGHT = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. ``weights`` maps each ``bucket`` to an ``evidence`` array in the order of ``domains``."""

    domains: Sequence[str]
    priors: Sequence[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, domains: Sequence[str], max_rows: int
    ) -> DomainClassifier:
        """Train on at most ``max_rows`` of ``labels`` (``doc_id``, ``domain``), joined to their texts in ``docs``.

        Domains with no labelled words are dropped.
        """
        sample = sample_labels(
            labels.select("doc_id", "domain").filter(col("domain").isin(list(domains))),
            max_rows,
        )
        examples = docs.select("doc_id", "text").join(sample.hint(), "doc_id")
        counts = checkpoint(
            _words(examples, "domain").dropna().groupBy("bucket", "domain").count()
        ).frame
        totals = dict(sorted(counts.groupBy("domain").sum("count").collect()))
        pooled_rate = F.sum("count") / max(sum(totals.values()), 1)
        domain_rates = [
            F.sum(when(col("domain") == name, col("count")).otherwise(0)) / n
            for name, n in totals.items()
        ]
        log_ratios = [
            F.round(
                _FIXED_POINT_SCALE
                * log(
                    _POOLED_SMOOTHING_WEIGHT
                    + (1 - _POOLED_SMOOTHING_WEIGHT) * rate / pooled_rate
                )
            )
            for rate in domain_rates
        ]
        weights = counts.groupBy("bucket").agg(
            array(*log_ratios).cast("array<int>").alias("evidence")
        )
        return cls(
            list(totals), [n / sum(totals.values()) for n in totals.values()], weights
        )

    def memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows``, ``n_tokens`` (word count) and a ``posterior`` array per ``doc_id`` and ``text_hash``.

        Words in a text are not independent, so their summed evidence is divided by the square root of the word count.
        """
        domain_indices = range(len(self.domains))
        evidence_sums = (
            _words(docs.select("doc_id", "text", text_hash()), "doc_id", "text_hash")
            .join(broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id", "text_hash")
            .agg(
                expr("count_if(place = 0) AS n_rows"),
                expr("count(bucket) div count_if(place = 0) AS n_tokens"),
                *(
                    expr(f"coalesce(sum(evidence[{i}]), 0) AS evidence_{i}")
                    for i in domain_indices
                ),
            )
        )
        scale = _FIXED_POINT_SCALE * col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
        logits = array(
            *(
                col(f"evidence_{i}") / scale + math.log(self.priors[i])
                for i in domain_indices
            )
        )
        return (
            evidence_sums.withColumn("logits", logits.cast("array<double>"))
            .withColumn(
                "odds",
                expr("transform(logits, logit -> exp(logit - array_max(logits)))"),
            )
            .withColumn(
                "posterior",
                expr(
                    "transform(odds, odd -> odd / aggregate(odds, 0D, (a, b) -> a + b))"
                ),
            )
            .select("doc_id", "text_hash", "n_rows", "n_tokens", "posterior")
        )


def _words(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode texts into one row per word, with its position (``place``) and hash ``bucket``.

    Every text has a row at position 0, possibly with a null bucket.
    """
    words = split(coalesce(col("text").cast("string"), lit("")), r"\s+")
    bucket = when(col("word") != "", pmod(xxhash64("word"), lit(WORD_BUCKETS)))
    return texts.select(
        *passthrough_cols, posexplode(words).alias("place", "word")
    ).select(*passthrough_cols, "place", bucket.alias("bucket"))

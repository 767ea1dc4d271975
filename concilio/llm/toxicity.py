"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Words are lowercased and split into five-byte pieces, so inflected forms share their first piece. For class ``c``::

    P_c(piece | context) = share_c(context, piece) + backoff_c(context) * P_c(piece)
    P_c(piece)           = share_c(piece)          + backoff_c          * P_shared(piece)

All counts are continuation counts (numbers of distinct preceding pieces), so duplicate documents have no effect.
An n-gram keeps its discounted probability mass only if it is significantly more frequent in toxic text. A rare or
benign n-gram contributes its whole count to the backoff, and the shared distribution pools the backoff counts of both
classes. Such an n-gram is therefore about equally likely in either class, and cannot add noise or outweigh an insult.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, try_divide, when, xxhash64

from concilio.llm.batches import (
    Utf8Buffer,
    to_list_array,
    to_utf8_bytes,
    is_word_byte,
    lookup_sorted,
    map_slices,
    mix64,
    segment_sum,
    find_true_runs,
)
from concilio.llm.calibration import PlattCalibrator
from concilio.llm.corpus import (
    releasing_shuffles,
    sample_labels,
    uniform,
    sanitize_text,
)
from concilio.operators.lookup import join_lookup
from concilio.workspace import checkpoint

PIECE_BYTES = 5
DISCOUNT = 0.75
# An n-gram is significant if it is at least this many times as frequent in toxic text as in ordinary text ...
MIN_RATIO = 5
# ... and the likelihood-ratio statistic of that difference reaches this value (p = 0.001).
MIN_TEST_STATISTIC = 10.83

_CLASSES = ("toxic", "ordinary")
_CALIBRATION_FRACTION = 0.25
# Log-likelihoods are summed in fixed point (millionths of a nat), so results do not depend on how texts are batched.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class WeightTable:
    """Lookup table backed by sorted keys, with a default value for missing keys."""

    keys: np.ndarray
    values: np.ndarray
    default: float

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> WeightTable:
        order = np.argsort(keys)
        return cls(keys[order], values[order], default)

    def __getitem__(self, query_keys: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.keys, self.values, query_keys, self.default)


@dataclass(frozen=True)
class ClassLanguageModel:
    """Kneser-Ney bigram model for a single class."""

    pair_shares: WeightTable
    context_backoffs: WeightTable
    piece_shares: WeightTable
    backoff: float
    shared: WeightTable

    def probabilities(
        self, vocabulary: np.ndarray, contexts: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the probability of each piece given its context. Both are passed as indices into ``vocabulary``."""
        unigram_probs = (
            self.piece_shares[vocabulary] + self.backoff * self.shared[vocabulary]
        )
        backoffs = self.context_backoffs[vocabulary][contexts]
        probabilities = backoffs * unigram_probs[pieces]
        known = np.flatnonzero(backoffs < 1)
        probabilities[known] += self.pair_shares[
            _hash_bigrams(vocabulary[contexts[known]], vocabulary[pieces[known]])
        ]
        return probabilities


@dataclass(frozen=True)
class ToxicityModel:
    toxic: ClassLanguageModel
    ordinary: ClassLanguageModel
    calibration: PlattCalibrator = PlattCalibrator(1.0, 0.0)

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean toxic-to-ordinary log-likelihood ratio per piece, or 0 for a text without words."""
        pieces, offsets = split_pieces(texts)
        encoded = pa.array(np.concatenate([[0], pieces])).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy()[1:]
        toxic_probs, ordinary_probs = (
            model.probabilities(vocabulary, _lag_within_text(indices, offsets), indices)
            for model in (self.toxic, self.ordinary)
        )
        sums = segment_sum(
            np.rint(_FIXED_POINT_SCALE * np.log(toxic_probs / ordinary_probs)).astype(
                np.int64
            ),
            offsets,
        )
        return sums / np.maximum(np.diff(offsets), 1) / _FIXED_POINT_SCALE


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 6_000,
    max_entries: int = 500_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching texts in ``docs``.

    Samples at most ``max_rows_per_class`` documents per class and retains the ``max_entries`` most frequent n-grams
    of each order. Null labels are ignored, and a document with conflicting labels is treated as toxic. The calibrator
    is fitted on a held-out quarter of the sample, scored by models trained on the rest; the final models are trained
    on the full sample. If either class has no labelled texts, the returned model scores every text as 0.
    """
    doc_labels = labels.groupBy("doc_id").agg(expr("max(int(toxic)) = 1 AS toxic"))
    with releasing_shuffles(docs.sparkSession):
        samples = [
            sample_labels(doc_labels.filter(condition), max_rows_per_class).frame
            for condition in ("toxic", "NOT toxic")
        ]
        examples = join_lookup(
            docs.select("doc_id", "text"),
            samples[0].union(samples[1]),
            ["doc_id"],
            "inner",
        )
        # Split on the text so that duplicates cannot leak from the training set into the calibration set.
        is_holdout = (uniform("text") < _CALIBRATION_FRACTION).alias("held_back")
        examples = checkpoint(
            examples.select("toxic", is_holdout, sanitize_text()),
            toxic="count_if(toxic)",
        )
        models = _fit_class_models(examples.frame, max_entries)
        if not 0 < examples.measures["toxic"] < examples.rows:
            return ToxicityModel(*models, PlattCalibrator(0.0, -np.inf))
        train_split_model = ToxicityModel(
            *_fit_class_models(examples.frame.filter("NOT held_back"), max_entries)
        )
        scored = _with_scores(
            examples.frame.filter("held_back").withColumn(
                "text_hash", xxhash64("text")
            ),
            train_split_model,
        )
        holdout = (
            scored.select("log_ratio", "toxic", "text_hash")
            .distinct()
            .toArrow()
            .sort_by("text_hash")
        )
    return ToxicityModel(
        *models,
        PlattCalibrator.fit(
            holdout["log_ratio"].to_numpy(), holdout["toxic"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``log_ratio`` and a calibrated ``score`` between 0 and 1 for each row of ``docs``.

    Scores depend only on the text. A null text is treated as empty, and a text without words scores 0. No shuffle is
    required.
    """
    return _with_scores(docs.select("doc_id", sanitize_text()), model)


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all pieces as positive integers, plus per-text offsets. The lowest bit is set on continuation pieces."""
    buffer = Utf8Buffer.of(
        [text + b" " for text in to_utf8_bytes(pc.utf8_lower(texts))]
    )
    starts, ends = find_true_runs(is_word_byte(buffer.data))
    pieces, positions_in_word, word_offsets = buffer.chop(starts, ends, PIECE_BYTES)
    return (
        pieces.view(np.int64) << 1 | (positions_in_word > 0),
        word_offsets[np.searchsorted(starts, buffer.bounds)],
    )


def _with_scores(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        log_ratios = model.log_ratios(batch["text"])
        has_word = pc.match_substring_regex(
            batch["text"], r"[[:alnum:]]|[^[:ascii:]]"
        ).to_numpy(False)
        return [log_ratios, model.calibration.probability(log_ratios) * has_word]

    return map_slices(texts, score_batch, "log_ratio double, score double")


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag ``values`` by one position within each text, filling the first position with 0."""
    shifted = np.roll(values, 1)
    shifted[offsets[offsets < values.size]] = 0
    return shifted


def _hash_bigrams(contexts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    return mix64(contexts.view(np.uint64)) ^ pieces.view(np.uint64)


def _extract_trigrams(batch: pa.RecordBatch) -> list[pa.Array]:
    pieces, offsets = split_pieces(batch["text"])
    contexts = _lag_within_text(pieces, offsets)
    return [
        to_list_array(values, offsets)
        for values in (_lag_within_text(contexts, offsets), contexts, pieces)
    ]


def _is_significantly_toxic(toxic_total: Column, ordinary_total: Column) -> Column:
    """Test whether the ``toxic`` count is significantly higher than the ``ordinary`` count, relative to their totals."""
    toxic = col("toxic")
    ordinary = col("ordinary")
    pooled_rate = (toxic + ordinary) / (toxic_total + ordinary_total)
    toxic_term, ordinary_term = (
        when(count > 0, count * log(try_divide(count, total) / pooled_rate)).otherwise(
            0
        )
        for count, total in ((toxic, toxic_total), (ordinary, ordinary_total))
    )
    meets_min_ratio = toxic * ordinary_total >= MIN_RATIO * ordinary * toxic_total
    return meets_min_ratio & (2 * (toxic_term + ordinary_term) >= MIN_TEST_STATISTIC)


def _fit_class_models(
    examples: DataFrame, max_entries: int
) -> list[ClassLanguageModel]:
    trigram_schema = "lead array<long>, context array<long>, piece array<long>"
    bigrams = checkpoint(
        map_slices(examples.select("toxic", "text"), _extract_trigrams, trigram_schema)
        .selectExpr("toxic AS is_toxic", "inline(arrays_zip(lead, context, piece))")
        .distinct()
        .groupBy("context", "piece")
        .agg(
            expr("count_if(is_toxic) AS toxic"),
            expr("count_if(NOT is_toxic) AS ordinary"),
        ),
        **{name: f"count_if({name} > 0)" for name in _CLASSES},
    )
    context_totals = bigrams.frame.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in _CLASSES)
    )
    significant_bigrams = join_lookup(
        bigrams.frame, context_totals, ["context"]
    ).filter(_is_significantly_toxic(*map(col, context_totals.columns[1:])))
    unigrams = (
        bigrams.frame.groupBy("piece")
        .agg(*(expr(f"count_if({name} > 0) AS {name}") for name in _CLASSES))
        .withColumn(
            "telling",
            _is_significantly_toxic(
                *(lit(bigrams.measures[name]) for name in _CLASSES)
            ),
        )
    )

    def collect_most_frequent(df: DataFrame) -> dict[str, np.ndarray]:
        table = (
            df.orderBy(expr("-(toxic + ordinary)"), *df.columns)
            .limit(max_entries)
            .toArrow()
        )
        return {name: table[name].to_numpy() for name in table.column_names}

    return _build_smoothed_models(
        collect_most_frequent(significant_bigrams),
        collect_most_frequent(unigrams),
        bigrams.measures,
    )


def _build_smoothed_models(
    bigrams: dict[str, np.ndarray],
    unigrams: dict[str, np.ndarray],
    totals: dict[str, int],
) -> list[ClassLanguageModel]:
    """Build both class models from the counts of the significant bigrams and of all unigrams."""
    discounted_counts = {
        name: np.maximum(unigrams[name] - DISCOUNT, 0) * unigrams["telling"]
        for name in _CLASSES
    }
    backoff_counts = sum(unigrams[name] - discounted_counts[name] for name in _CLASSES)
    # Reserve one pseudo-count for out-of-vocabulary pieces.
    shared = WeightTable.of(
        unigrams["piece"],
        backoff_counts / (backoff_counts.sum() + 1),
        1 / (backoff_counts.sum() + 1),
    )
    contexts, context_indices = np.unique(bigrams["context"], return_inverse=True)

    def build_model(name: str) -> ClassLanguageModel:
        pair_shares = np.maximum(bigrams[name] - DISCOUNT, 0) / np.maximum(
            bigrams[f"{name}_total"], 1
        )
        piece_shares = discounted_counts[name] / max(totals[name], 1)
        return ClassLanguageModel(
            WeightTable.of(
                _hash_bigrams(bigrams["context"], bigrams["piece"]), pair_shares, 0.0
            ),
            WeightTable.of(
                contexts, 1.0 - np.bincount(context_indices, pair_shares), 1.0
            ),
            WeightTable.of(
                unigrams["piece"][unigrams["telling"]],
                piece_shares[unigrams["telling"]],
                0.0,
            ),
            1 - piece_shares.sum(),
            shared,
        )

    return [build_model(name) for name in _CLASSES]

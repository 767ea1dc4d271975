"""Classify PII candidates with boosted trees, and redact the accepted candidates and strict pattern matches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from concilio.functions.text import quoted
from concilio.llm.batches import map_slices
from concilio.llm.calibration import PlattCalibrator
from concilio.llm.corpus import uniform, sanitize_text
from concilio.llm.pii.boosting import BoostedTrees
from concilio.llm.pii.features import extract_features
from concilio.llm.pii.spans import (
    PREFILTER_PATTERN,
    BASE_KINDS,
    CANDIDATE_KINDS,
    Span,
    find_base_spans,
    candidates,
)

SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, probability: double>>"
)

_KINDS = BASE_KINDS + CANDIDATE_KINDS
_CALIBRATION_FRACTION = 0.3
_CANDIDATE_BATCH_SIZE = 10_000

Finding = tuple[str, int, int, float]


@dataclass(frozen=True)
class PiiDetector:
    """PII detector that accepts a candidate if its calibrated probability is at least the threshold for its kind."""

    trees: BoostedTrees
    calibration: PlattCalibrator
    thresholds: Mapping[str, float]

    def find(self, texts: pa.Array) -> list[list[Finding]]:
        """Return the PII spans in each text, sorted by start offset and then by kind."""
        matched_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
            .fill_null(False)
            .to_numpy(False)
        )
        text_by_row = dict(
            zip(matched_rows.tolist(), texts.take(matched_rows).to_pylist())
        )
        findings: list[list[Finding]] = [[] for _ in range(len(texts))]
        for row, finding in self._accepted(text_by_row):
            findings[row].append(finding)
        for row, text in text_by_row.items():
            findings[row] = _resolve_overlaps(text, findings[row])
        return findings

    def _accepted(
        self, text_by_row: Mapping[int, str]
    ) -> Iterator[tuple[int, Finding]]:
        candidate_spans = (
            (row, span)
            for row, text in text_by_row.items()
            for span in candidates(text)
        )
        while batch := list(islice(candidate_spans, _CANDIDATE_BATCH_SIZE)):
            examples = np.array(
                [extract_features(text_by_row[row], span) for row, span in batch],
                np.float32,
            )
            for (row, span), probability in zip(
                batch,
                self.calibration.probability(self.trees.margins(examples)).tolist(),
            ):
                if probability >= self.thresholds[span.kind]:
                    yield row, (*span, probability)


def fit_detector(
    labelled: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on passages with a ``text`` and its ground-truth ``spans`` (kind, start, end).

    At most ``max_candidates`` candidates are used. The trees are trained on most passages. The rest are held out to
    calibrate the probabilities and to choose, per kind, the lowest threshold of at least 0.5 that reaches
    ``precision``. A redaction counts as correct if it overlaps a ground-truth span. A kind that never reaches the
    target precision is not redacted.
    """

    def label_batch(batch: pa.RecordBatch) -> list[list]:
        return [
            list(
                map(
                    _label_candidates,
                    batch["text"].to_pylist(),
                    batch["spans"].to_pylist(),
                )
            )
        ]

    passages = labelled.select(uniform("text").alias("draw"), sanitize_text(), "spans")
    schema = "found array<struct<kind: string, is_true: boolean, touches: boolean, features: array<float>>>"
    candidates_df = map_slices(
        passages, label_batch, schema, consumed=["text", "spans"]
    ).selectExpr("draw", "inline(found)")
    sample = (
        candidates_df.orderBy(*candidates_df.columns).limit(max_candidates).toArrow()
    )
    draws, kinds, labels, overlaps = (
        sample[name].to_numpy() for name in candidates_df.columns[:-1]
    )
    if labels.all() or not labels.any():
        raise ValueError(
            "The labelled passages must yield both true and false candidates."
        )
    examples = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    is_holdout = draws > np.quantile(draws, 1 - _CALIBRATION_FRACTION)

    trees = BoostedTrees.fit(examples[~is_holdout], labels[~is_holdout])
    margins, kinds, overlaps = (
        trees.margins(examples[is_holdout]),
        kinds[is_holdout],
        overlaps[is_holdout],
    )
    calibration = PlattCalibrator.fit(margins, labels[is_holdout])
    probabilities = calibration.probability(margins)
    thresholds = {
        kind: _threshold_for_precision(
            probabilities[kinds == kind], overlaps[kinds == kind], precision
        )
        for kind in CANDIDATE_KINDS
    }
    return PiiDetector(trees, calibration, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in the full text for each row of ``docs``, without a shuffle.

    Base spans have probability 1 and may overlap each other. Any other span can overlap a base span only by enclosing
    it. A null or empty text has no spans.
    """
    return map_slices(
        docs.select("doc_id", sanitize_text()),
        lambda batch: [detector.find(batch["text"])],
        SPANS_SCHEMA,
    )


def redact(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as '[EMAIL]', preserving all rows and columns.

    Overlapping spans are merged and use the first span's tag. A null text stays null.
    """

    def redact_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"]
        findings = detector.find(batch["text"])
        has_pii = pa.array([bool(row_findings) for row_findings in findings])
        redacted = list(
            map(
                _replace_with_tags,
                texts.filter(has_pii).to_pylist(),
                filter(None, findings),
            )
        )
        return [pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))]

    texts = docs.withColumn("text", make_valid_utf8(col("text").cast("string")))
    return map_slices(texts, redact_batch, "text string").select(
        *map(quoted, docs.columns)
    )


def _label_candidates(text: str, spans: list[dict] | None) -> list[tuple]:
    """Return each candidate's kind, whether it equals a ground-truth span, whether it overlaps one, and its features."""
    true_spans = {Span(*map(span.get, Span._fields)) for span in spans or ()}

    def overlaps_true_span(span: Span) -> bool:
        return any(
            span.start < true_span.end and true_span.start < span.end
            for true_span in true_spans
        )

    return [
        (
            span.kind,
            span in true_spans,
            overlaps_true_span(span),
            list(map(float, extract_features(text, span))),
        )
        for span in set(candidates(text))
    ]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in (0.5, *np.unique(probabilities[probabilities > 0.5]).tolist()):
        accepted = labels[probabilities >= threshold]
        if accepted.size and accepted.mean() >= precision:
            return threshold
    return np.inf


def _resolve_overlaps(text: str, accepted: Iterable[Finding]) -> list[Finding]:
    """Keep all base spans, then add non-overlapping candidates that split no base span, by probability then length."""
    selected: list[Finding] = [(*span, 1.0) for span in find_base_spans(text)]
    base_ranges = {(start, end) for _, start, end, _ in selected}
    inside_base = bytearray(len(text) + 1)
    covered = bytearray(len(text))
    for start, end in base_ranges:
        inside_base[start + 1 : end] = b"\1" * (end - start - 1)
    for kind, start, end, probability in sorted(
        accepted, key=lambda finding: (-finding[3], finding[1] - finding[2])
    ):
        if (
            (start, end) not in base_ranges
            and not inside_base[start]
            and not inside_base[end]
            and covered.find(1, start, end) < 0
        ):
            covered[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end, probability))
    return sorted(selected, key=lambda finding: (finding[1], _KINDS.index(finding[0])))


def _replace_with_tags(text: str, findings: Iterable[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])

"""Corpus processing jobs over the ``documents``, ``labels`` and ``conversations`` tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    transform,
    try_element_at,
)

from concilio.llm.bpe import WordBpeTokenizer, encode_and_decode
from concilio.llm.chat import render_perspectives
from concilio.llm.corpus import read_table, resolve_tokenizer_path
from concilio.llm.jaccard_join import find_near_duplicate_groups
from concilio.llm.mixing import Mixture, fit_mixture
from concilio.llm.parity import SimilarityConfig
from concilio.llm.pii.detector import detect_pii, fit_detector
from concilio.llm.pii.examples import generate_synthetic_examples
from concilio.llm.pii.spans import BASE_KINDS
from concilio.llm.quality import evaluate_quality
from concilio.llm.token_counts import count_tokens, read_vocabulary
from concilio.llm.toxicity import fit_toxicity_model, score_toxicity
from concilio.llm.warc.derivatives import write_derivatives
from concilio.llm.warc.records import read_archives
from concilio.operators.lookup import join_lookup
from concilio.workspace import output_folder

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.46, "de": 0.2, "fr": 0.2, "es": 0.14}


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document.

    The counts and ``base_sha256`` cover only strict pattern matches; ``spans`` also includes the model's detections.
    """

    def serialize_spans(column_name: str) -> Column:
        return array_join(
            transform(
                column_name,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    detections = detect_pii(
        read_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.kind.isin(*BASE_KINDS))
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in every document using greedy WordPiece tokenization."""
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_PIECE_FILE, tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the length, repetition and per-language perplexity thresholds."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).drop("text_hash")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Assign a near-duplicate group ID to every document."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, percent),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token IDs and decoded text."""
    tokenizer = WordBpeTokenizer(resolve_tokenizer_path(BPE_FILE, tokenizer_dir))
    return with_token_digests(
        encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer)
    ).drop("token_ids")


def mixing_rates(
    spark: SparkSession,
    data_dir: str,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> DataFrame:
    """Fit per-document sampling rates so that each language or source reaches its target share of tokens."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_trusted_mixture(docs, labels, domain, weights).rates.select(
        "doc_id",
        "n_rows",
        "n_tokens",
        *(
            coalesce(try_element_at("posterior", lit(name)), lit(0.0)).alias(
                f"p_{name}"
            )
            for name in weights
        ),
        "rate",
        "copies",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation once for each participant, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity. Labels for a quarter of the document IDs are held out for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        "log_ratio",
    )


def archive_derivatives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert a directory of WARC files into metadata and plain-text archives, and index their records."""
    return write_derivatives(
        read_archives(spark, data_dir), output_folder(spark, out_dir)
    )


def fit_trusted_mixture(
    docs: DataFrame,
    labels: DataFrame,
    domain: str = "lang",
    weights: Mapping[str, float] = LANGUAGE_WEIGHTS,
) -> Mixture:
    """Fit a mixture over the ``domain`` column, trusting its value only for documents labelled ``quality = 1``."""
    trusted_ids = labels.filter("quality = 1").select("doc_id").distinct()
    domain_labels = join_lookup(
        docs.select("doc_id", col(domain).alias("domain")),
        trusted_ids,
        ["doc_id"],
        "semi",
    )
    return fit_mixture(docs, domain_labels, weights)


def with_token_digests(round_trip_df: DataFrame) -> DataFrame:
    """Add the token count and a SHA-256 digest of the token IDs, and replace the decoded text with its digest."""
    return round_trip_df.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )

"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and tokenize.

Each stage takes ``(spark, docs, data_dir)`` and processes the previous stage's full output. All but the last return
the ``documents`` schema, dropping any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from concilio.cli import main
from concilio.llm.bpe import WordBpeTokenizer, encode_and_decode
from concilio.llm.corpus import read_table, resolve_tokenizer_path
from concilio.llm.jaccard_join import drop_near_duplicates
from concilio.llm.pii.detector import fit_detector, redact
from concilio.llm.pii.examples import generate_synthetic_examples
from concilio.llm.quality import drop_low_quality
from concilio.llm.queries import BPE_FILE, fit_trusted_mixture, with_token_digests
from concilio.sources.sinks import write_table
from concilio.workspace import output_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outside the perplexity range for their language."""
    return drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are retained, and null text stays null."""
    redacted_df = redact(
        docs.select(*DOCUMENT_COLUMNS), fit_detector(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample documents to each language's target token share, preserving the total token count.

    If no document is labeled, every row is kept exactly once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return fit_trusted_mixture(docs, read_table(spark, data_dir, "labels")).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, digests of the ids and decoded text, and ``token_ids``. Treat null text as empty."""
    return with_token_digests(
        encode_and_decode(docs, WordBpeTokenizer(resolve_tokenizer_path(BPE_FILE)))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact_personal_data),
    ("mixing", mix_languages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert documents to training tokens. Each stage's output is written to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    out_dir = output_folder(spark)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    main(known={"training_tokens": run})

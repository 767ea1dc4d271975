"""Test the corpus pipeline, in which each stage reads the previous stage's output. Email addresses are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from concilio.llm.corpus import resolve_tokenizer_path
from concilio.llm.queries import BPE_FILE
from tests.helpers import records, collect_sorted_tuples
from tests.llm.brute_force import cluster_by_all_pairs, plain_base_spans
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)


def test_pipeline_applies_every_stage(spark, corpus_dir, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "output_folder", lambda spark: str(tmp_path))
    tokenized_rows = records(corpus_pipeline.run(spark, corpus_dir))
    stage_outputs = [
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        tuple(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS for rows in stage_outputs
    )
    filtered, deduplicated, redacted = (
        {row["doc_id"]: row["text"] for row in rows} for rows in stage_outputs[:3]
    )

    labelled = [
        row
        for row in corpus.values()
        if "quality" in row and len(row["text"].split()) >= 50
    ]
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labelled
    ) >= 0.97 * len(labelled)
    assert deduplicated.keys() == {
        component_id for _, _, component_id in cluster_by_all_pairs(filtered.items())
    }
    assert redacted.keys() == deduplicated.keys()
    assert any(map(plain_base_spans, deduplicated.values())) and not any(
        map(plain_base_spans, redacted.values())
    )
    assert all(
        text == redacted[doc_id]
        for doc_id, text in deduplicated.items()
        if not re.search("[0-9]", text)
    )
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[2])

    counts_before, counts_after = (
        Counter(row["lang"] for row in rows) for rows in stage_outputs[2:]
    )
    assert (
        counts_after["en"] < counts_before["en"]
        and counts_after["es"] > counts_before["es"]
    )
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE))
    expected = sorted(
        (row["doc_id"], reference_tokenizer.encode(redacted[row["doc_id"]]).ids)
        for row in stage_outputs[3]
    )
    assert (
        sorted((row["doc_id"], row["token_ids"]) for row in tokenized_rows) == expected
    )


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1), None),
        *[(10, f"{generate_text(2)} a@b.example")] * 2,
    ]
    docs = documents(
        spark, rows, **make_conflicting_columns("kept", "copies", "n_tokens")
    )
    row_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        row_counts[name] = len(records(stage(spark, docs, corpus_dir)))
        assert (
            collect_sorted_tuples(stage(spark, documents(spark, []), corpus_dir)) == []
        )
    assert row_counts == {
        "quality_rules": 3,
        "near_duplicates": 9,
        "personal_data": 10,
        "mixing": 10,
        "bpe": 10,
    }

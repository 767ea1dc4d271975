"""Test the toxicity classifier's held-out accuracy. The "insults" are synthetic nonsense words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from concilio.llm import queries
from concilio.llm.toxicity import fit_toxicity_model, score_toxicity, split_pieces
from tests.helpers import records, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_conflicting_columns,
    documents,
    generate_text,
)


def generate_comment(seed):
    """Generate a comment containing toxic words, a toxic phrase, that phrase's words separated, or none (by ``seed % 4``)."""
    words = generate_text(seed, 60).split()
    injected_terms = [
        ["Blorfish", "blorfs"],
        ["gruk you"] * 2,
        ["gruk", "you"] * 2,
        [],
    ][seed % 4]
    for position, term in zip(
        random.Random(seed).sample(range(0, 60, 2), 4), injected_terms
    ):
        words[position] = term
    return " ".join(words)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    # Forty duplicates of one toxic text must not cause its other words to be scored as toxic.
    texts = [generate_comment(seed) for seed in range(600)] + [
        f"blorf blorf {generate_text('copied', 30, 'es')}"
    ] * 40
    label_rows = [
        (doc_id, int(doc_id % 4 < 2 or doc_id >= 600)) for doc_id in range(640)
    ]
    return fit_toxicity_model(
        documents(spark, texts),
        labels(spark, [*label_rows, (None, 1), (2, None), (0, 0), (9999, 1)]),
    )


def test_classifies_unseen_texts_by_words_and_phrases(spark, model):
    unseen_rows = [(seed, generate_comment(seed)) for seed in range(1000, 1200)] + [
        (1202, generate_text("copied", 30, "es"))
    ]
    scores = dict(
        collect_sorted_tuples(
            score_toxicity(documents(spark, unseen_rows), model), "doc_id", "score"
        )
    )
    assert {seed: score >= 0.3 for seed, score in scores.items()} == {
        seed: seed % 4 < 2 for seed in scores
    }


def test_class_model_probabilities_sum_to_one(model):
    unseen_piece = -1
    vocabulary = np.append(model.toxic.shared.keys, unseen_piece)
    pieces = np.arange(vocabulary.size)
    for context in split_pieces(pa.array(["gruk blorf th"]))[0]:
        contexts = np.full(pieces.size, vocabulary.tolist().index(context))
        for class_model in (model.toxic, model.ordinary):
            assert class_model.probabilities(
                vocabulary, contexts, pieces
            ).sum() == pytest.approx(1)


def test_held_out_accuracy_without_label_leakage(spark, corpus_dir, corpus, tmp_path):
    rows = records(queries.toxicity_scores(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in corpus
    }
    outcomes = [
        (corpus[row["doc_id"]].get("toxic"), row["predicted"])
        for row in rows
        if row["held_out"]
    ]
    assert outcomes.count((1, 1)) >= 2 * outcomes.count((1, 0))
    assert outcomes.count((0, 1)) <= 0.03 * outcomes.count((0, 0))

    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    for table_name, column_expr in (
        ("labels", flipped_label_expr),
        ("documents", "text"),
    ):
        df = spark.read.parquet(f"{corpus_dir}/{table_name}.parquet").selectExpr(
            "doc_id", column_expr
        )
        df.repartition(3).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert collect_by_doc_id(queries.toxicity_scores(spark, str(tmp_path))) == {
        row["doc_id"]: row for row in rows
    }


def test_score_toxicity_handles_edge_cases(spark, model):
    docs_df = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, "blorf"), (None, "blorf")],
        **make_conflicting_columns("score", "toxic"),
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[:5] == pytest.approx([1, 1, 0, 0, 0])
    assert all(0 <= score < 0.3 for score in scores[5:])


@pytest.mark.parametrize(
    "texts, marks",
    [([], []), (["a b", None], [(0, 1)]), (["a b", "c"], [(0, 0), (1, None)])],
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, texts, marks):
    docs_df = documents(spark, texts, **make_conflicting_columns("toxic", "held_back"))
    assert collect_sorted_tuples(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels(spark, marks))),
        "score",
    ) == [(0.0,)] * len(texts)

"""Test the n-gram model against a reference implementation, and the quality rules against SQL and labels."""

import math
import random
import string
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow as pa
import pytest

from concilio.llm import ngram_model, queries
from concilio.llm.ngram_model import NgramModel
from concilio.llm.quality import drop_low_quality, evaluate_quality
from concilio.sql import load_statements
from tests.helpers import assert_same_rows, records, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    make_conflicting_columns,
    documents,
    generate_text,
)


class ReferenceKneserNeyModel:
    """Reference interpolated modified Kneser-Ney model, backed by dictionaries of byte n-grams."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in range(5, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[1] and n[k]
            ]
            is_valid = len(estimates) == 3 and all(
                0 < value < k for k, value in enumerate(estimates, 1)
            )
            self.discounts[order] = [0, *(estimates if is_valid else (0.5, 1.0, 1.5))]
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def grams(text):
        padded = b"\xff" * 4 + text.encode() + b"\xfe"
        return [padded[start : start + 5] for start in range(len(padded) - 4)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(n, 3)] for n in followers.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def surprisal(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("model_bytes", [10**8, 6000, 0])
def test_scores_match_reference_model_for_broadcast_and_join(
    spark, monkeypatch, model_bytes
):
    monkeypatch.setattr(
        ngram_model,
        "MODEL_BYTES",
        replace(ngram_model.MODEL_BYTES, default=model_bytes),
    )
    monkeypatch.setattr(ngram_model, "_SHARD_ENTRIES", 500)
    monkeypatch.setattr(ngram_model, "_GRAMS_AT_ONCE", 700)
    train_rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed, lang in enumerate(["en"] * 12 + ["de"] * 3)
    ]
    train_rows += [(20, "", "de"), (21, "aaaaaaaaaaaa", "es")]
    eval_rows = [
        *train_rows,
        (30, generate_text(30), "en"),
        (31, "Unseen 🛒 bytes\x00", "de"),
        (32, "abc", "xx"),
    ]
    models = {
        lang: ReferenceKneserNeyModel(row[1] for row in train_rows if row[2] == lang)
        for lang in ("en", "de", "es", "xx")
    }
    assert sum(
        models["en"].probability(b" the" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)

    scores_df = NgramModel.fit(documents(spark, train_rows)).score(
        documents(spark, eval_rows)
    )
    expected = {
        doc_id: models[lang].surprisal(text) for doc_id, text, lang in eval_rows
    }
    assert dict(
        collect_sorted_tuples(scores_df, "doc_id", "surprisal")
    ) == pytest.approx(expected, rel=1e-5)


def test_model_over_broadcast_limit_joins_only_rare_ngrams(spark, monkeypatch):
    texts = [generate_text(seed) for seed in range(40)]
    rows = [(i % 30, text, "en") for i, text in enumerate([*texts, texts[10], ""])]
    model = NgramModel.fit(documents(spark, rows))
    broadcast_scores = collect_sorted_tuples(model.score(documents(spark, rows)))
    max_bytes = model.shards.size_bytes // 2
    monkeypatch.setattr(
        ngram_model, "MODEL_BYTES", replace(ngram_model.MODEL_BYTES, default=max_bytes)
    )

    frequent_surprisals = model._frequent_surprisals()
    assert sum(array.nbytes for array in frequent_surprisals["en"]) <= max_bytes
    _, rare_ngrams, _ = ngram_model._split_by_frequency(
        pa.record_batch({"lang": ["en"] * 40, "text": texts}), frequent_surprisals
    )
    assert (
        0
        < len(rare_ngrams.flatten())
        < sum(len(set(ReferenceKneserNeyModel.grams(text))) for text in texts) / 2
    )
    assert (
        collect_sorted_tuples(model.score(documents(spark, rows))) == broadcast_scores
    )


def test_corpus_verdicts_match_sql_and_labels(spark, corpus_dir, corpus, corpus_duck):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    expected = corpus_duck.sql(load_statements()["quality_base_rules"])
    assert_same_rows(verdicts_df.select(*expected.columns), expected)
    kept_by_label = defaultdict(list)
    for row in records(verdicts_df.filter("NOT base_failed")):
        kept_by_label[corpus[row["doc_id"]].get("quality")].append(row["kept"])
    assert sum(kept_by_label[1]) >= 0.99 * len(kept_by_label[1])
    assert sum(kept_by_label[0]) <= 0.1 * len(kept_by_label[0])


def test_min_and_max_perplexity_are_computed_per_language(spark):
    rng = random.Random(0)
    good_rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for seed, lang in enumerate(["en", "de"] * 100)
    ]
    low_quality_rows = [
        (
            200,
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(120)
            ),
            "en",
        ),
        (201, " ".join(rng.choices(SYLLABLES["en"].split(), k=120)), "en"),
        (
            202,
            " ".join(
                word + "".join(rng.choices("%&$#", k=3))
                for word in generate_text(202).split()
            ),
            "en",
        ),
    ]
    # A third of the rows duplicate one good text; this must not push its perplexity below the lower bound.
    duplicates = [(doc_id, generate_text(0), "en") for doc_id in range(300, 400)]
    verdicts = collect_by_doc_id(
        evaluate_quality(documents(spark, good_rows + low_quality_rows + duplicates))
    )
    assert [doc_id for doc_id, row in sorted(verdicts.items()) if not row["kept"]] == [
        200,
        201,
        202,
    ]
    assert (
        verdicts[200]["perplexity"]
        > verdicts[200]["max_perplexity"]
        != verdicts[1]["max_perplexity"]
    )
    assert verdicts[201]["perplexity"] < verdicts[201]["min_perplexity"]
    assert not any(row["base_failed"] for row in verdicts.values())


@pytest.mark.parametrize("lang", ["en", "de"])
def test_near_duplicates_do_not_shift_perplexity_bounds(spark, lang):
    # The gibberish, the symbol-heavy text and the near-duplicates (a third of the rows) are synthetic.
    rng = random.Random(0)
    good_rows = [
        (seed, generate_text(seed, lang=doc_lang), doc_lang)
        for seed, doc_lang in enumerate(["en"] * 240 + ["de"] * 60)
    ]
    low_quality_rows = [
        (
            300,
            " ".join(
                "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(120)
            ),
            lang,
        ),
        (
            301,
            " ".join(
                word + "".join(rng.choices("%&$#", k=3))
                for word in generate_text(301, lang=lang).split()
            ),
            lang,
        ),
    ]
    near_duplicates = []
    for doc_id in range(400, 551):
        words = generate_text(400, lang=lang).split()
        for position in rng.sample(range(len(words)), 2):
            words[position] = generate_text(rng.random(), 1, lang)
        near_duplicates.append((doc_id, " ".join(words), lang))
    baseline, with_duplicates = (
        collect_by_doc_id(
            evaluate_quality(
                documents(spark, good_rows + low_quality_rows + extra_rows)
            )
        )
        for extra_rows in (near_duplicates[:1], near_duplicates)
    )
    for bound in ("min_perplexity", "max_perplexity"):
        assert math.log(with_duplicates[400][bound]) == pytest.approx(
            math.log(baseline[400][bound]), rel=0.01
        )
    assert [
        doc_id for doc_id, row in sorted(with_duplicates.items()) if not row["kept"]
    ] == [300, 301]
    assert len(
        {with_duplicates[doc_id]["perplexity"] for doc_id, _, _ in near_duplicates}
    ) == len(near_duplicates)


def test_quality_metrics_for_edge_case_texts(spark):
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, "a b c <d> a b c\n\n \na b\na b\n \n#"],
        **make_conflicting_columns("kept", "n_words"),
    )
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    assert collect_sorted_tuples(evaluate_quality(docs_df), *columns) == [
        *((doc_id, 0, 0, 0, 0, 0, True, False) for doc_id in range(3)),
        (3, 1, 1, 0, 0, 0, True, False),
        (4, 9, len(EDGE_CASE_TEXTS[4]) - 8, 0, 0, 0, True, False),
        (5, 1, 300_000, 0, 0, 0, True, False),
        (6, 210_000, 1_050_000, 0, 69_999, 210_000, True, False),
        (7, 12, 14, 3, 1, 6, True, False),
    ]


def test_drop_low_quality_filters_per_row_and_preserves_columns(spark):
    good_rows = [
        (1, generate_text(1), "en"),
        (1, generate_text(1), "en"),
        (None, generate_text(2), "de"),
        (3, generate_text(3), None),
    ]
    docs_df = documents(
        spark,
        [*good_rows, (1, "too short"), (None, None, None)],
        **make_conflicting_columns("kept"),
    )
    assert_same_rows(
        drop_low_quality(docs_df),
        documents(spark, good_rows, **make_conflicting_columns("kept")),
    )
    assert collect_sorted_tuples(drop_low_quality(docs_df.limit(0))) == []

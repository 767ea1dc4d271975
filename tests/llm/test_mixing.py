"""Test soft-membership mixing by comparing the fitted sampling rates with their targets and with a local solver."""

from collections import Counter

import numpy as np
import pytest

from concilio.llm import queries
from concilio.llm.mixing import fit_mixture
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    records,
    collect_sorted_tuples,
)
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_conflicting_columns,
    documents,
    generate_text,
)

LANGUAGES = ["en"] * 6 + ["de"] * 3 + ["es"]
ROWS = [
    (
        seed,
        generate_text(seed, 40 + seed % 50, LANGUAGES[seed % 10]),
        LANGUAGES[seed % 10],
    )
    for seed in range(300)
]


def labels(spark, rows):
    return spark.createDataFrame(
        [(doc_id, lang) for doc_id, _, lang in rows], "doc_id long, domain string"
    )


def test_full_corpus_meets_targets_without_python_udfs(spark, corpus_dir, corpus):
    rates_df = queries.mixing_rates(spark, corpus_dir)
    assert not any(
        keyword in get_executed_plan(rates_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = records(rates_df)
    assert {row["doc_id"]: row["n_tokens"] for row in rows} == {
        doc_id: len(row["text"].split()) for doc_id, row in corpus.items()
    }
    total_tokens = sum(row["n_tokens"] for row in rows)
    for column, tolerance in (("rate", 0.001), ("copies", 0.04)):
        shares = {
            lang: sum(row[column] * row["n_tokens"] * row[f"p_{lang}"] for row in rows)
            / total_tokens
            for lang in queries.LANGUAGE_WEIGHTS
        }
        assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=tolerance)
    unlabelled = [row for row in rows if "quality" not in corpus[row["doc_id"]]]
    assert sum(
        row[f"p_{corpus[row['doc_id']]['lang']}"] > 0.5 for row in unlabelled
    ) >= 0.9 * len(unlabelled)


def test_infeasible_target_yields_least_squares_rates(spark):
    bilingual_rows = [
        (1000 + seed, f"{generate_text(seed, 3, 'es')} {generate_text(seed, 3, 'de')}")
        for seed in range(40)
    ]
    docs = documents(spark, ROWS + bilingual_rows)
    targets = {"en": 1, "de": 1, "es": 8, "never labelled": 5}
    mixture = fit_mixture(
        docs, labels(spark, ROWS[:150]), targets, max_rate=3, tolerance=1e-5
    )
    assert mixture.wanted == pytest.approx({"de": 0.1, "en": 0.1, "es": 0.8})
    rows = records(mixture.rates)
    posteriors = np.array(
        [[probability for _, probability in row["posterior"]] for row in rows]
    )
    assert (posteriors.max(axis=1) < 0.9).any()
    tokens, rates = (
        np.array([row[name] for row in rows]) for name in ("n_tokens", "rate")
    )
    token_shares = posteriors * tokens[:, None] / tokens.sum()

    def compute_residuals(rates):
        return (
            rates @ token_shares - list(mixture.wanted.values())
        ) / token_shares.sum(axis=0)

    optimal_rates = np.zeros(len(rows))
    for _ in range(5000):
        optimal_rates = np.clip(
            optimal_rates - 0.5 * posteriors @ compute_residuals(optimal_rates), 0, 3
        )
    assert (rates.min() >= 0, rates.max()) == (True, 3)
    assert compute_residuals(rates) ** 2 @ token_shares.sum(axis=0) == pytest.approx(
        compute_residuals(optimal_rates) ** 2 @ token_shares.sum(axis=0), rel=1e-3
    )
    assert list(mixture.expected.values()) == pytest.approx(rates @ token_shares)


def test_upsamples_rare_domain_and_warns_when_max_rate_prevents_target(spark):
    rows = [row for row in ROWS if row[2] != "es" or row[0] < 50]
    docs = documents(spark, rows)
    labels_df = labels(spark, rows)
    targets = {"en": 0.56, "de": 0.3, "es": 0.14}
    mixture = fit_mixture(docs, labels_df, targets)
    assert mixture.expected == pytest.approx(targets, abs=0.001)
    assert collect_by_doc_id(mixture.rates)[9]["rate"] > 4
    with pytest.warns(UserWarning, match="Domain es .* instead of 0.1400"):
        fit_mixture(docs, labels_df, targets, max_rate=4)


def test_edge_case_rows_are_replicated_by_copy_count(spark, either_size):
    rows = [
        *ROWS[:60],
        ROWS[9],
        *((None, text) for text in EDGE_CASE_TEXTS),
        (0, generate_text(0, lang="es"), None),
    ]
    docs = documents(
        spark, rows, **make_conflicting_columns("copies", "rate", "col", "domain")
    )
    mixture = fit_mixture(
        docs,
        labels(spark, [*ROWS[:60], (None, "", "en"), (3, "", None)]),
        {"en": 1, "es": 1},
        2.0,
    )
    expected_counts = Counter()
    for row in records(mixture.rates):
        expected_counts[row["doc_id"]] += row["n_rows"] * row["copies"]
    resampled_df = mixture.apply(docs)
    assert resampled_df.columns == docs.columns
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_tuples(resampled_df, "doc_id"))
        == expected_counts
    )
    assert (
        collect_by_doc_id(mixture.rates)[9]["n_rows"],
        collect_by_doc_id(mixture.rates)[9]["n_tokens"],
    ) == (2, 49)


def test_rates_are_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    labels_df = labels(spark, ROWS)
    single_partition, multi_partition = (
        fit_mixture(
            docs.repartition(n_partitions),
            labels_df,
            {"en": 0, "de": 1},
            0.5,
            max_training_rows=50,
            max_steps=5,
        )
        for n_partitions in (1, 7)
    )
    assert collect_by_doc_id(single_partition.rates) == collect_by_doc_id(
        multi_partition.rates
    )


@pytest.mark.parametrize("rows", [[], [None, ""], ROWS[:5]])
def test_mixing_is_noop_without_labelled_tokens(spark, rows):
    docs = documents(spark, rows)
    assert_same_rows(
        fit_mixture(docs, labels(spark, [(77, "", "en")]), {"en": 1}).apply(docs), docs
    )


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(documents(spark, []), labels(spark, []), {"en": -1})

"""Test feature selection against a naive sliding-window implementation, and digest similarity on edited texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from concilio.llm import fingerprints
from concilio.llm.batches import Utf8Buffer
from concilio.llm.fingerprints import (
    EntropyRanks,
    digest_likeness,
    compute_digests,
    iter_entropy_classes,
    select_feature_positions,
    add_fingerprints,
    fingerprint_similarity,
    fit_entropy_ranks,
)
from tests.helpers import get_executed_plan, records, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)

RARITY = EntropyRanks(random.Random(0).sample(range(1001), 1001))
TEXTS = [
    generate_text(1, 300).encode(),
    b"ab" * 100,
    bytes(range(64)),
    generate_text(2, 15, "de").encode(),
    b"-" * 90 + b"x" * 70,
]


def compute_entropy_classes(text):
    return np.concatenate(
        [classes[63:-63] for _, classes in iter_entropy_classes(Utf8Buffer.of([text]))]
    )[:-63].tolist()


def test_entropy_classes_match_window_entropies():
    for text in TEXTS:
        windows = [Counter(text[start : start + 64]) for start in range(len(text) - 63)]
        entropies = [
            -sum(n / 64 * math.log(n / 64, 64) for n in window.values())
            for window in windows
        ]
        assert compute_entropy_classes(text) == pytest.approx(
            [1000 * entropy - 0.5 for entropy in entropies], abs=0.51
        )


@pytest.mark.parametrize("stretch", [97, 100_000])
def test_selects_popular_windows_regardless_of_chunk_size(monkeypatch, stretch):
    buffer, expected = Utf8Buffer.of(TEXTS), []
    for offset, text in zip(buffer.bounds, TEXTS):
        ranked = [
            (RARITY.ranks[entropy_class], start)
            for start, entropy_class in enumerate(compute_entropy_classes(text))
        ]
        votes = Counter(
            min(ranked[max(first, 0) : first + 64])[1]
            for first in range(-63, len(ranked))
        )
        expected += [
            offset + start for start, count in sorted(votes.items()) if count >= 16
        ]
    monkeypatch.setattr(fingerprints, "_STRETCH", stretch)
    assert select_feature_positions(buffer, RARITY).tolist() == expected


def test_digest_similarity_reflects_content_overlap():
    text = generate_text(1, 8000).encode()
    unrelated = generate_text(2, 8000).encode()
    half = len(text) // 2
    base_digest, *other_digests = compute_digests(
        [
            text,
            unrelated,
            text[:half] + unrelated[:half],
            text[half:] + text[:half],
            text[5000:9000],
        ],
        RARITY,
    )
    assert len(base_digest) > 2 * 256
    assert [
        digest_likeness(base_digest, digest) for digest in other_digests
    ] == pytest.approx([0, 0.5, 1, 1], abs=0.12)
    assert [digest_likeness(base_digest, digest) for digest in other_digests] == [
        digest_likeness(digest, base_digest) for digest in other_digests
    ]


def test_fit_entropy_ranks_counts_all_windows(spark):
    texts = [generate_text(seed, 200) for seed in range(10)]
    counts = np.bincount(
        [
            entropy_class
            for text in texts
            for entropy_class in compute_entropy_classes(text.encode())
        ],
        minlength=1001,
    )
    entropy_ranks = fit_entropy_ranks(documents(spark, texts))
    assert entropy_ranks == EntropyRanks.of(counts)
    assert (
        entropy_ranks.ranks[1000]
        < entropy_ranks.ranks[counts.argmax()]
        < entropy_ranks.ranks[0]
    )


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in EDGE_CASE_TEXTS)],
        **make_conflicting_columns("digest"),
    )
    result_df = add_fingerprints(
        docs.selectExpr("*", "'a' AS other"), fit_entropy_ranks(docs), others=["other"]
    )
    assert "Exchange" not in get_executed_plan(result_df)
    rows = records(result_df)
    assert [row["digest"] for row in rows[:7]] == [row["digest"] for row in rows[7:]]
    assert len({row["digest"] for row in rows}) == 6
    assert [row["other_likeness"] for row in rows[:7]] == [0, 0, 0, 1, 0, 0, 0]
    assert (
        collect_sorted_tuples(
            add_fingerprints(docs.limit(0), fit_entropy_ranks(docs.limit(0)))
        )
        == []
    )


def test_fingerprint_similarity_compares_stored_digests(spark):
    digest_a, digest_b = compute_digests(TEXTS[:2], RARITY)
    pairs_df = spark.createDataFrame(
        [(digest_a, digest_a), (digest_a, digest_b), (digest_a, None)],
        "a binary, b binary",
    )
    assert collect_sorted_tuples(pairs_df.select(fingerprint_similarity("a", "b"))) == [
        (None,),
        (0.0,),
        (1.0,),
    ]

"""Test the parity-sketch similarity join against a brute-force all-pairs comparison."""

import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concilio.llm import jaccard_join, queries
from concilio.llm.batches import mix64
from concilio.llm.components import connected_components
from concilio.llm.jaccard_join import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from concilio.llm.parity import SimilarityConfig, sketch
from tests.helpers import collect_sorted_tuples
from tests.llm.brute_force import cluster_by_all_pairs
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    documents,
    generate_text,
)


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng.random(), rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_near_duplicates(seed):
    """Repeatedly edit texts whose lengths straddle the band boundaries, so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(length, length)
        for length in (1, 4, 5, 7, 8, 12, 30, 55, 66, 80, 210, 262, 300)
    ]
    while len(texts) < 260:
        text = rng.choice(texts)
        truncated = " ".join(
            text.split()[: round(len(text.split()) * rng.uniform(0.7, 1))]
        )
        texts.append(
            truncated
            if rng.random() < 0.3
            else apply_random_edits(text, rng.randint(0, 1 + len(text) // 150), rng)
        )
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


@pytest.fixture
def small_tiles(spark):
    spark.conf.set(TILE_SHINGLES.key, "2000")
    yield
    spark.conf.unset(TILE_SHINGLES.key)


@settings(deadline=None)
@given(
    st.integers(1, 300),
    st.integers(0, 100),
    st.integers(0, 100),
    st.sampled_from([0, 20, 58]),
)
def test_sketch_distance_is_lower_bound_and_similar_sets_share_prefix_signature(
    n_common, n_left_only, n_right_only, shift
):
    # Right-shifting concentrates the hashes in a few blocks to simulate a skewed set.
    hashes = (
        mix64(np.arange(1, n_left_only + n_common + n_right_only + 1, dtype=np.uint64))
        >> shift
    )
    left = np.unique(hashes[: n_left_only + n_common])
    right = np.unique(hashes[n_left_only:])
    config = SimilarityConfig()
    difference = np.setxor1d(left, right).size
    band = config.bands(max(left.size, right.size))[0]
    assert (
        np.bitwise_count(sketch(left, band) ^ sketch(right, band)).sum() <= difference
    )
    if difference <= config.max_difference(left.size, right.size):
        assert band in config.bands(min(left.size, right.size))
        signatures = (config.signatures(shingles, band) for shingles in (left, right))
        assert np.intersect1d(
            *(blocks[: blocks.size - n_spare] for blocks, n_spare in signatures)
        ).size


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 60)])
def test_groups_match_brute_force(spark, small_tiles, width, percent):
    rows = generate_near_duplicates(percent)
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(width, percent)
    )
    assert collect_sorted_tuples(groups_df) == cluster_by_all_pairs(
        rows, width, percent
    )


def test_full_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = cluster_by_all_pairs(
        [(doc_id, row["text"]) for doc_id, row in corpus.items()]
    )
    assert collect_sorted_tuples(queries.near_duplicates(spark, corpus_dir)) == expected


def test_verification_cost_is_linear_for_large_clusters_and_shared_passages(
    spark, as_if_huge, small_tiles, monkeypatch
):
    rng = random.Random(1)
    original = generate_text("original")
    passage = generate_text("passage", 60)
    texts = [generate_text("copied")] * 150 + [
        apply_random_edits(original, 1, rng) for _ in range(150)
    ]
    texts += [f"{generate_text(seed, 90)} {passage}" for seed in range(150)]
    candidate_counts = []
    verify = jaccard_join._verified_links

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified_links", count_and_verify)
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, texts))
    ) == cluster_by_all_pairs(list(enumerate(texts)))
    assert sum(candidate_counts) <= 160


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (20, "É a B"),
        (21, "É A\tb"),
        (22, "é a b"),
    ]
    # A Jaccard similarity of exactly 0.75 is a match, and a doc_id with two texts merges the groups of both.
    rows += [(30, "a b c d e f g"), (31, "a b c d e f g h"), (32, "a b c d e f")]
    rows += [
        (40, generate_text(1)),
        (41, generate_text(2)),
        (42, generate_text(1)),
        (42, generate_text(2) + " x"),
        (42, generate_text(1)),
    ]
    docs = documents(
        spark,
        [*rows, (None, generate_text(1))],
        **make_conflicting_columns("component_id", "block", "digest"),
    )
    assert collect_sorted_tuples(find_near_duplicate_groups(docs)) == [
        (None, 116, None),
        *cluster_by_all_pairs(rows),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1) + " x"),
        (3, generate_text(1) + " x"),
        (4, None),
        (6, None),
        (None, ""),
        (None, ""),
    ]
    docs = documents(spark, rows, **make_conflicting_columns("leads"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (None,),
        (3,),
        (4,),
        (6,),
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs.limit(0))) == []


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(500, 700)),
        (2000, 2000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).frame
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(
        chain, 0
    ) | dict.fromkeys([1000, *range(500, 700)], 500)


def test_rejects_unsupported_threshold():
    with pytest.raises(ValueError, match="60 to 100"):
        SimilarityConfig(percent=30)

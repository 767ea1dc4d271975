"""Tests for similarity joins and clustering against a brute-force all-pairs comparison."""

import random
from dataclasses import replace
from itertools import combinations, pairwise, product
from string import ascii_uppercase

import pytest

from concilio.functions import kernels
from concilio.functions.names import cluster_key
from concilio.operators import clustering, nearest, signatures, token_join
from concilio.operators.clustering import assign_cluster_leaders
from concilio.operators.indel_join import (
    _match_closest_first,
    _build_index_segments,
    _prepare_join_sides,
    best_indel_match,
    indel_join,
)
from concilio.operators.scoring import with_indel_score, with_token_set_score
from concilio.operators.signatures import MinHash, build_char_count_masks
from concilio.operators.token_join import (
    TokenSetSearch,
    token_set_join,
    find_token_set_pairs,
    build_token_index,
)
from concilio.settings import CLUSTER_BLOCK_PAIRS
from concilio.sources.tables import Tables
from concilio.workspace import checkpoint
from tests.brute_force.brands import assign_leaders
from tests.brute_force.text import best, indel, token_set
from tests.conftest import DATA_ROOT
from tests.helpers import (
    get_executed_plan,
    measure_shuffled_rows,
    collect_sorted_tuples,
)


def generate_similar_names(seed, size=150):
    """Generate names from a small vocabulary, with random edits so that many pairs score near any threshold."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ABCDEFGH1É", k=rng.randint(1, 11))) for _ in range(25)
    ]
    names = {"", " ", "A", "🛒", " ".join(words), " ".join(words[:14])}
    while len(names) < size:
        is_variant = rng.random() < 0.8
        chars = list(
            rng.choice(sorted(names))
            if is_variant
            else " ".join(rng.sample(words, rng.randint(1, 4)))
        )
        for _ in range(rng.randint(0, 2 + len(chars) // 6)):
            position = rng.randint(0, len(chars))
            chars[position : position + rng.randint(0, 1)] = rng.choices(
                "ABCDEFGH ", k=rng.randint(0, 1)
            )
        names.add("".join(chars))
    return rng.sample(sorted(names), size)


def make_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], "name string")


def score_pairs_brute_force(pairs, scorer, threshold):
    return sorted(
        (*pair, score)
        for pair in pairs
        if (score := scorer(*pair, threshold)) >= threshold
    )


def test_scores_match_hand_computed_values(spark):
    expected_scores = {
        ("kitten", "sitting"): (800 / 13, 800 / 13),
        ("BLUEWIDGET", "BLUEWIDGED"): (90.0, 90.0),
        ("NORVIK", "FOODS NORVIK FOODS"): (50.0, 100.0),
        ("", ""): (100.0, 0.0),
        ("A", ""): (0.0, 0.0),
        ("AB" * 2000, "BA" * 2000): (99.975, 99.975),
    }
    scored_df = with_indel_score(
        spark.createDataFrame(list(expected_scores), "a string, b string"),
        "a",
        "b",
        "indel",
    )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(with_token_set_score(scored_df, "a", "b"))
    } == expected_scores


@pytest.mark.parametrize(
    "join, scorer", [(token_set_join, token_set), (indel_join, indel)]
)
@pytest.mark.parametrize("threshold", [100, 90, 82.5, 80, 60, 35])
def test_joins_match_brute_force(spark, join, scorer, threshold):
    names = generate_similar_names(threshold)
    left, right = names[:90], names[60:]
    pairs_df = join(
        make_names_df(spark, left + [None]), make_names_df(spark, right), threshold
    )
    assert collect_sorted_tuples(pairs_df) == score_pairs_brute_force(
        product(left, right), scorer, threshold
    )


@pytest.mark.parametrize(
    "join, scorer, threshold",
    [(token_set_join, token_set, 90), (indel_join, indel, 80)],
)
def test_joins_handle_skew_from_frequent_token(
    spark, as_if_huge, join, scorer, threshold
):
    names = sorted(
        {
            name + " FOODS" * (i % 3 == 0)
            for i, name in enumerate(generate_similar_names(1))
        }
        | {"FOODS"}
    )
    names += [f"FOODS {number}" for number in range(100, 400, 7)]
    pairs_df = join(make_names_df(spark, names), make_names_df(spark, names), threshold)
    assert "grid_row" in get_executed_plan(pairs_df)
    assert not any(
        join_type in get_executed_plan(pairs_df)
        for join_type in ("Cartesian", "Broadcast")
    )
    assert collect_sorted_tuples(pairs_df) == score_pairs_brute_force(
        product(names, names), scorer, threshold
    )


@pytest.mark.parametrize("edits", [0, 1, 3, 5, 12, 31, 40])
def test_at_least_one_mask_excludes_all_edited_char_classes(edits):
    rng = random.Random(edits)
    masks = build_char_count_masks(edits)
    for _ in range(200):
        edited_classes = rng.sample(range(32), min(edits, 32))
        assert any(
            all(
                not mask[char_class % 2] >> char_class // 2 * 4 & 15
                for char_class in edited_classes
            )
            for mask in masks
        )


def test_candidate_pairs_grow_less_than_30x_for_10x_names(spark):
    def count_candidate_pairs(dataset):
        feed_df = Tables(spark, str(DATA_ROOT / dataset))["ad_brands"]
        token_index = build_token_index(
            feed_df.select("feed_brand")
            .distinct()
            .select(cluster_key("feed_brand").alias("name"))
        )
        index_df, probes_df = (
            TokenSetSearch(90).signed(token_index, *sides)
            for sides in (("left", "right"), ("right", "left"))
        )
        return index_df.join(probes_df.hint("merge"), "signature").count()

    assert count_candidate_pairs("sf0.1") < 30 * count_candidate_pairs("sf0.01")


def generate_anagrams(count, letters="ABCDEFGHIJKLMN"):
    """Generate names that have identical character counts but are mostly dissimilar."""
    rng = random.Random(count)
    return sorted({"".join(rng.sample(letters, len(letters))) for _ in range(count)})


def test_low_threshold_shuffles_names_instead_of_pairs(spark):
    names = generate_anagrams(200)
    names_df = make_names_df(spark, names)
    pairs, shuffled_rows = measure_shuffled_rows(
        spark, lambda: collect_sorted_tuples(token_set_join(names_df, names_df, 75))
    )
    assert pairs == score_pairs_brute_force(product(names, names), token_set, 75)
    assert shuffled_rows < 30 * len(names)


@pytest.mark.parametrize("threshold", [75, 60, 35])
def test_signature_join_and_scan_return_same_pairs(spark, threshold):
    names = generate_similar_names(threshold, size=90)
    names_df = make_names_df(spark, names).selectExpr("'x' AS scope", "name")
    signature_pairs_df = token_set_join(
        names_df, names_df, threshold, block=["scope"]
    ).drop("scope")
    expected = score_pairs_brute_force(product(names, names), token_set, threshold)
    assert (
        collect_sorted_tuples(signature_pairs_df)
        == collect_sorted_tuples(token_set_join(names_df, names_df, threshold))
        == expected
    )


def test_minhash_bands_are_not_shuffled_individually(spark, as_if_huge):
    names = generate_anagrams(200)
    names_df = make_names_df(spark, names)
    minhash = MinHash(bands=64, rows=5)
    pairs, shuffled_rows = measure_shuffled_rows(
        spark,
        lambda: collect_sorted_tuples(
            indel_join(names_df, names_df, 80, minhash=minhash)
        ),
    )
    assert pairs == score_pairs_brute_force(product(names, names), indel, 80)
    assert shuffled_rows < 16 * len(names)


@pytest.mark.parametrize("minhash", [MinHash(bands=7, rows=2), None])
def test_tiled_join_with_small_tiles_matches_broadcast_join(
    spark, request, monkeypatch, minhash
):
    names = generate_similar_names(6, size=40) + [
        f"FOODS {number}" for number in range(100, 130)
    ]
    names_df = make_names_df(spark, names).selectExpr(
        "explode(array('x', 'y', NULL)) AS scope", "name"
    )
    expected = collect_sorted_tuples(
        indel_join(names_df, names_df, 80, ["scope"], minhash)
    )
    assert {row[0] for row in expected} == {"x", "y"}
    request.getfixturevalue("as_if_huge")
    monkeypatch.setattr(
        signatures, "TILE_BYTES", replace(signatures.TILE_BYTES, default=15_000)
    )
    assert (
        collect_sorted_tuples(indel_join(names_df, names_df, 80, ["scope"], minhash))
        == expected
    )


def test_text_is_shuffled_once_per_candidate_length_not_per_position(spark, as_if_huge):
    names = generate_anagrams(100, "ABCDEFGHIJKLMNOPQRST")
    names_df = make_names_df(spark, names)
    pairs, shuffled_rows = measure_shuffled_rows(
        spark, lambda: collect_sorted_tuples(indel_join(names_df, names_df, 80))
    )
    assert pairs == score_pairs_brute_force(product(names, names), indel, 80)
    assert shuffled_rows < 20 * len(names)


def test_self_join_returns_each_pair_once(spark):
    names = generate_similar_names(2, size=300)
    exact_pairs = score_pairs_brute_force(combinations(sorted(names), 2), token_set, 90)
    assert (
        collect_sorted_tuples(
            find_token_set_pairs(make_names_df(spark, names + names), 90)
        )
        == exact_pairs
    )
    approximate_pairs = collect_sorted_tuples(
        find_token_set_pairs(make_names_df(spark, names), 90, MinHash(bands=36, rows=4))
    )
    assert set(approximate_pairs) <= set(exact_pairs)
    assert len(approximate_pairs) >= 0.95 * len(exact_pairs)


def test_names_match_only_within_same_block(spark):
    left_df = spark.createDataFrame(
        [("x", "RED BOLT"), ("y", "RED BOLT")], "scope string, name string"
    )
    right_df = spark.createDataFrame(
        [("y", "BOLT RED"), ("z", "RED")], "scope string, name string"
    )
    assert collect_sorted_tuples(
        token_set_join(left_df, right_df, 90, block=["scope"])
    ) == [("y", "RED BOLT", "BOLT RED", 100.0)]


@pytest.mark.parametrize("join", [token_set_join, indel_join])
def test_joins_accept_empty_inputs_and_reject_invalid_threshold(spark, join):
    assert (
        collect_sorted_tuples(
            join(make_names_df(spark, []), make_names_df(spark, []), 90)
        )
        == []
    )
    with pytest.raises(ValueError, match="threshold"):
        join(make_names_df(spark, []), make_names_df(spark, []), 0)


def test_best_matches_break_ties_by_order(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_NAMES_PER_TASK", 4)
    monkeypatch.setattr(kernels, "_TEXTS_SIDE_BY_SIDE", 7)
    names = generate_similar_names(3, size=110)
    query_names = names[:40] + ["abcde"]
    candidate_names = names[30:] + ["abcdy", "abcdx"]
    candidates = checkpoint(
        spark.createDataFrame(
            list(enumerate(candidate_names)), "tie_order int, name string"
        )
    )
    best_matches = sorted(
        (name, *best(name, candidate_names, indel, 0)) for name in query_names
    )
    assert ("abcde", "abcdy", 80.0) in best_matches
    expected = [
        (name, candidate_names.index(best_match), score)
        for name, best_match, score in best_matches
    ]
    assert (
        collect_sorted_tuples(
            nearest.nearest_by_indel(
                checkpoint(make_names_df(spark, query_names)), candidates
            )
        )
        == expected
    )
    assert collect_sorted_tuples(
        best_indel_match(make_names_df(spark, query_names), candidates, 80)
    ) == [row for row in expected if row[2] >= 80]


def test_search_widens_only_for_names_without_close_match(spark, either_size):
    query_names = ["abcdefghij", "qrstuvwxyz"]
    candidate_names = ["abcdefghi1", "abcdefghi2", "abcdefgh12", "qrstuvwx12"]
    pairs_df = _match_closest_first(
        *_prepare_join_sides(
            make_names_df(spark, query_names), make_names_df(spark, candidate_names)
        ),
        80,
    )
    pruned_pair = ("abcdefghij", "abcdefgh12", 80.0)
    assert sorted(
        [*collect_sorted_tuples(pairs_df), pruned_pair]
    ) == score_pairs_brute_force(product(query_names, candidate_names), indel, 80)


def test_texts_are_split_evenly_to_avoid_unselective_segments(spark):
    texts = ["abcdefghijklmnopqrstuvwxyz"[:size] for size in range(10, 27)]
    texts_df = make_names_df(spark, texts).selectExpr(
        "name AS text", "length(name) AS size"
    )
    segments = (
        _build_index_segments(texts_df, 80).select("text", "piece", "sign").collect()
    )
    assert {len(segment) for _, _, segment in segments} == {2, 3}
    assert "".join(segment for _, _, segment in sorted(segments)) == "".join(texts)


def test_tokens_are_ranked_by_global_frequency_despite_salting(spark):
    names = [f"GROCERIES {number}" for number in range(40)] + [
        "GROCERIES SOL X",
        "SOL Y",
        "SOL Z",
    ]
    tokens_by_name = dict(
        build_token_index(make_names_df(spark, names))
        .all.select("name", "words")
        .collect()
    )
    assert tokens_by_name["GROCERIES SOL X"] == ["X", "SOL", "GROCERIES"]


def run_leader_clustering(spark, weights, pairs):
    names_df = spark.createDataFrame(
        list(weights.items()), "name string, weight bigint"
    )
    edges_df = spark.createDataFrame(
        sorted(pairs), "left_name string, right_name string"
    )
    return dict(
        collect_sorted_tuples(
            assign_cluster_leaders(names_df, edges_df), "name", "leader"
        )
    )


def test_similarity_is_not_transitive(spark):
    weights = {"RED BOLT": 5, "RED": 3, "RED GEAR": 1}
    leaders = run_leader_clustering(
        spark, weights, {("RED", "RED BOLT"), ("RED", "RED GEAR")}
    )
    assert leaders == {
        "RED BOLT": "RED BOLT",
        "RED": "RED BOLT",
        "RED GEAR": "RED GEAR",
    }


def test_clusters_match_sequential_reference(spark, either_size):
    rng = random.Random(4)
    weights = {f"N{number}": rng.randint(1, 4) for number in range(120)}
    pairs = set(rng.sample(list(combinations(weights, 2)), 200)) | {
        ("N0", f"N{number}") for number in range(1, 40)
    }
    assert run_leader_clustering(spark, weights, pairs) == assign_leaders(
        weights, lambda *pair: pair in pairs or pair[::-1] in pairs
    )


def test_near_duplicates_are_clustered_without_generating_all_pairs(spark, monkeypatch):
    near_duplicates = {f"VULOUVA GUAZAR SEGUROS {number}": 2 for number in range(600)}
    # "599" is outside the near-duplicate group, but outranks its leader and becomes the leader of one member.
    weights = (
        {name.strip(): len(name) % 4 for name in generate_similar_names(5, size=60)}
        | near_duplicates
        | {"599": 3}
    )
    # Each token shared by the group also appears in a dissimilar name with a higher weight.
    weights |= {
        "VULOUVA TRANSPORTES DEL NORTE": 9,
        "GUAZAR PANADERIA ARTESANAL": 9,
        "SEGUROS MONTEVIDEO CENTRAL": 9,
    }
    pair_counts = []
    original_with_leaders = clustering._with_leaders

    def with_leaders_spy(names, pairs):
        pair_counts.append(pairs.rows)
        return original_with_leaders(names, pairs)

    monkeypatch.setattr(clustering, "_with_leaders", with_leaders_spy)
    clusters_df = clustering.cluster_similar_names(
        spark.createDataFrame(list(weights.items()), ["name", "weight"]), 90
    )
    assert dict(collect_sorted_tuples(clusters_df, "name", "leader")) == assign_leaders(
        weights, lambda *pair: token_set(*pair, 90) >= 90
    )
    assert pair_counts[0] < 2 * len(weights)


def test_near_duplicates_are_assigned_in_later_round_when_top_name_joins_another_cluster(
    spark,
):
    weights = {f"VULOUVA GUAZAR SEGUROS {number}": 2 for number in range(100, 700)} | {
        "100": 3,
        "699": 1,
    }
    clusters_df = clustering.cluster_similar_names(
        spark.createDataFrame(list(weights.items()), ["name", "weight"]), 90
    )
    assert dict(collect_sorted_tuples(clusters_df, "name", "leader")) == assign_leaders(
        weights, lambda *pair: token_set(*pair, 90) >= 90
    )


def test_long_chain_is_clustered_in_few_iterations(spark, monkeypatch):
    chain = [f"N{number:04}" for number in range(3000)]
    edge_counts = []
    original_with_tops = clustering._with_tops
    monkeypatch.setattr(
        clustering,
        "_with_tops",
        lambda edges: edge_counts.append(edges.rows) or original_with_tops(edges),
    )
    monkeypatch.setattr(
        clustering, "CLUSTER_BLOCK_PAIRS", replace(CLUSTER_BLOCK_PAIRS, default=1100)
    )
    leaders = run_leader_clustering(spark, dict.fromkeys(chain, 1), pairwise(chain))
    assert leaders == {name: chain[i - i % 2] for i, name in enumerate(chain)}
    assert len(edge_counts) <= 4


def test_dissimilar_anagrams_are_pruned_before_scoring(spark, either_size, monkeypatch):
    pair_counts = []

    def score_spy(pairs_df, *columns):
        pair_counts.append(pairs_df.count())
        return with_token_set_score(pairs_df, *columns)

    monkeypatch.setattr(token_join, "with_token_set_score", score_spy)
    names = sorted(
        [
            *generate_anagrams(200),
            "ABCDEFGHIJKLMN",
            "ABCDEFGHIJKLM",
            "ABCDEFGHIJKLMN FOODS",
        ]
    )
    assert collect_sorted_tuples(
        find_token_set_pairs(make_names_df(spark, names), 90)
    ) == score_pairs_brute_force(combinations(names, 2), token_set, 90)
    assert pair_counts[0] < len(names)


def test_signature_counts_are_estimated_from_sample(spark):
    signatures_df = spark.range(20_000).selectExpr(
        "id", "explode(array(-1, id)) AS signature"
    )
    counts, shuffled_rows = measure_shuffled_rows(
        spark,
        lambda: dict(
            collect_sorted_tuples(
                signatures.estimate_signature_counts(signatures_df, 16)
            )
        ),
    )
    assert counts[-1] == pytest.approx(20_000, rel=0.1)
    assert shuffled_rows < 2000


def generate_long_names(count, num_words=40):
    """Generate names that by default have hundreds of characters and many occurrences of each letter used."""
    rng = random.Random(count)
    return [
        " ".join(
            "".join(rng.choices(ascii_uppercase[:20], k=6)) for _ in range(num_words)
        )
        for _ in range(count)
    ]


def test_unrelated_long_names_are_not_paired(spark):
    names = generate_long_names(120)
    token_index = build_token_index(make_names_df(spark, [*names, names[0] + "X"]))
    search = TokenSetSearch(90)
    pairs, shuffled_rows = measure_shuffled_rows(
        spark,
        lambda: collect_sorted_tuples(
            search.pairs_within(token_index), "left_name", "right_name"
        ),
    )
    assert [sorted(pair) for pair in pairs] == [[names[0], names[0] + "X"]]
    assert shuffled_rows < 2 * len(names)


@pytest.mark.parametrize("threshold", [100, 90, 80])
def test_long_names_near_threshold_match_brute_force(spark, either_size, threshold):
    names = set()
    for words in (generate_long_names(size, size)[0].split() for size in (7, 20)):
        for num_changed in range(0, len(words), 2):
            names.add(
                " ".join(
                    [f"{word[:3]}É{word[4:]}" for word in words[:num_changed]]
                    + words[num_changed:]
                )
            )
            names.add(" ".join(words[num_changed:] + ["Z" * num_changed]))
    pairs_df = find_token_set_pairs(make_names_df(spark, names), threshold)
    assert collect_sorted_tuples(pairs_df) == score_pairs_brute_force(
        combinations(sorted(names), 2), token_set, threshold
    )

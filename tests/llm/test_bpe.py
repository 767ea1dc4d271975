"""Test merge trees against a naive rescanning implementation, and the tokenizer against the tokenizers library."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from concilio.llm import bpe, queries
from concilio.llm.batches import sizes_to_offsets
from concilio.llm.corpus import resolve_tokenizer_path
from concilio.llm.merge_tree import MergeRules
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import EDGE_CASE_TEXTS, make_conflicting_columns, documents

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "Σ",
    "</w>",
    "\N{COMBINING ACUTE ACCENT}",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.WordBpeTokenizer(resolve_tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    """Return a reference function that maps a text to its token IDs and decoded text using the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BPE_FILE))

    def encode_and_decode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return ids, tokenizer.decode(ids, skip_special_tokens=False)

    return encode_and_decode


def merge_by_rescanning(word, rules):
    rank_by_pair = {rule[:2]: rank for rank, rule in enumerate(rules)}
    while candidates := [
        (rank_by_pair[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in rank_by_pair
    ]:
        rank, position = min(candidates)
        word = [*word[:position], rules[rank][2], *word[position + 2 :]]
    return word


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=20),
    st.lists(st.lists(st.integers(0, 3)), min_size=1),
)
def test_merge_tree_applies_leftmost_lowest_rank_merge_first(rules, words):
    words = [*words, (words[0] * 300)[:300]]
    merged, offsets = MergeRules(rules).apply(
        np.array(sum(words, [])), sizes_to_offsets([len(word) for word in words])
    )
    actual = [merged[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [merge_by_rescanning(word, rules) for word in words]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_encoding_matches_reference_for_arbitrary_text(tokenizer, library, parts):
    ids = tokenizer.encode(pa.array(["".join(parts)]))
    assert (ids[0].as_py(), tokenizer.decode(ids)[0].as_py()) == library("".join(parts))


def test_splitting_matches_reference_for_latin_characters(tokenizer, library):
    texts = [f"{char} A{char}b 1{char}2 ?{char}!" for char in map(chr, range(0x400))]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library(text)[0] for text in texts
    ]


def test_full_corpus_digests_match_reference(spark, corpus_dir, corpus, library):
    def compute_expected(ids, decoded):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )

    result_df = queries.bpe_round_trip(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    assert collect_sorted_tuples(result_df) == sorted(
        (doc_id, *compute_expected(*library(row["text"])))
        for doc_id, row in corpus.items()
    )


def test_handles_edge_case_rows(spark, tokenizer, library):
    rows = [(None, "It's 42"), (None, "It's 42"), *enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows, **make_conflicting_columns("token_ids", "decoded"))
    assert collect_sorted_tuples(bpe.encode_and_decode(docs, tokenizer)) == [
        (doc_id, *library(text)) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(bpe.encode_and_decode(docs.limit(0), tokenizer)) == []


def test_stored_ids_decode_to_normalised_words(spark, tokenizer):
    encoded_df = bpe.encode(
        documents(spark, ["Naïve  CAFÉ's 🛒<|endoftext|>x", None]), tokenizer
    )
    invalid_df = spark.createDataFrame(
        [(2, None), (3, [None, -1, 10**6])], "doc_id long, token_ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df.union(invalid_df), tokenizer, readable=True)
    assert collect_sorted_tuples(decoded_df) == [
        (0, "naïve café 's 🛒 <|endoftext|> x"),
        (1, ""),
        (2, ""),
        (3, ""),
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpeTokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))

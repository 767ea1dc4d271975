"""Test the WordPiece counting automaton against quadratic greedy matching and the tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from concilio.llm import queries
from concilio.llm.corpus import resolve_tokenizer_path
from concilio.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import EDGE_CASE_TEXTS, make_conflicting_columns, documents

WORDPIECE_STRATEGY = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_wordpieces_greedily(word, vocabulary):
    num_pieces, prefix = 0, ""
    while word:
        length = next(
            (
                end
                for end in range(len(word), 0, -1)
                if prefix + word[:end] in vocabulary
            ),
            0,
        )
        if not length:
            return 0
        word, num_pieces, prefix = word[length:], num_pieces + 1, "##"
    return num_pieces


@settings(deadline=None)
@given(st.sets(WORDPIECE_STRATEGY, max_size=25), st.text("abc", max_size=14))
def test_wordpiece_counter_matches_greedy_reference(vocabulary, word):
    for pieces in (vocabulary, vocabulary | {"a", "b", "c", "##a", "##b"}):
        assert WordPieceCounter(pieces).count(word) == count_wordpieces_greedily(
            word, pieces
        )


def test_token_counts_match_tokenizers_library(spark, corpus_dir, corpus):
    pieces = [
        "[UNK]",
        *read_vocabulary(resolve_tokenizer_path(queries.WORD_PIECE_FILE)),
    ]
    model = models.WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        max_input_chars_per_word=10_000,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_expected_counts(texts):
        encodings = {doc_id: tokenizer.encode(text or "") for doc_id, text in texts}
        return sorted(
            (doc_id, len(set(enc.word_ids)), len(enc.ids), enc.ids.count(0))
            for doc_id, enc in encodings.items()
        )

    counts_df = queries.word_piece_counts(spark, corpus_dir)
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_sorted_tuples(counts_df) == get_expected_counts(
        (doc_id, row["text"]) for doc_id, row in corpus.items()
    )
    assert collect_sorted_tuples(
        count_tokens(documents(spark, EDGE_CASE_TEXTS[:5]), pieces[1:])
    ) == get_expected_counts(enumerate(EDGE_CASE_TEXTS[:5]))


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (
            [(None, "xx, y"), (1, "x" * 300_001), (2, None), (2, None)],
            [(None, 3, 3, 2), (1, 1, 150_001, 0), (2, 0, 0, 0), (2, 0, 0, 0)],
        ),
    ],
)
def test_count_tokens_handles_edge_cases(spark, tmp_path, rows, expected):
    (tmp_path / "vocab.txt").write_text("xx\n##xx\n##x\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert (
        collect_sorted_tuples(
            count_tokens(
                documents(spark, rows, **make_conflicting_columns("n_tokens")),
                vocabulary,
            )
        )
        == expected
    )

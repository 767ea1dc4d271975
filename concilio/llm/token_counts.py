"""WordPiece token counting without materializing the tokens.

Greedy longest-match-first tokenization runs in linear time on a vocabulary trie with failure links (Song et al.
2021). The original automaton emits the popped pieces on each failure transition; this one only counts them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from concilio.llm.batches import (
    sizes_to_offsets,
    dictionary_encode_chunks,
    map_slices,
    segment_sum,
)
from concilio.llm.corpus import sanitize_text

CONTINUATION_PREFIX = "##"

_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD = regex.compile(rf"[^\s{_PUNCTUATION}]+|[{_PUNCTUATION}]")
# The trie has one root for word-initial pieces and one for continuation pieces.
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NO_LINK = -1
# Words are deduplicated per slice, so larger slices reduce repeated work.
_SLICE_BYTES = 4 << 20


class WordPieceCounter:
    """Token-counting automaton for a WordPiece vocabulary whose continuation pieces start with '##'."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.links = [_NO_LINK] * len(self.children)
        self.popped = [0] * len(self.children)
        queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                failure = (
                    (_CONTINUATION_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, character)
                )
                self.links[node], self.popped[node] = failure
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if greedy matching cannot tokenize it."""
        children = self.children
        links = self.links
        popped = self.popped
        node, n_pieces = _WORD_ROOT, 0
        for character in word:
            while (child := children[node].get(character)) is None:
                n_pieces += popped[node]
                if (node := links[node]) == _NO_LINK:
                    return 0
            node = child
        while node > _CONTINUATION_ROOT:
            n_pieces += popped[node]
            node = links[node]
        return n_pieces if node == _CONTINUATION_ROOT else 0

    def _insert(self, piece: str) -> int:
        node = (
            _CONTINUATION_ROOT if piece.startswith(CONTINUATION_PREFIX) else _WORD_ROOT
        )
        for character in piece.removeprefix(CONTINUATION_PREFIX):
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int, int]:
        """Return the failure link of a non-terminal node and the number of pieces popped when following it."""
        node = self.links[parent]
        n_pieces = self.popped[parent]
        while node != _NO_LINK and character not in self.children[node]:
            node, n_pieces = self.links[node], n_pieces + self.popped[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self.children[node][character], n_pieces)
        )


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or from a SentencePiece ``.model``.

    SentencePiece pieces with the word boundary marker become word-initial pieces and the rest become continuation
    pieces. Single characters are added in both forms.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    word_pieces = {
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    }
    return sorted((word_pieces | {piece for piece in pieces if len(piece) == 1}) - {""})


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row of ``docs``, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a separate word. Case is preserved and there is no
    maximum word length. A word that cannot be tokenized with the vocabulary counts as one unknown token. All counts
    are zero for a null or empty text.
    """
    counter = WordPieceCounter(vocabulary)

    def count_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        chunks, chunk_indices, text_offsets = dictionary_encode_chunks(batch["text"])
        words_by_chunk = [
            (chunk,) if chunk.isalnum() else _WORD.findall(chunk) for chunk in chunks
        ]
        chunk_offsets = sizes_to_offsets(
            np.fromiter(map(len, words_by_chunk), np.int64)
        )
        piece_counts = np.array(
            [counter.count(word) for chunk in words_by_chunk for word in chunk],
            np.int64,
        )
        word_metrics = (
            np.ones_like(piece_counts),
            np.maximum(piece_counts, 1),
            piece_counts == 0,
        )
        return [
            segment_sum(segment_sum(values, chunk_offsets)[chunk_indices], text_offsets)
            for values in word_metrics
        ]

    counts_schema = "n_words long, n_tokens long, n_unknown long"
    return map_slices(
        docs.select("doc_id", sanitize_text()),
        count_batch,
        counts_schema,
        slice_bytes=_SLICE_BYTES,
    )

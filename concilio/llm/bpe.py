"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix.

Token IDs and decoded text match the ``tokenizers`` library, without added special tokens, truncation or padding.
All three operations are narrow transformations: one output row per input row, no shuffle. Null is treated as empty.
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, normalizers, pre_tokenizers

from concilio.llm.batches import (
    Utf8Buffer,
    to_list_array,
    sizes_to_offsets,
    dictionary_encode_chunks,
    to_utf8_bytes,
    map_slices,
    segment_sum,
)
from concilio.llm.corpus import sanitize_text
from concilio.llm.merge_tree import SEPARATOR_ID, MergeRules

# Byte-level vocabularies map these bytes to themselves, and all other bytes to characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# The normalizer sequence that a supported tokenizer file must declare.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Below this code point NFC is a no-op, and all Unicode versions agree on letter categories and case.
_END_OF_LATIN = chr(0x250)
# Words are deduplicated per slice, so larger slices re-encode fewer words.
_SLICE_BYTES = 2 << 20


class WordBpeTokenizer:
    """BPE tokenizer that loads its vocabulary, merge rules and pre-tokenizer from a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab = spec["model"]["vocab"]
        self.word_end = spec["model"].get("end_of_word_suffix")
        if (
            not self.word_end
            or spec["decoder"]
            or (spec["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer that marks word ends."
            )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.specials = regex.compile(
            f"({'|'.join(map(regex.escape, self.special_ids)) or '(?!)'})"
        )
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.latin_word = regex.compile(pattern)
        self.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self.splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)

        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        alphabet = [
            chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
            for byte in range(256)
        ]
        self.byte_of = {ord(char): byte for byte, char in enumerate(alphabet)}
        self.inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self.final_ids = np.array(
            [vocab[char + self.word_end] for char in alphabet], np.int32
        )
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self.rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special_ids).items()
        }
        self.tokens = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. BPE merges run only once per distinct word."""
        chunks, chunk_indices, text_offsets = dictionary_encode_chunks(texts)
        words_per_chunk = [self._words(chunk) for chunk in chunks]
        words = pa.array(
            list(chain.from_iterable(words_per_chunk)), pa.string()
        ).dictionary_encode()
        chunk_offsets = sizes_to_offsets(
            np.fromiter(map(len, words_per_chunk), np.int64)
        )
        ids_per_chunk = _concat_lists(
            self._encode_words(words.dictionary), words.indices, chunk_offsets
        )
        return _concat_lists(ids_per_chunk, chunk_indices, text_offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Map token IDs to raw vocabulary tokens joined by spaces. Null and unknown IDs are skipped."""
        flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        token_counts = segment_sum(
            in_vocab, sizes_to_offsets(pc.list_value_length(token_ids).to_numpy())
        )
        return pc.binary_join(
            to_list_array(
                self.tokens.take(flat_ids[in_vocab]), sizes_to_offsets(token_counts)
            ),
            " ",
        )

    def readable(self, decoded: str) -> str:
        """Convert decoded tokens to plain text: normalised words separated by single spaces."""
        byte_level_text = self.specials.sub(r"\1 ", decoded.replace(" ", "")).replace(
            self.word_end, " "
        )
        return (
            byte_level_text.translate(self.byte_of)
            .encode("latin-1", "replace")
            .decode(errors="replace")
            .rstrip(" ")
        )

    def _words(self, chunk: str) -> list[str]:
        if (chunk.isascii() or max(chunk) < _END_OF_LATIN) and (
            chunk.isalpha() or not self.specials.search(chunk)
        ):
            chunk = chunk.lower()
            return [chunk] if chunk.isalpha() else self.latin_word.findall(chunk)
        # Use ``tokenizers`` for other scripts, to match the Unicode tables the vocabulary was built with.
        words = []
        for part in self.specials.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self.splitter.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                ]
        return words

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        buffer = Utf8Buffer.of(to_utf8_bytes(words))
        symbols = self.inner_ids[buffer.data]
        last_indices = buffer.bounds[1:] - 1
        symbols[last_indices] = self.final_ids[buffer.data[last_indices]]
        for token, token_id in self.special_ids.items():
            if (word_idx := words.index(token).as_py()) >= 0:
                (
                    symbols[buffer.bounds[word_idx] : last_indices[word_idx]],
                    symbols[last_indices[word_idx]],
                ) = (SEPARATOR_ID, token_id)
        return to_list_array(*self.rules.apply(symbols, buffer.bounds))


def encode(docs_df: DataFrame, tokenizer: WordBpeTokenizer) -> DataFrame:
    """Tokenize the full text of each document, returning ``doc_id`` and ``token_ids``."""
    texts_df = docs_df.select("doc_id", sanitize_text())
    return map_slices(
        texts_df,
        lambda batch: [tokenizer.encode(batch["text"])],
        "token_ids array<int>",
        slice_bytes=_SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame, tokenizer: WordBpeTokenizer, readable: bool = False
) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded``: raw tokens, or plain text if ``readable``."""

    def decode_batch(batch: pa.RecordBatch) -> list:
        texts = tokenizer.decode(batch["token_ids"])
        return [
            (
                [tokenizer.readable(text) for text in texts.to_pylist()]
                if readable
                else texts
            )
        ]

    token_ids = coalesce(col("token_ids").cast("array<int>"), array()).alias(
        "token_ids"
    )
    return map_slices(
        encoded_df.select("doc_id", token_ids),
        decode_batch,
        "decoded string",
        consumed=["token_ids"],
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: WordBpeTokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass, returning ``doc_id``, ``token_ids`` and ``decoded``."""

    def round_trip_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        token_ids = tokenizer.encode(batch["text"])
        return [token_ids, tokenizer.decode(token_ids)]

    texts_df = docs_df.select("doc_id", sanitize_text())
    return map_slices(
        texts_df,
        round_trip_batch,
        "token_ids array<int>, decoded string",
        slice_bytes=_SLICE_BYTES,
    )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Select ``lists`` by ``indices`` and concatenate them into one list per pair of consecutive ``offsets``."""
    selected = lists.take(indices)
    return to_list_array(selected.values, selected.offsets.to_numpy()[offsets])

"""Per-language byte 5-gram models with interpolated modified Kneser-Ney smoothing (Chen and Goodman 1998).

Bytes need no tokenizer, so all scripts are modelled the same way, and each task pre-aggregates its n-grams into a small
count table before the shuffle. An n-gram is packed into an integer with its last byte least significant. For a history
``h``, and ``h'`` the same history without its first byte, ``P(b | h) = share(h b) + backoff(h) * P(b | h')``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    rint,
)

from concilio.llm.batches import (
    SLICE_BYTES,
    Utf8Buffer,
    to_list_array,
    to_utf8_bytes,
    lookup_sorted,
    map_arrow_batches,
    map_slices,
    find_run_starts,
    mix64,
    iter_slices,
    segment_sum,
)
from concilio.llm.corpus import releasing_shuffles
from concilio.operators.lookup import join_lookup
from concilio.settings import IntSetting
from concilio.workspace import Checkpoint, checkpoint

ORDER = 5
# Start- and end-of-text markers. Neither byte occurs in valid UTF-8.
START, END = b"\xff", b"\xfe"
# Discounts for counts of 1, 2 and 3 or more, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Size limit for the model data broadcast to each task. Does not affect results.
MODEL_BYTES = IntSetting("spark.concilio.modelBytes", 128 * 1024 * 1024)

# Surprisals are fixed-point integers (millionths of a nat), so their sums do not depend on how texts are batched.
_FIXED_POINT_SCALE = 1_000_000
_SLICE_BYTES = 2 * SLICE_BYTES
_GRAMS_AT_ONCE = 3 << 19
_SHARD_ENTRIES = 1 << 18
_NGRAM_BITS = 8 * ORDER
# Size of one frequent n-gram, including its language and surprisal, when collected for broadcast.
_FREQUENT_NGRAM_BYTES = 24


@dataclass(frozen=True)
class TextMetrics:
    """Column definitions, and the function that computes them for a slice of texts."""

    columns: Sequence[str]
    compute: Callable[[pa.RecordBatch], Sequence]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model. ``shards`` holds a sorted array of ``hashes`` and their ``weights`` per ``lang`` and ``shard``.

    Shards are range-partitioned by hash, so concatenating a language's shards in order gives one sorted array.
    ``counts`` holds the frequency ``n`` of each highest-order ``gram`` per ``lang``.
    """

    shards: Checkpoint
    counts: DataFrame

    @classmethod
    def fit(cls, texts: DataFrame, min_count: int = 1) -> NgramModel:
        """Fit the model by counting the n-grams in ``text`` per ``lang``. Neither column may be null.

        N-grams with a count below ``min_count`` are pruned, and their whole count goes to their history's backoff.
        """
        with releasing_shuffles(texts.sparkSession):
            partial_counts = map_arrow_batches(
                texts.select("lang", "text"),
                _count_ngrams,
                "lang string, gram long, n long",
            )
            top_counts = checkpoint(
                partial_counts.groupBy("lang", "gram").agg(expr("sum(n) AS n"))
            )
            entries = _build_model_entries(
                checkpoint(_count_all_orders(top_counts.frame)).frame, min_count
            )
            shard_bits = (2 * top_counts.rows // _SHARD_ENTRIES).bit_length()

            def assign_shards(batch: pa.RecordBatch) -> list[np.ndarray]:
                hashes = _hash_entry(batch["slot"].to_numpy(), batch["gram"].to_numpy())
                return [hashes, hashes >> 63 - shard_bits]

            sharded_df = map_slices(
                entries,
                assign_shards,
                "hash long, shard long",
                consumed=["slot", "gram"],
            )
            schema = "lang string, shard long, hashes binary, weights binary"
            return cls(
                checkpoint(
                    sharded_df.groupBy("lang", "shard").applyInArrow(
                        _serialize_shard, schema
                    )
                ),
                top_counts.frame,
            )

    def score(
        self, texts: DataFrame, extra_metrics: TextMetrics | None = None
    ) -> DataFrame:
        """Replace ``text`` with its ``surprisal``, in nats, and any ``extra_metrics`` computed in the same pass.

        The model is broadcast if its measured size fits in ``MODEL_BYTES``. Otherwise only the surprisals of the most
        frequent n-grams are broadcast and the rare n-grams are joined to the model, which gives the same result. The
        texts are never shuffled. An unseen language is scored with a uniform distribution over bytes.
        """
        extra_metrics = extra_metrics or TextMetrics([], lambda batch: [])
        can_broadcast = self.shards.size_bytes <= MODEL_BYTES.of(texts.sparkSession)
        return (
            self._score_in_tasks(texts, extra_metrics)
            if can_broadcast
            else self._score_by_join(texts, extra_metrics)
        )

    def _score_in_tasks(
        self, texts: DataFrame, extra_metrics: TextMetrics
    ) -> DataFrame:
        shards_by_lang: dict[str, list] = {}
        for shard in sorted(self.shards.frame.collect()):
            shards_by_lang.setdefault(shard.lang, []).append(
                _deserialize_shard(shard.hashes, shard.weights)
            )
        arrays_by_lang = {
            lang: tuple(map(np.concatenate, zip(*shards)))
            for lang, shards in shards_by_lang.items()
        }
        broadcast_model = texts.sparkSession.sparkContext.broadcast(arrays_by_lang)

        def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
            surprisals = np.zeros(batch.num_rows, np.int64)
            for lang, rows, text in _group_by_language(batch):
                hashes, weights = broadcast_model.value.get(lang) or _deserialize_shard(
                    b"", b""
                )
                for grams, offsets in _iter_ngrams(text):
                    encoded = pa.array(grams).dictionary_encode()
                    gram_surprisals = _compute_surprisals(
                        encoded.dictionary.to_numpy(), hashes, weights
                    )
                    surprisals[rows] += segment_sum(
                        gram_surprisals[encoded.indices.to_numpy()], offsets
                    )
            return [*extra_metrics.compute(batch), surprisals / _FIXED_POINT_SCALE]

        return map_slices(
            texts,
            score_batch,
            ", ".join([*extra_metrics.columns, "surprisal double"]),
            slice_bytes=_SLICE_BYTES,
        )

    def _score_by_join(self, texts: DataFrame, extra_metrics: TextMetrics) -> DataFrame:
        broadcast_surprisals = texts.sparkSession.sparkContext.broadcast(
            self._frequent_surprisals()
        )
        split_df = map_slices(
            texts,
            lambda batch: [
                *extra_metrics.compute(batch),
                *_split_by_frequency(batch, broadcast_surprisals.value),
            ],
            ", ".join(
                [
                    *extra_metrics.columns,
                    "frequent_sum long, gram array<long>, n array<long>",
                ]
            ),
        )
        split_df = checkpoint(
            split_df.withColumn("row_key", monotonically_increasing_id())
        ).frame
        rare_grams = split_df.selectExpr(
            "row_key", "lang", "inline(arrays_zip(gram, n))"
        )
        rare_sums = (
            join_lookup(
                rare_grams,
                self._joined_surprisals(rare_grams.select("lang", "gram").distinct()),
                ["lang", "gram"],
            )
            .groupBy("row_key")
            .agg(expr("sum(n * each) AS rare_sum"))
        )
        return (
            join_lookup(split_df.drop("gram", "n"), rare_sums, ["row_key"])
            .withColumn(
                "surprisal",
                expr(f"(frequent_sum + coalesce(rare_sum, 0)) / {_FIXED_POINT_SCALE}"),
            )
            .drop("row_key", "frequent_sum", "rare_sum")
        )

    def _frequent_surprisals(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Return the most frequent n-grams that fit in ``MODEL_BYTES``, sorted, with their surprisals, by language."""
        max_grams = MODEL_BYTES.of(self.counts.sparkSession) // _FREQUENT_NGRAM_BYTES
        # Log-scale bucketing gives at most 512 buckets, however large the counts get.
        bucket = floor(8 * log2("n"))
        bucket_sizes = dict(
            sorted(self.counts.groupBy(bucket).count().collect(), reverse=True)
        )
        top_buckets = [
            bucket_id
            for bucket_id, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
            if total <= max_grams
        ]
        frequent_df = self._joined_surprisals(
            self.counts.filter(bucket.isin(top_buckets)).select("lang", "gram")
        )
        table = frequent_df.toArrow().sort_by(
            [("lang", "ascending"), ("gram", "ascending")]
        )
        languages = table["lang"].combine_chunks().dictionary_encode()
        split_points = find_run_starts(languages.indices.to_numpy())[1:]
        grams, surprisals = (
            np.split(table[name].to_numpy(), split_points) for name in ("gram", "each")
        )
        return dict(zip(languages.dictionary.to_pylist(), zip(grams, surprisals)))

    def _joined_surprisals(self, grams: DataFrame) -> DataFrame:
        """Join distinct (``lang``, ``gram``) pairs to the model and return their surprisals in column ``each``."""
        lookup_keys = map_slices(
            grams, _compute_lookup_hashes, "hashes array<long>", consumed=[]
        )
        model_df = map_slices(
            self.shards.frame,
            _deserialize_shards,
            "hash array<long>, weight array<float>",
            consumed=["hashes", "weights"],
        )
        joined_df = join_lookup(
            lookup_keys.selectExpr(
                "lang", "gram", "posexplode(hashes) AS (slot, hash)"
            ),
            model_df.selectExpr("lang", "inline(arrays_zip(hash, weight))"),
            ["lang", "hash"],
        )
        probability = lit(1 / 256)
        for slot in range(0, 2 * ORDER, 2):
            backoff = expr(f"coalesce(max(weight) FILTER (WHERE slot = {slot}), 1D)")
            share = expr(f"coalesce(max(weight) FILTER (WHERE slot = {slot + 1}), 0D)")
            probability = share + backoff * probability
        return joined_df.groupBy("lang", "gram").agg(
            rint(-_FIXED_POINT_SCALE * log(probability)).cast("long").alias("each")
        )


def _count_all_orders(top: DataFrame) -> DataFrame:
    """Return counts for every order (``size``). Lower orders use continuation counts: distinct preceding bytes."""
    counts_by_order = [top.withColumn("size", lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        suffixes = counts_by_order[-1].groupBy(
            "lang", expr(f"gram & {(1 << 8 * order) - 1}L AS gram")
        )
        counts_by_order.append(
            suffixes.agg(expr("count(*) AS n")).withColumn("size", lit(order))
        )
    return reduce(DataFrame.unionByName, counts_by_order)


def _build_model_entries(counts: DataFrame, min_count: int) -> DataFrame:
    """Compute each ``weight``: history backoffs go in their order's even ``slot``, n-gram shares in the odd one."""
    counts_of_counts = counts.groupBy("lang", "size").agg(
        *(expr(f"count_if(n = {n}) AS n{n}") for n in (1, 2, 3, 4))
    )
    estimates = [
        f"{n} - {n + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{n + 1}, n{n})"
        for n in (1, 2, 3)
    ]
    estimates_valid = " AND ".join(
        f"{estimate} > 0 AND {estimate} < {n}"
        for n, estimate in enumerate(estimates, 1)
    )
    discounts = counts_of_counts.selectExpr(
        "lang",
        "size",
        f"if({estimates_valid}, array({', '.join(estimates)}), array{FALLBACK_DISCOUNTS}) AS discounts",
    )
    # Each window partition has at most 256 rows, one per possible next byte.
    history_window = Window.partitionBy("lang", "size", "history")
    return (
        join_lookup(counts, discounts, ["lang", "size"])
        .withColumn(
            "discount", expr(f"if(n < {min_count}, n, discounts[int(least(n, 3)) - 1])")
        )
        .selectExpr("lang", "size", "gram", "n", "gram >> 8 AS history", "discount")
        .withColumns(
            {
                "share": (col("n") - col("discount")) / F.sum("n").over(history_window),
                "backoff": F.sum("discount").over(history_window)
                / F.sum("n").over(history_window),
                "is_first": col("gram") == F.min("gram").over(history_window),
            }
        )
        .selectExpr(
            "lang",
            "stack(2, 2 * size - 2, history, if(is_first, backoff, NULL), 2 * size - 1, gram, share)"
            " AS (slot, gram, weight)",
        )
        .filter("weight > 0")
        .withColumn("weight", col("weight").cast("float"))
    )


def _hash_entry(slot: int | np.ndarray, grams: np.ndarray) -> np.ndarray:
    return mix64((np.int64(slot) << 56 | grams).view(np.uint64)).view(np.int64)


def _iter_entry_hashes(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the lookup hashes for the backoffs and shares of ``grams``, for each order from 1 up."""
    for order in range(1, ORDER + 1):
        suffixes = grams & (1 << 8 * order) - 1
        yield _hash_entry(2 * order - 2, suffixes >> 8), _hash_entry(
            2 * order - 1, suffixes
        )


def _compute_surprisals(
    grams: np.ndarray, hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    probabilities = np.full(grams.size, 1 / 256)
    for backoff_keys, share_keys in _iter_entry_hashes(grams):
        probabilities = (
            lookup_sorted(hashes, weights, share_keys, 0)
            + lookup_sorted(hashes, weights, backoff_keys, 1) * probabilities
        )
    return np.rint(-_FIXED_POINT_SCALE * np.log(probabilities)).astype(np.int64)


def _add_boundary_markers(texts: pa.Array) -> Utf8Buffer:
    return Utf8Buffer.of(
        [START * (ORDER - 1) + text + END for text in to_utf8_bytes(texts)]
    )


def _group_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, Utf8Buffer]]:
    languages = batch["lang"].dictionary_encode()
    for lang_index, lang in enumerate(languages.dictionary.to_pylist()):
        rows = np.flatnonzero(languages.indices.to_numpy() == lang_index)
        yield lang, rows, _add_boundary_markers(batch["text"].take(rows))


def _iter_ngrams(text: Utf8Buffer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams of marker-padded texts in bounded chunks, with each text's offsets into the chunk."""
    offsets = text.bounds - (ORDER - 1) * np.arange(text.bounds.size)
    windows = text.eights()[: 1 - ORDER].view(">u8")
    for start in range(0, windows.size, _GRAMS_AT_ONCE):
        grams = (windows[start : start + _GRAMS_AT_ONCE] >> 8 * (8 - ORDER)).view(
            np.int64
        )
        grams = grams[text.data[start + ORDER - 1 :][: grams.size] != START[0]]
        yield grams, np.clip(offsets, 0, grams.size)
        offsets = offsets - grams.size


def _merge_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (n-grams, counts) pairs into one, summing the counts of equal n-grams."""
    grams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(grams, kind="stable")
    run_starts = find_run_starts(grams[sort_indices])
    return grams[sort_indices[run_starts]], np.add.reduceat(
        counts[sort_indices], run_starts
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a task, flushing whenever the buffer exceeds its size limit."""
    counts_by_lang: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (grams, counts) = counts_by_lang.popitem()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, grams.size), "gram": grams, "n": counts}
            )

    for batch in batches:
        for batch_slice in iter_slices(batch, _SLICE_BYTES):
            for lang, _, text in _group_by_language(batch_slice):
                for grams, _ in _iter_ngrams(text):
                    chunk_counts = np.unique(grams, return_counts=True)
                    counts_by_lang[lang] = (
                        _merge_counts([counts_by_lang[lang], chunk_counts])
                        if lang in counts_by_lang
                        else chunk_counts
                    )
            if sum(grams.size for grams, _ in counts_by_lang.values()) > _GRAMS_AT_ONCE:
                yield from flush()
    yield from flush()


def _serialize_shard(key: tuple[pa.Scalar, ...], entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("hash")
    hashes, weights = (
        entries[name].to_numpy().tobytes() for name in ("hash", "weight")
    )
    return pa.table(
        {"lang": [key[0]], "shard": [key[1]], "hashes": [hashes], "weights": [weights]}
    )


def _deserialize_shard(hashes: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(hashes, np.int64), np.frombuffer(weights, np.float32)


def _deserialize_shards(batch: pa.RecordBatch) -> list[tuple]:
    return list(
        zip(
            *map(
                _deserialize_shard,
                batch["hashes"].to_pylist(),
                batch["weights"].to_pylist(),
            )
        )
    )


def _split_by_frequency(
    batch: pa.RecordBatch, frequent: dict[str, tuple[np.ndarray, np.ndarray]]
) -> list:
    """For each text, return the total surprisal of its ``frequent`` n-grams, its rare n-grams, and their counts."""
    frequent_sums = np.zeros(batch.num_rows, np.int64)
    rare_counts = []
    for lang, rows, text in _group_by_language(batch):
        frequent_grams, surprisals = frequent.get(lang, np.empty((2, 0), np.int64))
        for grams, offsets in _iter_ngrams(text):
            encoded = pa.array(grams).dictionary_encode()
            gram_surprisals = lookup_sorted(
                frequent_grams, surprisals, encoded.dictionary.to_numpy(), -1
            )[encoded.indices.to_numpy()]
            frequent_sums[rows] += segment_sum(np.maximum(gram_surprisals, 0), offsets)
            rare_indices = np.flatnonzero(gram_surprisals < 0)
            rare_rows = rows[np.searchsorted(offsets, rare_indices, "right") - 1]
            rare_counts.append(
                np.unique(
                    rare_rows << _NGRAM_BITS | grams[rare_indices], return_counts=True
                )
            )
    row_gram_keys, counts = _merge_counts(rare_counts)
    offsets = np.searchsorted(
        row_gram_keys >> _NGRAM_BITS, np.arange(batch.num_rows + 1)
    )
    return [
        frequent_sums,
        to_list_array(row_gram_keys & (1 << _NGRAM_BITS) - 1, offsets),
        to_list_array(counts, offsets),
    ]


def _compute_lookup_hashes(batch: pa.RecordBatch) -> list[pa.Array]:
    hashes = np.column_stack(
        [
            slot_hashes
            for order_hashes in _iter_entry_hashes(batch["gram"].to_numpy())
            for slot_hashes in order_hashes
        ]
    )
    return [to_list_array(hashes.ravel(), np.arange(0, hashes.size + 1, 2 * ORDER))]

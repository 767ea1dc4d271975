"""Arrow and NumPy helpers for processing text on executors in size-bounded slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 6 << 20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a small memory footprint.

    Cap the session's Arrow batch size at ``BATCH_BYTES`` unless a limit is already configured. Each task releases
    unused memory when it finishes, because workers are reused and would otherwise retain their peak allocation.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    consumed: Sequence[str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and append the columns it returns, as declared in ``added_ddl``.

    The ``consumed`` columns are dropped, as is any existing column with the same name as a new one.
    """
    added_schema = StructType.fromDDL(added_ddl)
    dropped_names = {name.lower() for name in (*consumed, *added_schema.names)}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_names
    ]
    output_schema = StructType(
        [df.schema[i] for i in passthrough_indices] + added_schema.fields
    )
    output_names = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                added_columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        func(batch_slice), added_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*map(batch_slice.column, passthrough_indices), *added_columns],
                    output_names,
                )

    # Sanitise column names, since Spark would parse a dot as nested field access.
    safe_names = (
        name if name.isidentifier() else f"_{i}" for i, name in enumerate(df.columns)
    )
    return map_arrow_batches(df.toDF(*safe_names), process_partition, output_schema)


def iter_slices(
    batch: pa.RecordBatch, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices, each exceeding ``slice_bytes`` by at most one row."""
    row_bytes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_bytes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = find_run_starts(sizes_to_offsets(row_bytes)[:-1] // slice_bytes).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Utf8Buffer:
    """A contiguous buffer of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Utf8Buffer:
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets(np.fromiter(map(len, texts), np.int64)),
        )

    def eights(self) -> np.ndarray:
        """Return the 8-byte window starting at each position as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(self.data.size, "<u8", padded, strides=1)

    def chop(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split spans into ``width``-byte chunks. Return the chunks, their in-span indices and per-span offsets."""
        chunk_counts = -((starts - ends) // width)
        chunk_indices = segment_positions(chunk_counts)
        chunk_starts = np.repeat(starts, chunk_counts) + width * chunk_indices
        chunk_sizes = np.minimum(np.repeat(ends, chunk_counts) - chunk_starts, width)
        return (
            self.eights()[chunk_starts] & _LOW_BYTE_MASKS[chunk_sizes],
            chunk_indices,
            sizes_to_offsets(chunk_counts),
        )

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per word and each text's offsets into the hashes. Texts must end in whitespace."""
        starts, ends = find_true_runs(~is_space(self.data))
        chunks, chunk_indices, word_offsets = self.chop(starts, ends, 8)
        hash_sums = segment_sum(
            mix64(mix64(chunks) + chunk_indices.view(np.uint64)), word_offsets
        )
        return mix64(hash_sums + (ends - starts).view(np.uint64)), np.searchsorted(
            starts, self.bounds
        )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def dictionary_encode_chunks(
    texts: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace. Return the distinct chunks, the dictionary indices and per-text offsets."""
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks = chunk_lists.flatten().dictionary_encode()
    return (
        chunks.dictionary.to_numpy(False).tolist(),
        chunks.indices.to_numpy(),
        chunk_lists.offsets.to_numpy(),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII alphanumerics or part of a non-ASCII character."""
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive ``hashes``."""
    window_hashes = np.zeros(max(hashes.size - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        window_hashes = (
            window_hashes * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + window_hashes.size]
        )
    return mix64(window_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser (Steele, Lea and Flood 2014). It is bijective, so it adds no collisions."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Binary-search the sorted ``keys`` for ``query_keys`` and return their values, or ``default`` if missing."""
    if not keys.size:
        return np.full(query_keys.shape, default, values.dtype)
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], default)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in ``mask``."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(values.size, bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` between consecutive ``offsets``, which must span the entire array."""
    sums = np.zeros(
        offsets.size - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)

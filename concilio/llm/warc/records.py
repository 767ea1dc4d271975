"""Read and write WARC files as DataFrames with one binary ``record`` value per row."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from concilio.llm.batches import SLICE_BYTES, map_arrow_batches, map_slices
from concilio.sources.paths import change_extension

VERSION = "WARC/1.1"
# Terminates every record in a file; it is not included in the ``record`` column.
SEPARATOR = b"\r\n\r\n"

_BLANK_LINE = re.compile(rb"\n\r?\n")
_CONTENT_LENGTH = re.compile(rb"(?i)\ncontent-length:[ \t]*([0-9]{1,10})[ \t]*\r?\n")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_LEVEL = 6


@dataclass(frozen=True)
class Message:
    """A WARC record or an HTTP response, both of which consist of a start line, header fields and a body."""

    first_line: str
    fields: Sequence[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        head, *body = _BLANK_LINE.split(data, 1)
        first_line, *lines = re.sub(
            r"\n[ \t]+", " ", head.decode(errors="replace").replace("\r", "")
        ).split("\n")
        pairs = (line.partition(":") for line in lines)
        return cls(
            first_line,
            [(name.strip(), value.strip()) for name, colon, value in pairs if colon],
            b"".join(body),
        )

    @cached_property
    def _first_values(self) -> dict[str, str]:
        return {name.lower(): value for name, value in reversed(self.fields)}

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        return self._first_values.get(name.lower())

    def __bytes__(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.fields),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def matches_digest(data: bytes, expected_digest: str | None) -> bool | None:
    """Check ``data`` against a base32 or hex digest. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("-", "", 1).partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into one row of ``file`` and ``record`` per WARC record.

    Each archive is loaded by a single task and decompressed as a stream. Extra lines between records are skipped. If
    an archive is truncated or corrupt, the partial last record is returned so the problem can be detected downstream.
    """

    def split_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(_iter_records(content.as_buffer())):
                    yield pa.record_batch(
                        {"file": pa.repeat(file, len(records)), "record": records}
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_arrow_batches(files_df, split_archives, "file string, record binary")


def write_archives(records_df: DataFrame, path: str) -> None:
    """Write the non-null values of ``record`` to the new directory ``path``, one ``.warc.gz`` file per partition.

    Each record is a separate gzip member, as indexers and replay tools expect, so it can be read from its offset.
    """

    def compress_batch(batch: pa.RecordBatch) -> list[list[bytes]]:
        return [list(map(_gzip_without_trailing_zero, batch["record"].to_pylist()))]

    non_null_df = records_df.filter("record IS NOT NULL").select(
        col("record").cast("binary")
    )
    members_df = map_slices(
        non_null_df, compress_batch, "member binary", consumed=["record"]
    )
    members_df.select(col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    change_extension(records_df.sparkSession, path, ".txt", ".warc.gz")


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed size. It is non-zero for records of 16 MB or more, so
    an empty gzip member is appended in that case.
    """
    member = gzip.compress(record + SEPARATOR, _GZIP_LEVEL, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _iter_records(content: pa.Buffer) -> Iterator[bytes]:
    stream: BinaryIO = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    record = bytearray()
    try:
        for line in stream:
            if record or line.startswith(b"WARC/"):
                record += line
            if record and not line.strip():
                length_match = _CONTENT_LENGTH.search(record)
                end = len(record) + (int(length_match[1]) if length_match else 0)
                # Read in chunks so a bad Content-Length cannot over-allocate and truncation keeps the data read so far.
                while chunk := stream.read1(min(end - len(record), SLICE_BYTES)):
                    record += chunk
                yield bytes(record)
                record.clear()
        if record:
            yield bytes(record)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(record)


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        if (batch_bytes := batch_bytes + len(record)) >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

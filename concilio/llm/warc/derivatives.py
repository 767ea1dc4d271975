"""Derive linked ``metadata`` and plain-text ``conversion`` records from WARC response records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concilio.llm.batches import map_arrow_batches, iter_slices
from concilio.llm.warc.pages import Page, read_page
from concilio.llm.warc.records import (
    VERSION,
    Message,
    compute_digest,
    matches_digest,
    write_archives,
)
from concilio.sources.sinks import write_table
from concilio.workspace import output_folder

SCHEMA = """
    warc_type string, record_id string, refers_to string, concurrent_to string, target_uri string, warc_date string,
    source_block_digest string, source_payload_digest string, block_digest string, problem string, record binary"""

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(records: DataFrame) -> DataFrame:
    """Return the derived records for each response in the ``record`` column, with their linking fields as columns.

    A ``metadata`` record contains JSON with the response's WARC and HTTP headers, its digests, and the page's title,
    meta tags and links. HTML and plain-text pages also get a ``conversion`` record with the extracted text. Both refer
    to the response, and the metadata record lists the conversion as concurrent. IDs and dates depend only on the
    response, so duplicate responses and task retries produce identical records. No shuffle is required.

    Other record types are skipped. A response that is truncated, fails digest verification or cannot be decoded is
    processed on a best-effort basis, with the error reported in ``problem``. A null or non-WARC value produces one row
    with only ``problem`` set. Missing digests and IDs are computed.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                rows = [
                    row
                    for record in batch_slice["record"].to_pylist()
                    for row in derive_records(record or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return map_arrow_batches(
        records.select(col("record").cast("binary")), derive_batches, SCHEMA
    )


def write_derivatives(records: DataFrame, out_dir: str) -> DataFrame:
    """Write archives to new ``metadata`` and ``conversion`` directories, and return the persisted ``index`` of both."""
    derived = write_table(
        build_derivatives(records),
        output_folder(records.sparkSession),
        partition_by=["warc_type"],
    )
    for warc_type in _CONTENT_TYPES:
        write_archives(
            derived.where(col("warc_type") == warc_type), f"{out_dir}/{warc_type}"
        )
    return write_table(derived.drop("record"), f"{out_dir}/index")


def derive_records(record: bytes) -> list[dict[str, Any]]:
    """Return the ``build_derivatives`` output rows for a single record."""
    source = Message.parse(record)
    content_length = source.get("Content-Length") or ""
    if (
        not source.first_line.startswith("WARC/")
        or not content_length.isdecimal()
        or len(content_length) > 10
    ):
        return [{"problem": "not a WARC record"}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    block = source.body[: int(content_length)]
    response = Message.parse(block) if block.startswith(b"HTTP/") else None
    payload = response.body if response else block
    page = None
    problem = _detect_corruption(source, block, payload)
    try:
        page = read_page(response) if response else None
    except ValueError as error:
        problem = problem or str(error)

    common_fields = {
        "refers_to": source.get("WARC-Record-ID")
        or _make_record_id(compute_digest(record)),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": source.get("WARC-Block-Digest") or compute_digest(block),
        "source_payload_digest": source.get("WARC-Payload-Digest")
        or compute_digest(payload),
        "problem": problem,
    }
    contents = {
        "metadata": json.dumps(
            _build_envelope(source, response, page, common_fields), ensure_ascii=False
        )
    }
    if page:
        contents["conversion"] = page.text
    record_ids = [
        _make_record_id(f"{common_fields['refers_to']}#{warc_type}")
        for warc_type in contents
    ]
    return [
        _with_serialized_record(
            common_fields
            | {
                "warc_type": warc_type,
                "record_id": record_id,
                "concurrent_to": concurrent_id,
            },
            content.encode(),
        )
        for (warc_type, content), record_id, concurrent_id in zip(
            contents.items(), record_ids, [*record_ids[1:], None]
        )
    ]


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _detect_corruption(source: Message, block: bytes, payload: bytes) -> str | None:
    if len(block) < int(source.get("Content-Length")):
        return "block cut short"
    for name, data in (("Block", block), ("Payload", payload)):
        if matches_digest(data, source.get(f"WARC-{name}-Digest")) is False:
            return f"{name.lower()} digest mismatch"
    return None


def _build_envelope(
    source: Message,
    response: Message | None,
    page: Page | None,
    common_fields: dict[str, Any],
) -> dict[str, Any]:
    """Build the metadata envelope. Headers are stored as lists of pairs because order matters and names may repeat."""
    envelope = {
        "WARC-Header-Metadata": source.fields,
        "Block-Digest": common_fields["source_block_digest"],
        "Payload-Digest": common_fields["source_payload_digest"],
    }
    if response:
        envelope["HTTP-Response-Metadata"] = {
            "Status-Line": response.first_line,
            "Headers": response.fields,
            "Entity-Length": len(response.body),
        }
    if page:
        envelope["HTML-Metadata"] = {
            "Title": page.title,
            "Metas": page.metas,
            "Links": page.links,
        }
    return {"Envelope": envelope}


def _with_serialized_record(row: dict[str, Any], block: bytes) -> dict[str, Any]:
    headers = {
        "WARC-Type": row["warc_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["warc_date"],
        "WARC-Target-URI": row["target_uri"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Concurrent-To": row["concurrent_to"],
        "WARC-Block-Digest": compute_digest(block),
        "Content-Type": _CONTENT_TYPES[row["warc_type"]],
        "Content-Length": str(len(block)),
    }
    record = Message(
        VERSION, [(name, value) for name, value in headers.items() if value], block
    )
    return row | {"block_digest": headers["WARC-Block-Digest"], "record": bytes(record)}

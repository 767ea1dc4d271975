"""Test derived WARC records and archive round trips. All responses, including corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from concilio.cli import collect_jobs, main
from concilio.llm import queries
from concilio.llm.warc.derivatives import build_derivatives, derive_records
from concilio.llm.warc.pages import parse_html
from concilio.llm.warc.records import Message, read_archives, write_archives
from tests.helpers import get_executed_plan, collect_sorted_tuples

SAMPLE_HTML = """<!DOCTYPE html><HTML><head><title>Caf&eacute;
 menu</title><meta name=author content='A > B'><script>if (a<b) w("<p>no</p>")</script></head>
<body><!-- <a href="/hidden"> --><h1>Té &amp; <b>co</b>ffee</h1>1 < 2<br><a class="x" href="/a?b=1&amp;c">More</a>
<img src=cup.png alt="it's > hot"><p>unclosed"""


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(body, *headers, **fields):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    fields = {
        "Type": "response",
        "Record-ID": "<urn:uuid:1>",
        "Date": "2025-03-01T10:00:00Z",
        "Target-URI": "https://shop.example/",
        "Block-Digest": sha1(block),
        "Payload-Digest": "sha256:" + hashlib.sha256(body).hexdigest(),
    } | fields
    header_lines = [f"WARC-{name}: {value}" for name, value in fields.items() if value]
    return (
        "\r\n".join(
            ["WARC/1.0", *header_lines, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests():
    source = response(
        SAMPLE_HTML.encode(),
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,\r\n c",
    )
    original = Message.parse(source)
    metadata, conversion = (
        Message.parse(row["record"]) for row in derive_records(source)
    )
    for record in (metadata, conversion):
        assert record.get("WARC-Refers-To") == "<urn:uuid:1>"
        assert all(
            record.get(name) == original.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert record.get("WARC-Block-Digest") == sha1(record.body)
        assert int(record.get("Content-Length")) == len(record.body)
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == "Té & coffee\n1 < 2\nMore\nunclosed"

    envelope = json.loads(metadata.body)["Envelope"]
    assert envelope["WARC-Header-Metadata"] == [
        list(field) for field in original.fields
    ]
    assert envelope["Payload-Digest"] == original.get("WARC-Payload-Digest")
    assert envelope["HTTP-Response-Metadata"]["Headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert envelope["HTML-Metadata"] == {
        "Title": "Café menu",
        "Metas": [{"name": "author", "content": "A > B"}],
        "Links": [
            {"path": "A@/href", "url": "/a?b=1&c", "text": "More"},
            {"path": "IMG@/src", "url": "cup.png"},
        ],
    }


@pytest.mark.parametrize(
    "source, text, problem",
    [
        (
            response(b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
            "abc",
            None,
        ),
        (
            response(gzip.compress(b"<p>zipped", mtime=0), "Content-Encoding: gzip"),
            "zipped",
            None,
        ),
        (
            response(zlib.compress(b"<p>bare", wbits=-15), "Content-Encoding: deflate"),
            "bare",
            None,
        ),
        (
            response(
                "<p>año".encode("latin-1"),
                "Content-Type: text/html; charset=ISO-8859-1",
            ),
            "año",
            None,
        ),
        (response("<meta charset=cp1251>мир".encode("cp1251")), "мир", None),
        (response(b"<meta charset=hex>\xff"), "\N{REPLACEMENT CHARACTER}", None),
        (response(b"a  <b>\n", "Content-Type: text/plain"), "a  <b>\n", None),
        (response(b""), "", None),
        (
            response(
                b"x",
                **{"Record-ID": None, "Block-Digest": None, "Payload-Digest": "crc:1"},
            ),
            "x",
            None,
        ),
        (response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            response(b"\x1f\x8bjunk", "Content-Encoding: gzip"),
            None,
            "corrupt compressed body",
        ),
        (response(b"abcdef")[:-2], "abcd", "block cut short"),
        (response(b"abc")[:-1] + b"x", "abx", "block digest mismatch"),
    ],
    ids=lambda value: "" if isinstance(value, bytes) else None,
)
def test_decodes_bodies_and_reports_corruption(source, text, problem):
    metadata, *conversion = derive_records(source)
    assert [Message.parse(row["record"]).body.decode() for row in conversion] == [
        text
    ] * (text is not None)
    assert metadata["problem"] == problem
    assert metadata["refers_to"] and metadata["source_block_digest"]


@settings(deadline=None)
@given(st.binary(), st.integers(0, 600))
def test_derive_records_tolerates_arbitrary_inserted_bytes(noise, offset):
    source = response(SAMPLE_HTML.encode())
    assert len(derive_records(source[:offset] + noise + source[offset:])) <= 2


@pytest.mark.parametrize(
    "run", ["<", "<a ", '<a b="', "<!--", "<script>", "<a b=", "&#1", "9"]
)
def test_malformed_html_parses_in_linear_time(run):
    assert parse_html(f"<p>kept<p>&#{run * 200_000}").text.startswith("kept")


def test_build_derivatives_handles_edge_cases(spark):
    page = response(b"<p>word " * 200_000)
    raw_records = (
        page,
        page,
        response(b"", Type="request"),
        None,
        b"",
        b"WARC/1.0\r\n\r\n",
    )
    records_df = spark.createDataFrame(
        [(record, "clash") for record in raw_records], "record binary, problem string"
    )
    derived_df = build_derivatives(records_df)
    assert "Exchange" not in get_executed_plan(derived_df)
    expected = (
        [(None, "not a WARC record")] * 3
        + [("conversion", None)] * 2
        + [("metadata", None)] * 2
    )
    assert collect_sorted_tuples(derived_df, "warc_type", "problem") == expected
    assert derived_df.distinct().count() == 3
    assert collect_sorted_tuples(build_derivatives(records_df.limit(0))) == []


def test_archives_round_trip(spark, tmp_path):
    body_with_warc_header = b"\xff\x00\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n"
    sources = sorted(
        [response(body_with_warc_header), response(SAMPLE_HTML.encode()), response(b"")]
    )
    records_df = spark.createDataFrame(
        [(record,) for record in (*sources, None)], "record binary"
    )
    write_archives(records_df.coalesce(2), f"{tmp_path}/crawl")
    loaded_df = read_archives(spark, f"{tmp_path}/crawl")
    assert collect_sorted_tuples(loaded_df, "record") == [
        (record,) for record in sources
    ]
    main(
        ["archive_derivatives", "--data", f"{tmp_path}/crawl", "--out", str(tmp_path)],
        collect_jobs(queries),
    )
    derived_df = read_archives(spark, f"{tmp_path}/{{metadata,conversion}}")
    assert collect_sorted_tuples(derived_df, "record") == collect_sorted_tuples(
        build_derivatives(loaded_df), "record"
    )
    assert spark.read.parquet(f"{tmp_path}/index").count() == 6


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    sources = [response(b"first"), response(bytes(1 << 24)), response(b"last")]
    records_df = spark.createDataFrame(
        [(record,) for record in sources], "record binary"
    )
    write_archives(records_df.coalesce(1), f"{tmp_path}/crawl")
    (archive,) = (tmp_path / "crawl").glob("part-*")
    assert archive.name.endswith(".warc.gz")
    members, remaining = [], archive.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [record + b"\r\n\r\n" for record in sources]


def test_reads_available_bytes_when_truncated_or_content_length_is_overstated(
    spark, tmp_path
):
    full_record = response(random.Random(0).randbytes(100_000))
    bad_length_record = b"WARC/1.0\r\nContent-Length: 9999999999\r\n\r\nshort"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(full_record)[:60_000])
    (tmp_path / "false.warc").write_bytes(bad_length_record)
    truncated_result, bad_length_result = (
        record
        for _, record in collect_sorted_tuples(read_archives(spark, str(tmp_path)))
    )
    assert full_record.startswith(truncated_result) and len(truncated_result) > 50_000
    assert bad_length_result == bad_length_record


def test_reads_multi_member_and_corrupt_archives(spark, tmp_path):
    serialized_record = response(SAMPLE_HTML.encode()) + b"\r\n\r\n"
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(serialized_record) * 2)
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(serialized_record) * 2)[:-40])
    (tmp_path / "stray.warc").write_bytes(
        b"stray line\n" + serialized_record + serialized_record[:-10]
    )
    metadata_df = build_derivatives(read_archives(spark, str(tmp_path))).filter(
        "warc_type = 'metadata'"
    )
    assert (
        collect_sorted_tuples(metadata_df, "problem")
        == [(None,)] * 4 + [("block cut short",)] * 2
    )

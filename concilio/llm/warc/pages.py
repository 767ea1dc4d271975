"""Extract a page's text, title and links from an HTTP response body. Parsing takes linear time for any markup."""

from __future__ import annotations

import codecs
import re
import zlib
from dataclasses import dataclass, field
from html import unescape

from concilio.llm.warc.records import Message

# No real page is this large; a body that decompresses to more is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 128 << 20

# Elements whose content is not rendered, and block-level elements, which start a new line.
_HIDDEN_TAGS = "script|style|template|noscript|title"
_BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " li main nav ol option p pre section table td th tr ul"
).split()
# Maps each link element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_HIDDEN_CONTENT = re.compile(
    rf"(?is)<(?:!--.*?(?:-->|\Z)|({_HIDDEN_TAGS})(?![\w-]){_TAG_BODY}>?(.*?)(?:</\1(?![\w-])[^>]*+>?|\Z))"
)
_TAG = re.compile(rf"<(/?[A-Za-z][^\s/>]*+|[!?])({_TAG_BODY})>?")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_LINE_BREAKS = {slash + name: "\n" for slash in ("", "/") for name in _BLOCK_TAGS}
_CHARSET = re.compile(rb"""(?i)charset\s*=\s*["']?([\w-]{1,40})""")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\n]*)?\r?\n")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass
class Page:
    text: str
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def read_page(response: Message) -> Page | None:
    """Parse a response into a page, or return None if it is not text. Raises ValueError if decompression fails."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    source = _decode_body(_decompress_body(response), content_type)
    return Page(source) if media_type == "text/plain" else parse_html(source)


def parse_html(source: str) -> Page:
    """Parse HTML into a page with one line of text per block. Links are left unresolved, in document order."""
    titles = []

    def strip_hidden(element: re.Match) -> str:
        if (element[1] or "").lower() == "title":
            titles.append(_normalize_text(element[2]))
        return ""

    parts = _TAG.split(_HIDDEN_CONTENT.sub(strip_hidden, source.replace("\n", " ")))
    page = Page("", titles[0] if titles else None)
    text_parts = [parts[0]]
    for tag, attributes, text_after in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        text_parts += (_LINE_BREAKS.get(tag, ""), text_after)
        if tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            link = {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
            page.links.append(
                link | {"text": _normalize_text(text_after)} if tag == "a" else link
            )
    page.text = "\n".join(
        filter(
            None, map(_normalize_text, filter(None, "".join(text_parts).split("\n")))
        )
    )
    return page


def _normalize_text(markup: str) -> str:
    return " ".join(_unescape_entities(markup).split())


def _unescape_entities(markup: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub("\ufffd", markup)) if "&" in markup else markup
    )


def _parse_attributes(markup: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(markup)
    return {
        name.lower(): _unescape_entities(double or single or bare)
        for name, double, single, bare in matches
    }


def _decompress_body(response: Message) -> bytes:
    body = response.body
    if "chunked" in (
        response.get("Transfer-Encoding") or ""
    ).lower() and _CHUNK_SIZE.match(body):
        chunks, position = [], 0
        while (header := _CHUNK_SIZE.match(body, position)) and (
            size := int(header[1], 16)
        ):
            position = header.end() + size
            chunks.append(body[header.end() : position])
        body = b"".join(chunks)
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"unsupported content encoding {encoding}")
    # Servers send 'deflate' either with a zlib header, which starts with 0x78, or as a raw stream.
    decompressor = zlib.decompressobj(
        zlib.MAX_WBITS | 32 if body[:1] in b"\x1f\x78" else -zlib.MAX_WBITS
    )
    try:
        body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error as error:
        raise ValueError("corrupt compressed body") from error
    if decompressor.unconsumed_tail:
        raise ValueError("compressed body too large")
    return body


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the BOM, the Content-Type charset, the page's own charset, or UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    if (
        charset_match
        and charset_match[1].lower() != b"utf-8"
        and not body.startswith(codecs.BOM_UTF8)
    ):
        try:
            # Some codecs emit lone surrogates, which cannot be encoded as UTF-8.
            body = body.decode(charset_match[1].decode(), "replace").encode(
                errors="replace"
            )
        except (LookupError, UnicodeError):
            pass
    return body.decode("utf-8-sig", "replace")

"""Parsing archived HTTP responses into headers, visible text, title and links."""

from __future__ import annotations

import html
import re
import zlib
from typing import NamedTuple

from claimloom.llm.warc import Fields, parse_fields

# A body that decompresses to more than this is treated as a decompression bomb.
_MAX_DECOMPRESSED_BYTES = 256 << 20

_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Every alternative can also terminate at end of input, so unclosed markup matches in linear time.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|noscript|template)(?=[\s/>])[^>]*+>?(.*?)(?:</\1\s*>|\Z)
    |([/!?]?[a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)
# Elements that do not introduce a line break.
_INLINE_TAGS = frozenset(
    "a abbr b bdi big cite code del dfn em font i ins kbd label mark q s samp small span strong sub"
    " sup time tt u var wbr".split()
)


class Response(NamedTuple):
    """An HTTP response. With no HTTP header, ``status`` is None and ``payload`` is the full block."""

    status: int | None
    headers: Fields
    payload: bytes

    @classmethod
    def parse(cls, block: bytes) -> Response:
        if not (status_match := _STATUS_LINE_PATTERN.match(block)):
            return cls(None, [], block)
        header, payload = [*_HEADER_END_PATTERN.split(block, maxsplit=1), b""][:2]
        return cls(
            int(status_match[1]), parse_fields(header[status_match.end() :]), payload
        )


class Page(NamedTuple):
    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def extract_page(response: Response) -> Page | None:
    """Extract an HTML or plain-text page. Return None for other types and unreadable bodies."""
    headers = {name.lower(): value.lower() for name, value in response.headers}
    content_type = headers.get("content-type", "text/html")
    body = response.payload
    if not content_type.startswith(("text/html", "application/xhtml", "text/plain")):
        return None
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _dechunk_body(body)
    if headers.get("content-encoding", "") not in ("", "identity"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
        try:
            body = decompressor.decompress(body, _MAX_DECOMPRESSED_BYTES)
        except zlib.error:
            return None
        if decompressor.unconsumed_tail:
            return None
    source = _decode_body(body, content_type)
    return Page(source) if content_type.startswith("text/plain") else parse_html(source)


def parse_html(source: str) -> Page:
    """Extract the title, links and visible text from HTML.

    The text has one line per block element and excludes scripts, styles and comments.
    """
    leading_text, *tokens = _MARKUP_PATTERN.split(source.replace("\n", " "))
    text_parts = [leading_text]
    title = None
    links = []
    for hidden_tag, content, tag, attributes, text in zip(*[iter(tokens)] * 5):
        if tag:
            tag = tag.lower()
            if tag == "a" and (href := _HREF_PATTERN.search(attributes)):
                links.append(html.unescape(href[href.lastindex]))
            elif tag.removeprefix("/") not in _INLINE_TAGS:
                text_parts.append("\n")
        elif title is None and hidden_tag and hidden_tag.lower() == "title":
            title = " ".join(html.unescape(content).split())
        text_parts.append(text)
    lines = (
        " ".join(line.split())
        for line in html.unescape("".join(text_parts)).split("\n")
    )
    return Page("\n".join(filter(None, lines)), title, tuple(links))


def _dechunk_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (
        offset < len(body)
        and (size_match := _CHUNK_SIZE_PATTERN.match(body, offset))
        and (length := int(size_match[1], 16))
    ):
        offset = size_match.end() + length
        chunks.append(body[size_match.end() : offset])
    # Some crawlers store the body already dechunked but keep the Transfer-Encoding header.
    return b"".join(chunks) if _CHUNK_SIZE_PATTERN.match(body) else body


def _decode_body(body: bytes, content_type: str) -> str:
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode()
    ) or _CHARSET_PATTERN.search(body, 0, 1024)
    try:
        return body.decode(
            charset_match[1].decode() if charset_match else "utf-8-sig", "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8-sig", "replace")

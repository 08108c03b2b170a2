"""Metadata and plain-text records derived from WARC responses."""

import base64
import gzip
import hashlib
import html
import re
import zlib
from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = ("response_id string, type string, record_id string, refers_to string, target_uri string, date string, "
          "block_digest string, content string, record binary, problem string")

_SKIPPED = re.compile(r"<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|hr|h[1-6]|li|ul|ol|dl|dt|dd|tr|table|section|article|header|footer|nav|aside|main"
                     r"|form|blockquote|pre|figure|title|body)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.S | re.I)
_LANG = re.compile(r"<html\b[^>]*\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_META_CHARSET = re.compile(rb"<meta\b[^>]*\bcharset\s*=\s*[\"']?([\w-]+)", re.I)


def page_text(page: str) -> str:
    """The readable text of an HTML page, a line for each block, without scripts, styles and comments."""
    text = _TAG.sub("", _BREAKS.sub("\n", _SKIPPED.sub(" ", page).replace("\r", " ").replace("\n", " ")))
    lines = (" ".join(html.unescape(line).split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _headers(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line and the named fields of a header block; a line that begins with a blank continues a field."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs]


def _value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name.lower()), None)


_ENCODINGS = {"gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": zlib.decompress, "identity": bytes}


def _body(http: list[tuple[str, str]], body: bytes) -> bytes:
    """The body without chunks and compression."""
    if (_value(http, "Transfer-Encoding") or "").lower() == "chunked":
        parts, rest = [], body
        while (size := int((line := rest.partition(b"\r\n"))[0].split(b";")[0], 16)):
            parts.append(line[2][:size])
            rest = line[2][size + 2:]
        body = b"".join(parts)
    for encoding in reversed((_value(http, "Content-Encoding") or "identity").lower().split(",")):
        if encoding.strip() not in _ENCODINGS:
            raise LookupError(f"unknown content encoding {encoding.strip()}")
        body = _ENCODINGS[encoding.strip()](body)
    return body


def _is_text(http: list[tuple[str, str]]) -> bool:
    """Whether the body is text by its media type; one without a type is taken for a page."""
    media = (_value(http, "Content-Type") or "text/html").partition(";")[0].strip().lower()
    return media.startswith("text/") or media.endswith(("xml", "json", "javascript"))


def _decoded(http: list[tuple[str, str]], body: bytes) -> tuple[str, str]:
    """Text and charset by the HTTP header, else the page's own declaration, else UTF-8."""
    named = re.search(r"charset=[\"']?([\w-]+)", _value(http, "Content-Type") or "", re.I)
    declared = _META_CHARSET.search(body[:4096])
    charset = named[1] if named else declared[1].decode() if declared else "utf-8"
    try:
        return body.decode(charset, "replace"), charset.lower()
    except LookupError:
        return body.decode("utf-8", "replace"), "utf-8"


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record(kind: str, record_id: str, fields: list[tuple[str, str | None]], content_type: str, block: bytes,
            block_digest: str) -> bytes:
    head = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("WARC-Block-Digest", block_digest),
            ("Content-Type", content_type), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def derivatives(response: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record.

    Images and other bodies that aren't text have metadata only; so have those
    in an unknown encoding, which ``problem`` names.  Both records refer to the response and name each other.  The metadata hold the
    response's digests, HTTP status and headers as they were, and title, language,
    charset and links of the page.  Identifiers follow from the response's, so that
    a rerun makes the same records.
    """
    head, _, rest = response.partition(b"\r\n\r\n")
    version, warc = _headers(head)
    response_id = _value(warc, "WARC-Record-ID")
    if not version.startswith("WARC/") or not response_id:
        raise ValueError("not a WARC record with an identifier")
    if _value(warc, "WARC-Type") != "response":
        raise ValueError(f"a {_value(warc, 'WARC-Type')} record, not a response")
    length = int(_value(warc, "Content-Length"))
    if len(rest) < length:
        raise ValueError(f"{len(rest)} bytes of {length}")
    http_head, _, body = rest[:length].partition(b"\r\n\r\n")
    status, http = _headers(http_head)
    page, charset, problem, kinds = "", None, None, ["metadata"]
    if _is_text(http):
        try:
            page, charset = _decoded(http, _body(http, body))
            kinds = ["metadata", "conversion"]
        except LookupError as unknown:
            problem = str(unknown)
    uri, date = _value(warc, "WARC-Target-URI"), _value(warc, "WARC-Date")
    ids = {kind: f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{response_id} {kind}')}>" for kind in ("metadata", "conversion")}
    title, lang = _TITLE.search(page), _LANG.search(page)
    facts = [("conversion", ids["conversion"] if "conversion" in kinds else None), ("source-block-digest", _value(warc, "WARC-Block-Digest")),
             ("source-payload-digest", _value(warc, "WARC-Payload-Digest")), ("http-status", status),
             *[(f"http-header-{name.lower()}", value) for name, value in http],
             ("title", " ".join(html.unescape(title[1]).split()) if title else None), ("language", lang[1] if lang else None),
             ("charset", charset), *[("outlink", html.unescape("".join(x)).strip()) for x in _LINK.findall(page)]]
    contents = {"metadata": "".join(f"{n}: {' '.join(v.split())}\r\n" for n, v in facts if v is not None),
                "conversion": page_text(page) if "<" in page else page}
    types = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    made = []
    for kind in kinds:
        block = contents[kind].encode("utf-8", "replace")
        fields = [("WARC-Refers-To", response_id), ("WARC-Target-URI", uri), ("WARC-Date", date),
                  ("WARC-Concurrent-To", ids["conversion"] if kind != kinds[-1] else None)]
        block_digest = digest(block)
        made.append({"response_id": response_id, "type": kind, "record_id": ids[kind], "refers_to": response_id,
                     "target_uri": uri, "date": date, "block_digest": block_digest, "content": contents[kind],
                     "record": _record(kind, ids[kind], fields, types[kind], block, block_digest), "problem": problem})
    return made


def derive_records(responses: DataFrame, record: str = "record", key: str | None = None) -> DataFrame:
    """Two rows for every WARC response in the binary column ``record``: its metadata and, if it is text, that text.

    ``record`` of the result holds the whole new record, ready to be written one
    after another; the other columns hold its parts.  A row that is NULL or no whole
    response gives one row with the reason in ``problem``.  The responses' column
    that ``key`` names, if any, comes first in the result, as ``key``.
    """
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    named = [] if key is None else [responses[key].alias("key")]
    schema = SCHEMA if key is None else f"key {responses.schema[key].dataType.simpleString()}, {SCHEMA}"

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, rows = [], []
            for i, response in enumerate(batch["__record"]):
                try:
                    made = derivatives(bytes(response or b""))
                except (ValueError, TypeError, OSError, EOFError, zlib.error) as error:
                    made = [{"problem": str(error)}]
                rows += made
                keys += [i] * len(made)
            out = pd.DataFrame(rows, columns=columns, dtype=object)
            if key is not None:
                out.insert(0, "key", batch["key"].to_numpy()[keys])
            yield out

    return responses.select(*named, responses[record].alias("__record")).mapInPandas(derive, schema)

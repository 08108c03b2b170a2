import gzip
import zlib

from orderflow.llm.warc import derivatives, derive_records, digest, page_text

PAGE = ("<html lang=de><head><title>A &amp; B</title><style>p{}</style></head><body><script>x('</p>')</script>"
        "<h1>Über uns</h1><p>One <b>two</b>&nbsp;three<br>four 1 < 2</p><a href='/x?a=1&amp;b=2'>next</a></body></html>")


def response(body, http="Content-Type: text/html; charset=utf-8", kind="response", cut=0):
    """A made-up record."""
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:ABC\r\nContent-Length: {len(block) + cut}\r\n\r\n"
            ).encode() + block + b"\r\n\r\n"


def test_text_of_a_page():
    assert page_text(PAGE) == "Über uns\nOne two three\nfour 1 < 2\nnext"


def test_records_link_to_the_response_and_each_other():
    metadata, text = derivatives(response(PAGE.encode()))
    assert {metadata["refers_to"], text["refers_to"]} == {"<urn:uuid:1>"}
    facts = [line.split(": ", 1) for line in metadata["content"].splitlines()]
    assert ["conversion", text["record_id"]] in facts and ["source-payload-digest", "sha1:ABC"] in facts
    assert ["title", "A & B"] in facts and ["language", "de"] in facts and ["outlink", "/x?a=1&b=2"] in facts
    assert ["http-header-content-type", "text/html; charset=utf-8"] in facts
    head, _, block = text["record"].partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:uuid:1>" in head and f"WARC-Block-Digest: {digest(block[:-4])}".encode() in head
    assert f"Content-Length: {len(block) - 4}".encode() in head and block[:-4].decode() == page_text(PAGE)


def test_bodies_in_other_forms():
    plain = derivatives(response(PAGE.encode("latin-1"), "Content-Type: text/html; charset=latin-1"))[1]["content"]
    packed = derivatives(response(gzip.compress(PAGE.encode()), "Content-Encoding: gzip"))[1]["content"]
    data = PAGE.encode()
    chunks = b"a\r\n" + data[:10] + b"\r\n" + f"{len(data) - 10:x}\r\n".encode() + data[10:] + b"\r\n0\r\n\r\n"
    assert plain == packed == derivatives(response(chunks, "Transfer-Encoding: chunked"))[1]["content"] == page_text(PAGE)


def test_odd_rows(spark):
    rows = [(1, response(b"")), (2, None), (3, b"text"), (4, response(b"x", kind="request")), (5, response(b"x", cut=9)),
            (6, response(b"word " * 200_000)), (None, response(b"x", "Content-Encoding: gzip")), (1, response(b""))]
    frame = spark.createDataFrame([(*r, "own") for r in rows], "type bigint, record binary, problem string")
    got = derive_records(frame, key="type").collect()
    assert sorted((r.key or 0) for r in got if r.problem is None) == [1] * 4 + [6] * 2
    assert sorted((r.key or 0) for r in got if r.problem is not None) == [0, 2, 3, 4, 5]
    assert derive_records(frame.limit(0)).collect() == []


def test_bodies_that_are_no_text_have_metadata_only():
    image, = derivatives(response(b"\x89PNG\r\n\x1a\n<", "Content-Type: image/png"))
    assert image["type"] == "metadata" and image["problem"] is None and "conversion:" not in image["content"]
    packed, = derivatives(response(b"\x0b\x02\x80", "Content-Type: text/html\r\nContent-Encoding: br"))
    assert packed["type"] == "metadata" and packed["problem"] == "unknown content encoding br"
    twice = derivatives(response(gzip.compress(zlib.compress(b"<p>Both</p>")), "Content-Encoding: deflate, gzip"))
    assert [r["content"] for r in twice if r["type"] == "conversion"] == ["Both"]

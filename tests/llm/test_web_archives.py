"""Web archives: exact round trips, and each payload stored once."""

import base64
import gzip
import hashlib
import tempfile

import pytest

from dimloom.llm.web_archives import archived_pages, deduplicate_archives, read_archives

# Made-up pages, some with the strings that separate records and headers.
PAGES = [
    (5, "http://a.example/ü?q=1\r\nX: y", "<p>same ünï</p>"),
    (-3, None, "<p>same ünï</p>"),
    (7, "http://a.example/2", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (8, "http://a.example/3", None),
    (9, "http://a.example/4", ""),
    (12, "http://a.example/5", "short"),
    (13, "http://a.example/6", "short"),
    (14, "http://a.example/7", "x" * 300_000),
    (None, "http://a.example/8", "<p>no id</p>"),
    (15, "http://a.example/9", "<p>same ünï</p>"),
]
TYPES = "page_id long, url string, html string, payload string, file string"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 6])
def test_each_payload_is_stored_once(spark, least):
    folder = tempfile.mkdtemp(prefix="archives-")
    table = spark.createDataFrame([(*p, "other", "other") for p in PAGES], TYPES).repartition(3)
    found = {r.page_id: tuple(r)[1:] for r in archived_pages(table, folder, least).collect()}
    wanted = {}
    for page, _, html in PAGES:
        size = len((html or "").encode())
        same = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        first = min(same) if same and size >= least else page
        wanted[page] = (size, digest(html), "response" if first == page else "revisit", None if first == page else first)
    assert found == wanted
    stored = read_archives(spark, f"{folder}/unique").where("record_type = 'response'").collect()
    texts = {p: (h or "").encode() for p, _, h in PAGES}
    assert all(texts[int(r.record_id.split(":")[-1]) if r.record_id[-1] != ":" else None] == r.payload for r in stored)


def test_foreign_archive(spark):
    """An uncompressed archive with other record types, a resource and revisits, one of them without its original."""
    def record(kind, number, block, more=""):
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nWARC-Date: 2024-01-0{number}T00:00:00Z\r\n{more}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"

    same = f"WARC-Payload-Digest: sha1:{digest('text')}\r\n"
    lost = f"WARC-Payload-Digest: sha1:{digest('lost')}\r\nWARC-Refers-To: <urn:uuid:99>\r\n"
    body = record("warcinfo", 1, "software: none") + record("revisit", 2, "", same) + record("resource", 4, "text") + record("resource", 3, "text") + record("revisit", 5, "", lost)
    source, target = tempfile.mkdtemp(prefix="archives-"), tempfile.mkdtemp(prefix="archives-")
    with open(f"{source}/a.warc", "w", newline="") as out:
        out.write(body)
    deduplicate_archives(spark, source, target)
    rows = {r.record_id[-1]: (r.record_type, r.refers_to) for r in read_archives(spark, target).collect()}
    assert rows == {"2": ("revisit", "urn:uuid:3"), "4": ("revisit", "urn:uuid:3"), "3": ("resource", None), "5": ("revisit", "urn:uuid:99")}
    assert gzip.open(f"{target}/a.warc").read().count(b"software: none") == 1


def test_no_pages(spark):
    assert archived_pages(spark.createDataFrame([], TYPES), tempfile.mkdtemp(prefix="archives-")).count() == 0

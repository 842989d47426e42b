"""Web archives (WARC 1.1): writing, reading, and storing each repeated payload once.

Records are gzip members of their own, as archive tools expect.  One task reads
or writes a file, record by record, so memory is bounded by the longest record.

Repeats are resolved by headers alone: these are shuffled by payload digest, the
first response with a digest is its original, and every other record with it
becomes a revisit that refers to that one.  Payloads are never shuffled: each
file is copied by a task that knows which of its records are repeats.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

BATCH_BYTES = 16 << 20
HTTP = "application/http; msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPES = "file string, place long, record_id string, record_type string, uri string, date string, payload_digest string, payload_bytes long, refers_to string, payload binary"

Headers = list[tuple[str, str]]


def _store(location: str):
    """The file system that holds ``location``, and its path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(location if "://" in location else "file://" + location.removeprefix("file:"))


def _make(folder: str) -> None:
    store, path = _store(folder)
    store.create_dir(path, recursive=True)


def _write(folder: str, name: str, records: Iterable[tuple[Headers, bytes]]) -> int:
    """Write an archive whole or not at all: a repeated task replaces it with the same."""
    from pyspark import TaskContext

    store, path = _store(folder)
    part, n = f"{path}/.{name}.{TaskContext.get().taskAttemptId()}", 0
    with store.open_output_stream(part, compression=None) as out:
        for headers, block in records:
            lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))] if v)
            out.write(gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0))
            n += 1
    store.move(part, f"{path}/{name}")
    return n


def _records(file: str) -> Iterator[tuple[Headers, bytes]]:
    """Headers and block of every record of an archive, compressed or not."""
    store, path = _store(file)
    with store.open_input_stream(path, compression=None) as raw:
        source = io.BufferedReader(raw, 1 << 20)
        if source.peek(2)[:2] == b"\x1f\x8b":
            source = io.BufferedReader(gzip.GzipFile(fileobj=source), 1 << 20)
        while line := source.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{file}: a record starts with {line[:40]!r}")
            headers = []
            while line := source.readline().rstrip(b"\r\n"):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers.append((name.strip(), value.strip()))
            length = int(_get(headers, "Content-Length") or 0)
            block = source.read(length)
            if len(block) < length:
                raise ValueError(f"{file}: the last record is cut short")
            yield [h for h in headers if h[0].lower() != "content-length"], block


def _get(headers: Headers, name: str) -> str | None:
    return next((v for k, v in headers if k.lower() == name.lower()), None)


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (record_id, uri, payload) as response records, one archive for each task.

    Ids are written as ``urn:record:<id>``.  Characters that a URI cannot hold are
    percent-encoded, a null uri is left out, and a null payload is empty.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def response(record_id: str, uri: str | None, payload: bytes) -> tuple[Headers, bytes]:
        head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        headers = [
            ("WARC-Type", "response"),
            ("WARC-Record-ID", f"<urn:record:{record_id}>"),
            ("WARC-Date", date),
            ("WARC-Target-URI", quote(uri or "", safe="%/:=&?~#+!$,;'@()*[]")),
            ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
            ("Content-Type", HTTP),
        ]
        return headers, head.encode() + payload

    def write(frames: Iterator[pa.RecordBatch]):
        from pyspark import TaskContext

        rows = (response(*(x.as_py() for x in row)) for f in frames for row in zip(f["record_id"], f["uri"], f["payload"], strict=True))
        n = _write(folder, f"pages-{TaskContext.get().partitionId():06d}.warc.gz", rows)
        yield pa.RecordBatch.from_arrays([pa.array([n])], ["n"])

    _make(folder)
    rows = pages.select(*(F.coalesce(F.col(c).cast(t), F.lit("").cast(t)).alias(c) for c, t in (("record_id", "string"), ("uri", "string"), ("payload", "binary"))))
    rows.mapInArrow(write, "n long").agg(F.sum("n")).collect()


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(folder).select(F.col("path").alias("file"))


def _one_by_task(files: DataFrame, n: int) -> DataFrame:
    return files.repartition(max(1, n))  # with a stated number, Spark does not join small partitions, which hold names of large files


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The response, resource and revisit records of the archives in ``folder``, in columns RECORD_TYPES.

    Digests are bare upper-case base32 SHA-1 of the payload, which is what
    follows the HTTP head.  A revisit has no payload; its digest and size are
    those that its headers state.  ``payloads=False`` leaves the payloads out.
    """
    names = [c.split()[0] for c in RECORD_TYPES.split(", ")]

    def row(headers: Headers, block: bytes) -> tuple:
        head, payload = b"", block
        if (_get(headers, "Content-Type") or "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
        kind, digest, size = _get(headers, "WARC-Type"), _digest(payload), len(payload)
        if kind == "revisit":
            digest = (_get(headers, "WARC-Payload-Digest") or "").removeprefix("sha1:").upper() or None
            stated = [x.split(b":")[1] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
            payload, size = None, int(stated[0]) if stated else None
        ids = [(_get(headers, h) or "").strip("<>") or None for h in ("WARC-Record-ID", "WARC-Refers-To")]
        return ids[0], kind, _get(headers, "WARC-Target-URI"), _get(headers, "WARC-Date"), digest, size, ids[1], payload if payloads else None

    def read(frames: Iterator[pa.RecordBatch]):
        schema = None
        for file in (x.as_py() for f in frames for x in f["file"]):
            rows, held = [], 0
            for place, (headers, block) in enumerate(_records(file)):
                if _get(headers, "WARC-Type") in ("response", "resource", "revisit"):
                    rows.append((file, place, *row(headers, block)))
                    held += 200 + (len(block) if payloads else 0)
                if held >= BATCH_BYTES:
                    yield _batch(rows, names)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    files = _files(spark, folder)
    return _one_by_task(files, files.count()).mapInArrow(read, RECORD_TYPES)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"place": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.string())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


def deduplicate_archives(spark: SparkSession, source: str, target: str, order: Sequence[Column] = (), least: int = 0) -> None:
    """Copy the archives of ``source`` to ``target`` with each payload of at least ``least`` bytes stored once.

    Of the responses with equal payloads the first by ``order`` (over the columns
    of read_archives; by date where none is given, ties by file and place) stays.  The others,
    and revisits that came with the source, become revisits with fresh headers
    that refer to it.  A revisit whose original is not in ``source`` and all
    other records are copied as they are.  File names stay the same.
    """
    headers = saved(read_archives(spark, source, payloads=False).drop("payload"), "archive-headers")
    headers = headers.where(F.col("payload_digest").isNotNull() & (F.coalesce("payload_bytes", F.lit(least)) >= least))
    rank = F.struct(*(x.alias(f"by_{i}") for i, x in enumerate(order or [F.col("date")])), "file", "place")
    stored = F.when(F.col("record_type") != "revisit", F.struct(rank.alias("rank"), "record_id", "uri", "date"))
    originals = headers.groupBy("payload_digest").agg(F.min(stored).alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    repeats = headers.join(originals, "payload_digest").where("file != original.rank.file or place != original.rank.place")
    repeats = repeats.groupBy("file").agg(F.collect_list(F.struct("place", "original.record_id", "original.uri", "original.date", "payload_digest")).alias("repeats"))

    def copy(frames: Iterator[pa.RecordBatch]):
        for file, repeated in ((f.as_py(), r.as_py()) for frame in frames for f, r in zip(frame["file"], frame["repeats"], strict=True)):
            known = {r["place"]: r for r in repeated or []}
            n = _write(target, file.rsplit("/", 1)[1], (_revisit(h, b, known[i]) if i in known else (h, b) for i, (h, b) in enumerate(_records(file))))
            yield pa.RecordBatch.from_arrays([pa.array([n])], ["n"])

    _make(target)
    files = _files(spark, source)
    _one_by_task(files.join(repeats, "file", "left"), files.count()).mapInArrow(copy, "n long").agg(F.sum("n")).collect()


def _revisit(headers: Headers, block: bytes, original: dict) -> tuple[Headers, bytes]:
    """A record without its payload that refers to ``original``; it keeps its HTTP head, which states the size."""
    kind = _get(headers, "Content-Type") or ""
    head = block.partition(b"\r\n\r\n")[0] + b"\r\n\r\n" if kind.startswith("application/http") else f"HTTP/1.1 200 OK\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    fresh = [
        ("WARC-Type", "revisit"),
        *((name, _get(headers, name) or "") for name in ("WARC-Record-ID", "WARC-Date", "WARC-Target-URI")),
        ("WARC-Profile", SAME_PAYLOAD),
        ("WARC-Refers-To", f"<{original['record_id']}>"),
        ("WARC-Refers-To-Target-URI", original["uri"] or ""),
        ("WARC-Refers-To-Date", original["date"] or ""),
        ("WARC-Payload-Digest", f"sha1:{original['payload_digest']}"),
        ("Content-Type", HTTP),
    ]
    return fresh, head


def archived_pages(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives that store each payload once, and report what they hold.

    The archives are in ``folder``/unique.  One row per page: page_id,
    payload_bytes and payload_digest of its whole html in UTF-8, record_type
    (response or revisit), and refers_to, the page_id whose response a revisit
    repeats.  The response is that with the smallest page_id (null first).
    """
    spark = pages.sparkSession

    def page(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").alias("payload")), f"{folder}/all")
    deduplicate_archives(spark, f"{folder}/all", f"{folder}/unique", [page("record_id")], least)
    found = read_archives(spark, f"{folder}/unique", payloads=False)
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))

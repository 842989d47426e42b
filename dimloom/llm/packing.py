"""Packing of documents into token sequences whose mixture of sources stays on target.

Each source is a queue of documents.  A deficit round-robin serves the queues
in windows: in every window a source is credited its share of the window's
tokens and sends documents for as long as its credit covers them; what is left,
or owed, is carried to its next window.  A source's r-th window therefore ends
with its last document whose running token total is within r credits, which is a
plain function of the running total.  So no queue is walked by one task: totals
are summed per (source, bucket), then within each bucket.  The windows are laid
end to end and cut into sequences, so only the last sequence has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.saved import saved
from dimloom.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
WINDOW_SEQUENCES = 64  # sequences in which the mixture is met
SEPARATOR_ID = 1
BUCKET_DOCUMENTS = 2000  # documents of a source are summed in buckets of about this many


def tokenized(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """(row, doc_id, source, n, ids) with the separator after each document; ids are packed 16-bit."""

    def encode_all(frames: Iterator[pa.RecordBatch]):
        encode = encoder(tokenizer_dir)
        for rows in frames:
            for at in range(0, len(rows), 100):
                part = rows.slice(at, 100)
                ids = [np.array([*encode(text.as_py() or ""), SEPARATOR_ID], np.uint16) for text in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["source"], pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                    ["doc_id", "source", "n", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(encode_all, "doc_id long, source string, n long, ids binary").withColumn("row", F.monotonically_increasing_id())


def running_total(table: DataFrame, key: list[str], order: str, value: str, bucket: F.Column) -> DataFrame:
    """``table`` with ``before``: the sum of ``value`` over earlier rows of its key, by (bucket, order).

    Buckets are summed first, so that no task holds more than a bucket's rows
    or a key's buckets.
    """
    # Dealt by bucket, as rows that a join has dealt by key alone would leave a large key in one task.
    table = table.withColumn("bucket", bucket).repartition(*key, "bucket")
    by_bucket = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = table.groupBy(*key, "bucket").agg(F.sum(value).alias("total")).withColumn("start", F.coalesce(F.sum("total").over(by_bucket), F.lit(0)))
    within = Window.partitionBy(*key, "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = table.withColumn("inside", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return inside.join(starts.drop("total"), [*key, "bucket"]).withColumn("before", F.col("start") + F.col("inside")).drop("bucket", "start", "inside")


def mixed_order(sizes: DataFrame, shares: dict[str, float] | None = None, window_tokens: int = WINDOW_SEQUENCES * SEQUENCE_TOKENS) -> DataFrame:
    """(row, position): where each document's tokens start once the queues are served.

    ``sizes`` has row (unique), source and n.  ``shares`` are the target
    proportions by source; a source they omit gets its share of all tokens, and
    so does every source by default, so that all queues end together.  A queue
    that ends early leaves its credit unused; nothing is dropped.
    """
    totals = sizes.groupBy("source").agg(F.sum("n").alias("tokens"), F.count("*").alias("documents"))
    natural = F.col("tokens") / F.lit(sizes.agg(F.sum("n")).first()[0] or 1)
    given = F.create_map(*[F.lit(x) for pair in (shares or {"": None}).items() for x in pair])[F.col("source")].cast("double")
    credit = F.greatest(F.coalesce(given, natural) * window_tokens, F.lit(1.0))
    queues = totals.select("source", credit.alias("credit"), F.ceil(F.col("documents") / BUCKET_DOCUMENTS).alias("buckets"))

    queued = sizes.join(queues, "source")
    queued = running_total(queued, ["source"], "row", "n", F.pmod(F.xxhash64("row"), "buckets"))
    served = saved(queued.withColumn("window", F.ceil((F.col("before") + F.col("n")) / F.col("credit"))), "served")

    turns = served.groupBy("window", "source").agg(F.sum("n").alias("sent"), F.min("before").alias("from"))
    earlier = Window.partitionBy("window").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("ahead", F.coalesce(F.sum("sent").over(earlier), F.lit(0)))
    windows = turns.groupBy("window").agg(F.sum("sent").alias("sent")).withColumn("all", F.lit(0))
    starts = running_total(windows, ["all"], "window", "sent", F.floor(F.col("window") / 1000)).select("window", F.col("before").alias("start"))
    turns = turns.join(starts, "window").select("window", "source", (F.col("start") + F.col("ahead") - F.col("from")).alias("shift"))
    return served.join(turns, ["window", "source"]).select("row", (F.col("before") + F.col("shift")).alias("position"))


def packed(docs: DataFrame, tokenizer_dir: str, shares: dict[str, float] | None = None) -> DataFrame:
    """The pieces of all documents in sequences of SEQUENCE_TOKENS tokens.

    ``docs`` has doc_id, source and text; other columns are ignored.  A null or
    empty text is its separator alone, a null source a queue of its own;
    repeated rows are packed as often as they occur.  Returns per piece: doc_id,
    start (tokens of its document before it), length, doc_tokens, sequence_id,
    offset in the sequence, ids (packed 16-bit) and ids_crc32 (of the ids as
    little-endian 32-bit numbers).
    """
    tokens = saved(tokenized(docs, tokenizer_dir), "tokens")
    places = mixed_order(tokens.select("row", "source", "n"), shares)

    def cut(frames: Iterator[pa.RecordBatch]):
        for rows in frames:
            out = [[] for _ in range(8)]
            for doc_id, n, ids, position in zip(*(rows[c].to_pylist() for c in ("doc_id", "n", "ids", "position")), strict=True):
                ids, start = np.frombuffer(ids, np.uint16), 0
                while start < n:
                    sequence, offset = divmod(position + start, SEQUENCE_TOKENS)
                    piece = ids[start : start + SEQUENCE_TOKENS - offset]
                    for column, value in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), n, sequence, offset, piece.tobytes()), strict=True):
                        column.append(value)
                    start += len(piece)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in out[:7]), pa.array(out[7], pa.binary())], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    joined = tokens.select("row", "doc_id", "n", "ids").join(places, "row").select("doc_id", "n", "ids", "position")
    return joined.mapInArrow(cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")

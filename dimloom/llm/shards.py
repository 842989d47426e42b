"""Shards of near-equal bytes by a histogram sort.

Documents are ordered by (hash of text, doc_id).  Candidate boundaries are
probed on all rows at once: every task adds up the bytes and rows below each
probe, and the brackets around the wanted boundaries shrink until each splits
the bytes within tolerance.  The rows are then exchanged once.

Probes first use the hash alone, so equal texts stay in one shard; a group of
copies is cut between documents only where keeping it whole would leave shards
uneven.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

OVERHEAD_BYTES = 8  # bytes a document takes besides its text
PIECE_BYTES = 64 << 20  # a shard is sorted in pieces of about this size, one task each
TOLERANCE = 0.001  # of a piece
PROBES = 15  # per boundary and pass
LOW, HIGH = -(1 << 63), (1 << 63) - 1
KEY = np.dtype([("hash", "i8"), ("doc_id", "i8")])


def _below(keys: DataFrame, probes: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """(bytes, rows) of all rows whose key is below each probe (sorted)."""
    edges = np.array(probes, KEY)

    def count(frames):
        size, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for frame in frames:
            own = np.empty(len(frame), KEY)
            own["hash"], own["doc_id"] = frame["hash"].to_numpy(), frame["key_id"].to_numpy()
            at = np.searchsorted(edges, own, side="right")
            np.add.at(size, at, frame["size"].to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])

    found = keys.select("hash", "key_id", "size").mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows")).collect()
    sums = np.zeros((len(edges) + 1, 2), np.int64)
    for at, size, rows in found:
        sums[at] = size, rows
    return [tuple(map(int, x)) for x in np.cumsum(sums, axis=0)[:-1]]


def _between(low: tuple[int, int], high: tuple[int, int]) -> list[tuple[int, int]]:
    """Keys spread evenly between two: over hashes while there are any, then over the ids of one hash."""
    if high[0] - low[0] > 1:
        step = range(1, PROBES + 1)
        return sorted({(low[0] + max(1, (high[0] - low[0]) * k // (PROBES + 1)), LOW) for k in step})
    start, end = (low[1], high[1]) if low[0] == high[0] else (low[1], HIGH)
    return sorted({(low[0], start + max(1, (end - start) * k // (PROBES + 1))) for k in range(1, PROBES + 1)} - {low, high})


def boundaries(keys: DataFrame, parts: int) -> list[tuple[tuple[int, int], int]]:
    """(key, rows below it) of the parts - 1 boundaries that split the bytes of ``keys`` evenly."""
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    known = {(LOW, LOW): (0, 0), (HIGH, HIGH): (total, rows)}
    wanted = [total * k // parts for k in range(1, parts)]
    while True:
        order = sorted(known)
        sizes = [known[k][0] for k in order]
        chosen, probes = [], set()
        for want in wanted:
            at = min(max(bisect_left(sizes, want), 1), len(order) - 1)
            near = min(order[at - 1], order[at], key=lambda k: abs(known[k][0] - want))
            chosen.append((near, known[near][1]))
            if abs(known[near][0] - want) > TOLERANCE * total / parts:
                probes.update(_between(order[at - 1], order[at]))
        probes -= known.keys()
        if not probes:
            return chosen
        probes = sorted(probes)
        known.update(zip(probes, _below(keys, probes), strict=True))


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text and OVERHEAD_BYTES), ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    Needs doc_id (long) and text; other columns stay, but for the names this
    adds.  A null text has no bytes; a null doc_id sorts first.  Rows equal in
    text and doc_id stay together.  An empty table gives an empty result.
    """
    added = ["hash", "key_id", "size", "shard", "slot", "piece"]
    keyed = docs.drop(*added).withColumns(
        {
            "hash": F.xxhash64("text"),
            "key_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LOW + 1)),
            "size": (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD_BYTES).cast("long"),
        }
    )
    keys = saved(keyed.select("hash", "key_id", "size"), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * PIECE_BYTES)))
    edges = boundaries(keys, shards * per_shard)
    starts = [0, *(rows for _, rows in edges)]
    offsets = [start - starts[k // per_shard * per_shard] for k, start in enumerate(starts)]

    key = F.struct("hash", "key_id")
    limits = F.array(*[F.struct(F.lit(a).cast("long").alias("hash"), F.lit(b).cast("long").alias("key_id")) for (a, b), _ in edges])
    piece = F.size(F.filter(limits, lambda edge: edge <= key)) if edges else F.lit(0)
    order = Window.partitionBy("piece").orderBy("hash", "key_id")
    offset = F.element_at(F.array(*[F.lit(x).cast("long") for x in offsets]), F.col("piece") + 1)
    placed = keyed.withColumn("piece", piece).withColumn("slot", offset + F.row_number().over(order) - 1)
    return placed.withColumn("shard", F.floor(F.col("piece") / per_shard).cast("int")).drop("hash", "key_id", "piece")

"""Document lengths in flat token files that have no index.

A file is nothing but token ids of fixed width, each document followed by an
end-of-document id.  Files are read in blocks by many tasks; each finds the end
ids of its block with one vectorised comparison.  A prefix scan over the blocks
of a file then tells where the document that was open at a block's start began,
and how many ended before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

BLOCK_TOKENS = 4 << 20


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document of the ``*.bin`` files in ``folder``.

    Ids are little-endian and ``width`` bytes wide.  n_tokens leaves out the end
    id, start counts tokens from 0 in the file, document counts from 0.  Two end
    ids in a row hold an empty document; tokens after the last one are a document
    with ``ended`` false; an empty file has none.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / width).alias("tokens"))
    blocks = files.where("tokens > 0").select("file", "tokens", F.explode(F.expr(f"sequence(0L, tokens - 1, {block_tokens}L)")).alias("block"))
    blocks = blocks.repartition("file", "block")

    def scan(frames: Iterator[pa.RecordBatch]):
        from pyarrow import fs

        for rows in frames:
            for file, tokens, block in zip(*(rows[c].to_pylist() for c in ("file", "tokens", "block")), strict=True):
                store, path = fs.FileSystem.from_uri(file.replace("file:/", "file:///", 1) if file.startswith("file:/") and not file.startswith("file://") else file)
                with store.open_input_file(path) as source:
                    ids = np.frombuffer(source.read_at(min(block_tokens, tokens - block) * width, block * width), f"<u{width}")
                ends = block + np.flatnonzero(ids == end_id)
                closed = np.ones(len(ends), bool)
                if block + len(ids) == tokens and ids[-1] != end_id:
                    ends, closed = np.append(ends, tokens), np.append(closed, False)
                n = len(ends)
                yield pa.RecordBatch.from_arrays([pa.array([file] * n, pa.string()), pa.array([block] * n, pa.int64()), pa.array(np.arange(n)), pa.array(ends), pa.array(closed)], ["file", "block", "place", "end", "ended"])

    ends = saved(blocks.mapInArrow(scan, "file string, block long, place long, end long, ended boolean"), "ends")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ends.groupBy("file", "block").agg(F.count("*").alias("n"), F.max("end").alias("last"))
    scanned = scanned.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)).alias("open"))
    previous = F.lag("end").over(Window.partitionBy("file", "block").orderBy("place")) + 1
    found = ends.join(scanned, ["file", "block"]).withColumn("start", F.coalesce(previous, "open"))
    return found.select("file", (F.col("before") + F.col("place")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"), "ended")

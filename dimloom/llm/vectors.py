"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits all vectors by the side of a random direction they lie on, then
splits again, one direction for each level, until leaves hold about LEAF
vectors.  Vectors near a split go to both sides (spill), so close pairs are
seldom parted; many trees make it unlikely that all of them part a pair.
Within a leaf every pair is compared exactly.

A vector's path is two bit strings: its side at each level, and the levels where
it spilled.  Two paths tell in which leaves of a tree both vectors lie, so a
pair is counted only in the first leaf that holds it, and no list of pairs is
ever written: a leaf returns counts of links and a few links that connect its
groups.  Leaves are compared in squares of BLOCK rows a side, so a crowded leaf
spreads over many tasks.  Equal vectors are one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.components import components, spanning
from dimloom.llm.saved import saved

TREES = 12
LEAF = 500
SPILL = 0.08  # share of vectors on each side of a split that also go to the other
BLOCK = 2000
SAMPLE = 20_000  # vectors that the split points are taken from; every vector is indexed


def _forest(vectors: DataFrame, trees: int, leaf: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per tree: its directions, and the low end, middle and high end of the spill at each level."""
    n = vectors.count()
    sample = vectors.select("unit").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow()["unit"].to_pylist()
    sample = np.array(sample, np.float64)
    levels = max(0, int(np.ceil(np.log2(max(1, n / leaf)))))
    random, forest = np.random.default_rng(7), []
    for _ in range(trees):
        directions = random.standard_normal((levels, sample.shape[1]))
        middle, low, high = (np.quantile(sample @ directions.T, q, axis=0) if levels else np.zeros(0) for q in (0.5, 0.5 - SPILL, 0.5 + SPILL))
        forest.append((directions, low, middle, high))
    return forest


def _leaves(spilled: int, side: int) -> list[int]:
    """The leaves of a path: its sides, with either side where it spilled."""
    leaves, rest = [side & ~spilled], spilled
    while rest:
        bit = rest & -rest
        leaves += [x | bit for x in leaves]
        rest ^= bit
    return leaves


def linked_vectors(table: DataFrame, least: float = 0.95, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table`` (vec_id, embedding).

    Two vectors link when their cosine, in double precision, is at least
    ``least``.  n_links counts the other rows linked directly, component_id is
    the smallest vec_id that links reach, and kept marks that row.  A vector
    that is null, empty, zero, or has a null or non-finite component links with
    nothing; so do vectors of different lengths.  Links that are reported are
    exact; which are found rests on the forest.
    """
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("norm", F.when(finite, norm)).withColumn("usable", F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.lit(False)))
    unit = F.when(F.col("usable"), F.transform("embedding", lambda x: x / F.col("norm")))
    rows = saved(rows.select("vec_id", unit.alias("unit")).withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))), "vectors")
    nodes = saved(rows.where("node is not null").groupBy("node").agg(F.first("unit").alias("unit"), F.count("*").alias("weight")), "nodes")
    sizes = [r[0] for r in nodes.select(F.size("unit")).distinct().collect()]

    found = None
    for width in sizes:
        same = _found(nodes.where(F.size("unit") == width), least, trees, leaf)
        found = same if found is None else found.unionByName(same)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found, "found")
    counts = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = rows.select("vec_id", "node").join(nodes.select("node", "weight"), "node", "left").join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("smallest"))
    named = named.join(smallest, "component", "left").withColumn("component_id", F.coalesce("smallest", "vec_id"))
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("weight", F.lit(1)) - 1
    return named.select("vec_id", n_links.cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _found(nodes: DataFrame, least: float, trees: int, leaf: int) -> DataFrame:
    """(node, links, other): counts of linked rows by node, and links enough to connect every group."""
    forest = nodes.sparkSession.sparkContext.broadcast(_forest(nodes, trees, leaf))

    def index(frames: Iterator[pa.RecordBatch]):
        for frame in frames:
            units = np.array(frame["unit"].to_pylist(), np.float64)
            sides, spills = [], []
            for directions, low, middle, high in forest.value:
                projected, bits = units @ directions.T, 1 << np.arange(len(middle))
                sides.append(((projected > middle) * bits).sum(axis=1, dtype=np.int64))
                spills.append((((projected > low) & (projected < high)) * bits).sum(axis=1, dtype=np.int64))
            sides, spills = np.stack(sides, 1), np.stack(spills, 1)
            places = [[(t, x) for t in range(len(forest.value)) for x in _leaves(int(spills[i, t]), int(sides[i, t]))] for i in range(len(units))]
            at = np.repeat(np.arange(len(units)), [len(p) for p in places])
            flat = [x for p in places for x in p]
            yield pa.RecordBatch.from_arrays(
                [pa.array([t for t, _ in flat], pa.int32()), pa.array([x for _, x in flat], pa.int64()), *(frame[c].take(pa.array(at)) for c in ("node", "weight", "unit")), pa.array(list(sides[at]), pa.list_(pa.int64())), pa.array(list(spills[at]), pa.list_(pa.int64()))],
                ["tree", "leaf", "node", "weight", "unit", "sides", "spills"],
            )

    placed = saved(nodes.mapInArrow(index, "tree int, leaf long, node long, weight long, unit array<double>, sides array<long>, spills array<long>"), "placed")
    sizes = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = placed.join(sizes, ["tree", "leaf"]).withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    squares = placed.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    squares = squares.withColumns({"low": F.least("own", "facing"), "high": F.greatest("own", "facing")})

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        tree, here = key[0], key[1]
        units, nodes_, weights = np.stack(rows["unit"]), rows["node"].to_numpy(), rows["weight"].to_numpy()
        sides, spills, own = np.stack(rows["sides"]), np.stack(rows["spills"]), rows["own"].to_numpy()
        links, edges = np.zeros(len(rows), np.int64), []
        for at in range(0, len(rows), 500):
            part = slice(at, at + 500)
            a, b = np.nonzero(units[part] @ units.T >= least)
            a += at
            keep = (a < b) & ((own[a] != own[b]) | (key[2] == key[3]))
            a, b = a[keep], b[keep]
            parted = (sides[a] ^ sides[b]) & ~(spills[a] | spills[b])  # levels that put the pair into different leaves
            first = np.argmax(parted == 0, axis=1) == tree
            both = spills[a, tree] & spills[b, tree]
            first &= (here & both) == 0
            a, b = a[first], b[first]
            np.add.at(links, a, weights[b])
            np.add.at(links, b, weights[a])
            edges.append(np.stack((a, b), 1))
        pairs = spanning(len(rows), np.concatenate(edges))
        counted = pd.DataFrame({"node": nodes_, "links": links, "other": None})[links > 0]
        joined = pd.DataFrame({"node": nodes_[pairs[:, 0]], "links": None, "other": nodes_[pairs[:, 1]]})
        return pd.concat([counted, joined]).astype({"links": "Int64", "other": "Int64"})

    return squares.groupBy("tree", "leaf", "low", "high").applyInPandas(compare, "node long, links long, other long")

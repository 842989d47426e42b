"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

STEPS = 1  # each doubles how far a node follows in a round
FEW = 100_000  # links left by the rounds that one task settles


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); a component is named by one of its nodes.

    Each round, every node joins the neighbour that ranks first in that round's
    random order, follows where that neighbour went for a few steps, and links
    are redrawn between the joined groups.  Groups shrink by a constant factor
    a round whatever the graph's shape, so a chain of n nodes takes about log n
    rounds.  Once few links are left, a task settles them without further
    rounds, most of which would only join the last long chains.  A node with very many links is aggregated in every task before the
    shuffle.  Self-links and repeated links are fine; nulls are not linked to
    anything.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    links = saved(links.distinct(), "links")
    groups = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = links.where("a <> b")
    turn, left = 0, links.count()
    while left:
        turn += 1
        if turn > 1 and left <= FEW:
            joined = saved(links.coalesce(1).mapInArrow(_settled, "node long, into long"), "joined")
            groups = _renamed(groups, joined)
            break
        a, b = F.col("a"), F.col("b")
        ends = [F.struct(x.alias("node"), y.alias("to")) for x, y in ((a, b), (b, a), (a, a), (b, b))]
        first = F.min(F.struct(F.xxhash64(F.lit(turn), "to").alias("rank"), F.col("to").alias("into")))
        joined = links.select(F.explode(F.array(*ends)).alias("end")).select("end.*").groupBy("node").agg(first.alias("first")).select("node", "first.into")
        joined = saved(joined, "joined")
        for _ in range(STEPS):
            further = joined.select(F.col("node").alias("into"), F.col("into").alias("further"))
            joined = joined.join(further, "into").select("node", F.col("further").alias("into"))
        joined = saved(joined, "joined")
        groups = _renamed(groups, joined)
        into_a, into_b = (joined.select(F.col("node").alias(x), F.col("into").alias(f"into_{x}")) for x in "ab")
        links = links.join(into_a, "a").join(into_b, "b").where("into_a <> into_b")
        links = saved(links.select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links")
        left = links.count()
    return saved(groups, "groups")


def _renamed(groups: DataFrame, joined: DataFrame) -> DataFrame:
    """``groups`` with each component replaced by the one it has joined."""
    return groups.join(joined.withColumnRenamed("node", "component"), "component", "left").select("node", F.coalesce("into", "component").alias("component"))


def _settled(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, into): the component of every node of the links (a, b)."""
    ends = [np.stack((rows["a"].to_numpy(), rows["b"].to_numpy()), 1) for rows in frames]
    if ends:
        nodes, links = np.unique(np.concatenate(ends), return_inverse=True)
        group, _ = _connected(len(nodes), links.reshape(-1, 2))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[group])], ["node", "into"])


def spanning(n: int, links: np.ndarray) -> np.ndarray:
    """Those of the links (rows of two positions below n) that first connect two groups."""
    return links[_connected(n, links)[1]]


def _connected(n: int, links: np.ndarray) -> tuple[list[int], list[int]]:
    """The group of each position below n, and which of the links first connect two groups."""
    group, kept = list(range(n)), []

    def root(a: int) -> int:
        while group[a] != a:
            group[a] = a = group[group[a]]
        return a

    for at, (a, b) in enumerate(links.tolist()):
        a, b = root(a), root(b)
        if a != b:
            group[a] = b
            kept.append(at)
    return [root(a) for a in range(n)], kept

"""Groups of near-copies: an exact join of documents by the Jaccard similarity of their word shingles.

The join works in the metric space of shingle sets, whose distance |x - y| +
|y - x| bounds the Jaccard distance of sets of known size:

1. *First regions.*  Every shingle is the pivot of a region.  A document lies
   in the regions of its rarest shingles, as many as a partner may lack, plus
   one: two documents that link then meet in at least one region.  "Rare" comes
   from counts over all documents; any fixed order would be exact.
2. *Comparison with pivots.*  In each region some documents are drawn as pivots
   and every document of the region is compared with them.  Outlines (counts
   of shingles by hash bucket) bound the overlap of a pair from above; only
   pairs within that bound have their whole sets intersected.
3. *Recursion.*  A region with more documents than pivots, whose documents are
   not yet all connected, is split again: each document goes to the region of a
   pivot near it by the distance of outlines, and the triangle inequality tells
   which boundary documents must be copied to further regions so that no link is
   lost.  These regions are compared completely, in squares of bounded size: by
   outlines first, then by the texts of documents that may still have a link.
   They only return links that connect groups.

Documents with equal shingle sets are one node throughout, so thousands of
copies cost no more than one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.components import components, spanning
from dimloom.llm.saved import saved
from dimloom.llm.words import blocks, mix, shingle_sets

SLOT_BITS = 18  # shingle counts are kept by hash slot: 2**18 numbers at any size of the corpus
OUTLINE = 128  # hash buckets of an outline
PIVOTS = 8  # documents drawn as pivots in a region
BLOCK = 1000  # documents on either side of a square
RADIUS = 3  # a pivot's region reaches this many times the largest distance of a link
FILTER_BITS = 22


def _batches(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """(rows, texts) in blocks of bounded size."""
    for rows in frames:
        at = 0
        for block in blocks(t.as_py() for t in rows["text"].cast(pa.binary())):
            yield rows.slice(at, len(block)), block
            at += len(block)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(texts: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each hash slot occur, over all documents."""

    def count(frames):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for _, block in _batches(frames):
            total += np.bincount(_slots(np.concatenate(shingle_sets(block, width))), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _described(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: doc_id, node (hash of its shingle set), n, its rarest shingles and its outline.

    An outline keeps one byte of each count.  Counts are then known modulo 256,
    and their distance around that circle is never more than the true one.
    """
    counts = texts.sparkSession.sparkContext.broadcast(slot_counts(texts, width).clip(max=(1 << 24) - 1).astype(np.uint64))

    def describe(frames):
        order = counts.value
        for rows, block in _batches(frames):
            nodes, sizes, rare, outlines = [], [], [], []
            for shingles in shingle_sets(block, width):
                n = len(shingles)
                sizes.append(n)
                nodes.append(_node(shingles))
                keep = n - -(-percent * n // 100) + 1 if n else 0
                rank = (order[_slots(shingles)] << np.uint64(40)) | (shingles >> np.uint64(24))
                rare.append((shingles[np.argpartition(rank, keep - 1)[:keep]] if keep < n else shingles).view(np.int64))
                outlines.append(np.bincount((shingles % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE).astype(np.int8))
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(outlines, pa.list_(pa.int8()))],
                ["doc_id", "node", "n", "rare", "outline"],
            )

    return texts.mapInArrow(describe, "doc_id long, node long, n long, rare array<long>, outline array<byte>")


def _node(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a whole set; None for the empty one, which links with nothing."""
    if not len(shingles):
        return None
    place = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles) * mix(place), dtype=np.uint64)])).view(np.int64)[0])


def _packed(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(node, packed) for at least the nodes of ``wanted`` (doc_id, node): one compressed text of each.

    A text takes about a quarter of the room of its shingles' hashes, so texts
    travel and the sets are made again where they are compared.

    A bitmap of hashed document ids, of fixed size, lets most tasks skip
    documents that nothing asks for; what passes by chance does no harm.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    words = wanted.select(slot.alias("slot")).groupBy((F.col("slot") / 32).cast("long").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 5), np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)

    def find(frames):
        for rows in frames:
            slots = rows["slot"].to_numpy()
            asked = pa.array((bitmap.value[slots // 32] >> (slots % 32)) & 1 == 1)
            for _, block in _batches([rows.filter(asked)]):
                nodes = [_node(s) for s in shingle_sets(block, width)]
                yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([zlib.compress(t, 1) for t in block], pa.binary())], ["node", "packed"])

    found = texts.select("text", slot.alias("slot")).mapInArrow(find, "node long, packed binary")
    return found.join(wanted.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])


def _unpacked(packed: Iterator[bytes], width: int) -> Iterator[np.ndarray]:
    """The shingle sets of compressed texts, made in blocks of bounded size."""
    for block in blocks(zlib.decompress(p) for p in packed):
        yield from shingle_sets(block, width)


def _links(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    packed = _packed(texts, nodes.select("doc_id", "node").join(asked, "node"), width)  # both joins below use one shuffle of it
    a, b = (packed.select(F.col("node").alias(x), F.col("packed").alias(f"of_{x}")) for x in "ab")

    def compare(frames):
        for rows in frames:
            ends = _unpacked((p.as_py() for pair in zip(rows["of_a"], rows["of_b"], strict=True) for p in pair), width)
            alike = [_alike(x, y, percent) for x, y in zip(ends, ends, strict=True)]
            yield rows.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long")


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Each document's near-copy group: (doc_id, n_shingles, component_id).

    ``docs`` has doc_id (long) and text; other columns are ignored.  Two
    documents link when the Jaccard similarity of their sets of ``width``-word
    shingles (A-Z lower-cased, split at ASCII white space) is at least
    ``percent`` / 100.  component_id is the smallest doc_id that links reach.

    A text shorter than ``width`` words is one shingle.  A null, empty or blank
    text has none and is alone.  Repeated rows stay repeated and share their
    group; a null doc_id stays null and takes part like any other row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = saved(_described(texts, width, percent), "described")
    nodes = saved(described.where("node is not null").select("doc_id", "node", "n", "outline").dropDuplicates(["node"]), "nodes")

    regions = saved(_first_regions(described), "regions")
    pivots = regions.where(_chosen()).select("region", F.col("node").alias("pivot"))
    pairs = regions.join(pivots, "region").where("node <> pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    pairs = saved(_apart(pairs, nodes, "a", "b").where(_within(percent)).select("a", "b", "apart"), "pairs")
    links = saved(_links(texts, nodes, _nearest(pairs), width, percent), "nearest-links")
    links = links.unionByName(saved(_links(texts, nodes, saved(_unconnected(pairs, components(links)), "pairs"), width, percent), "links"))
    groups = components(links)
    unfinished = _open_regions(regions.where(F.col("outside") > PIVOTS).select("region", "node"), groups).select("region", "node")
    split = saved(_open_regions(_split(unfinished, pivots, nodes, percent), groups), "split")
    split = saved(_with_partners(split, nodes, percent), "partners")
    if not split.isEmpty():
        packed = _packed(texts, nodes.select("doc_id", "node").join(split.select("node").distinct(), "node"), width)
        groups = components(links.unionByName(saved(_compared(split, packed, width, percent), "more-links")))

    named = described.select("doc_id", "node", "n").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def _nearest(pairs: DataFrame) -> DataFrame:
    """The pair (a, b) of each node with the partner whose outline is nearest."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("end"), "apart")
    nearest = ends.groupBy("end.node").agg(F.min(F.struct("apart", "end.other")).alias("least"))
    return nearest.select(F.least("node", "least.other").alias("a"), F.greatest("node", "least.other").alias("b")).distinct()


def _unconnected(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose nodes no link connects yet; a link between others would change no group."""
    for x in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")), x, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def _first_regions(described: DataFrame) -> DataFrame:
    """The regions of the rarest shingles, as :func:`_open_regions` gives them while no documents are connected.

    Most rare shingles occur once, so nearly all rows end here.  They are dealt
    by region once: the sizes are taken from the same two columns as the rows,
    which lets Spark use one shuffle for both.
    """
    members = described.where("node is not null").select(F.explode("rare").alias("region"), "node").repartition("region").distinct()
    sizes = members.groupBy("region").agg(F.max("node").alias("main"), (F.count("node") - 1).alias("outside")).where("outside > 0")
    return members.join(sizes, "region").select("region", "node", F.col("node").alias("component"), "main", "outside")


def _open_regions(members: DataFrame, groups: DataFrame) -> DataFrame:
    """(region, node, component, main, outside) for regions whose documents are not all connected.

    ``main`` is the component with most documents of the region, ``outside``
    the number of documents not in it: once each of those has been compared with
    the whole region, no link of the region is left to find.
    """
    named = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = named.groupBy("region", "component").agg(F.count("*").alias("n"))
    size = F.struct("n", "component")
    regions = counts.groupBy("region").agg(F.max(size).alias("largest"), F.sum("n").alias("size"))
    regions = regions.select("region", F.col("largest.component").alias("main"), (F.col("size") - F.col("largest.n")).alias("outside"))
    return named.join(regions.where("outside > 0"), "region").select("region", "node", "component", "main", "outside")


def _chosen():
    """Whether a document is a pivot of its region: about PIVOTS of those outside the main component, or all if they are fewer.

    The random order is shared by all regions, so documents that meet in many
    regions meet the same pivots there.
    """
    return (F.col("component") != F.col("main")) & ((_order("node") / 2.0**64 + 0.5) * F.col("outside") <= PIVOTS)


def _order(node: str):
    return F.xxhash64(F.lit(1), node)


def _apart(pairs: DataFrame, nodes: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with n_a, n_b and ``apart``, the distance of their outlines: at most the number of shingles that only one of them has."""
    for name, column in (("a", a), ("b", b)):
        pairs = pairs.join(nodes.select(F.col("node").alias(column), F.col("n").alias(f"n_{name}"), F.col("outline").alias(f"outline_{name}")), column)
    around = F.zip_with("outline_a", "outline_b", lambda x, y: F.lit(128) - F.abs(F.abs(x.cast("int") - y) - 128))
    apart = F.aggregate(around, F.lit(0), lambda total, x: total + x)
    return pairs.withColumn("apart", apart).drop("outline_a", "outline_b")


def _within(percent: int):
    """Whether a pair may link: sets with similarity t differ in at most (1 - t) / (1 + t) of their summed sizes."""
    return F.col("apart") * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _split(unfinished: DataFrame, pivots: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(region, node): the regions of ``unfinished`` split among their pivots, boundary documents copied.

    Let w(x) = n(x) (1 - t) / t, the most by which x and a partner differ.  y's
    home is the first pivot, in the order all regions share, within RADIUS w(y);
    without one it is what remains of its region.  By the triangle inequality a
    partner x of y is within w(x) (1 + RADIUS / t) of that home, and farther than
    w(x) (RADIUS t - 1) from every earlier pivot.  Copying x to each region that
    meets both bounds puts every linked pair together at least once, while the
    core of a dense group stays in one region, however many regions it came from.
    """
    t = percent / 100
    met = unfinished.join(pivots, "region")
    apart = _apart(met.select("node", "pivot").distinct(), nodes, "node", "pivot").drop("n_b")
    most = F.col("n_a") * ((1 - t) / t) + 1e-6
    met = met.join(apart, ["node", "pivot"]).withColumn("order", _order("pivot"))
    settled = met.where(F.col("apart") <= most * (RADIUS * t - 1)).groupBy("region", "node").agg(F.min("order").alias("last"))
    homes = met.join(settled, ["region", "node"], "left").where((F.col("apart") <= most * (1 + RADIUS / t)) & (F.col("last").isNull() | (F.col("order") <= F.col("last"))))
    rest = unfinished.join(settled, ["region", "node"], "left_anti").select(F.xxhash64("region").alias("region"), "node")
    return homes.select(F.col("pivot").alias("region"), "node").union(rest).distinct()


def _squares(regions: DataFrame) -> DataFrame:
    """``regions`` (region, node, component) dealt into squares (region, low, high) of bounded size, in which all pairs of a region meet."""
    sizes = regions.groupBy("region").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = regions.join(sizes, "region").withColumn("own", F.pmod(F.xxhash64("node"), "blocks")).withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("region", F.least("own", "facing").alias("low"), F.greatest("own", "facing").alias("high"), "node", "component")


def _with_partners(regions: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The rows (region, node, component) that may link with another group of their region.

    Outlines bound the overlap of every pair from above, so a document that is
    left out has no link to find there, and its text need not travel.
    """

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["region", "low", "high", "n"], ignore_index=True)
        sizes, group, outlines = rows["n"].to_numpy(), rows["component"].to_numpy(), np.stack(rows["outline"]).astype(np.int8)
        square = rows[["region", "low", "high"]].to_numpy()
        limits = np.flatnonzero(np.concatenate(([True], (square[1:] != square[:-1]).any(1), [True])))
        found = np.zeros(len(rows), bool)
        for start, stop in zip(limits[:-1], limits[1:], strict=True):
            ends = start + np.searchsorted(sizes[start:stop], sizes[start:stop] * 100 // percent, "right")
            for at, end in enumerate(ends, start):
                larger = slice(at + 1, end)
                apart = np.abs((outlines[larger] - outlines[at]).astype(np.int64)).sum(1)
                near = (apart * (100 + percent) <= (sizes[larger] + sizes[at]) * (100 - percent)) & (group[larger] != group[at])
                found[larger] |= near
                found[at] |= near.any()
        return rows.loc[found, ["region", "node", "component"]]

    squares = saved(_squares(regions.select("region", "node", "component")), "squares")
    bundles = squares.count() // BLOCK + 1  # most squares hold a few rows, so about BLOCK rows share a call
    placed = squares.join(nodes.select("node", "n", "outline"), "node").withColumn("bundle", F.pmod(F.xxhash64("region", "low", "high"), F.lit(bundles)))
    return placed.groupBy("bundle").applyInPandas(find, "region long, node long, component long").distinct()


def _compared(regions: DataFrame, packed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the groups of each region (region, node, component), all pairs compared by their texts."""
    placed = _squares(regions).join(packed, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(_unpacked(rows["packed"], width))
        sizes = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(rows)), sizes)
        _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = times > 1
        row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int(common.sum()), 2048):
            part = slice(*np.searchsorted(column, (start, start + 2048)))
            holds = np.zeros((len(rows), 2048), np.float32)
            holds[row[part], column[part] - start] = 1
            shared += holds @ holds.T
        group = rows["component"].to_numpy()
        a, b = np.nonzero((100 + percent) * shared.astype(np.float64) >= percent * (sizes[:, None] + sizes))
        apart = (a < b) & (group[a] != group[b])
        kept = spanning(len(rows), np.stack((a[apart], b[apart]), 1))
        nodes = rows["node"].to_numpy()
        return pd.DataFrame({"a": nodes[kept[:, 0]], "b": nodes[kept[:, 1]]})

    return placed.groupBy("region", "low", "high").applyInPandas(compare, "a long, b long")

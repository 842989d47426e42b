"""Short codes for vectors: each part of a vector becomes the number of the nearest entry of its codebook.

Codebooks are fitted by Lloyd's rounds: assign every part to its nearest entry,
then move each entry to the mean of its parts.  All arithmetic is on integers,
so results do not depend on how rows are spread over tasks.

Each task arranges its vectors in cover trees, one for each part and block of
BLOCK vectors, which are saved and serve all rounds.  A node covers the points
within its radius of its centre; its children cover them again with half that
radius, and their centres lie farther apart than that.  If an entry is nearer to
the centre than every other by more than twice the radius, it is the nearest of
all points below the node, and cumulative sums add them up at once.  Only where
that is open does the search go down to the children, and at the leaves to the
points themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

SCALE = 1024
LARGEST = 1 << 24  # greatest component after scaling whose squared distances always fit 64 bits
BLOCK = 2048
LEAF = 8

TREE = "struct<place: array<int>, points: array<int>, nodes: array<int>, radii: array<double>>"


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, nodes, radii) of a tree over the rows of ``points``.

    ``place`` orders the points so that each node's stand together, its centre
    first.  A row of ``nodes`` holds a node's first point, the point after its
    last, its first child and the child after its last (none for a leaf).
    """
    place, nodes, radii = np.arange(len(points)), [[0, len(points), 0, 0]], []
    for node in nodes:
        start, end = node[:2]
        rest = place[start:end]
        away = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1, dtype=np.float64))
        radii.append(away.max())
        if radii[-1] == 0 or end - start <= LEAF:
            continue
        groups, reach = [], radii[-1] / 2
        while len(rest):
            near = away <= reach
            groups.append(rest[near])
            rest = rest[~near]
            if len(rest):
                away = np.sqrt(((points[rest] - points[rest[0]]) ** 2).sum(axis=1, dtype=np.float64))
        place[start:end] = np.concatenate(groups)
        node[2:] = len(nodes), len(nodes) + len(groups)
        ends = start + np.cumsum([len(g) for g in groups])
        nodes.extend([int(e) - len(g), int(e), 0, 0] for g, e in zip(groups, ends, strict=True))
    return place, np.array(nodes), np.array(radii)


def _squares(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of all points to all entries; in floating point where it is exact, for speed."""
    largest = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0))
    kind = np.float64 if 4 * book.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    points, book = points.astype(kind), book.astype(kind)
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ book.T) + (book**2).sum(axis=1)


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())


def nearest_entries(points: np.ndarray, nodes: np.ndarray, radii: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, entry): runs of points, in tree order, with their nearest entry, the first of equally near ones."""
    starts, ends, entries = [], [], []
    open_nodes = np.array([0]) if len(points) else np.array([], int)
    while len(open_nodes):
        start, end, child, last = nodes[open_nodes].T
        squares = _squares(points[start], book)
        best = squares.argmin(axis=1)
        away = np.sqrt(squares)
        nearest = away[np.arange(len(best)), best]
        away[np.arange(len(best)), best] = np.inf
        sure = (radii[open_nodes] == 0) | (away.min(axis=1) > (nearest + 2 * radii[open_nodes]) * (1 + 1e-9))
        starts.append(start[sure])
        ends.append(end[sure])
        entries.append(best[sure])
        leaf = ~sure & (child == last)
        single = _spans(start[leaf], end[leaf])
        starts.append(single)
        ends.append(single + 1)
        entries.append(_squares(points[single], book).argmin(axis=1))
        inner = ~sure & (child < last)
        open_nodes = _spans(child[inner], last[inner])
    return tuple(np.concatenate(x) if x else np.array([], int) for x in (starts, ends, entries))


def _planted(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """Blocks of vectors (vec_id, label, scaled) with the cover trees of their parts."""
    tree = pa.struct([("place", pa.list_(pa.int32())), ("points", pa.list_(pa.int32())), ("nodes", pa.list_(pa.int32())), ("radii", pa.list_(pa.float64()))])

    def plant(frames: Iterator[pa.RecordBatch]):
        for frame in frames:
            for at in range(0, frame.num_rows, BLOCK):
                rows = frame.slice(at, BLOCK)
                scaled = rows["scaled"].flatten().to_numpy().reshape(rows.num_rows, parts, width)
                trees = []
                for part in range(parts):
                    place, nodes, radii = cover_tree(scaled[:, part].astype(np.int64))
                    trees.append({"place": place, "points": scaled[place, part].ravel(), "nodes": nodes.ravel(), "radii": radii})
                one = pa.array([0, rows.num_rows], pa.int32())
                whole = [pa.ListArray.from_arrays(one, rows[c]) for c in ("vec_id", "label")]
                yield pa.RecordBatch.from_arrays([*whole, pa.array([trees], pa.list_(tree))], ["vec_id", "label", "trees"])

    vec_id, label = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    return vectors.mapInArrow(plant, f"vec_id array<{vec_id}>, label array<{label}>, trees array<{TREE}>")


def _trees(frames: Iterator[pa.RecordBatch], width: int):
    """Each block's row, with its trees as (place, points, nodes, radii)."""
    for frame in frames:
        for i in range(frame.num_rows):
            trees = []
            for tree in frame["trees"][i].values:
                place, points, nodes, radii = (tree[c].values.to_numpy() for c in ("place", "points", "nodes", "radii"))
                trees.append((place, points.reshape(-1, width).astype(np.int64), nodes.reshape(-1, 4), radii))
            yield frame.slice(i, 1), trees


def vector_codes(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of ``table`` (vec_id, embedding, label), and the codebooks.

    The first result has vec_id, label, ``entries`` (for each part the number of
    its nearest codebook entry) and ``error`` (the squared distances to them,
    summed); the second is an array by part, entry and place.  Components are
    scaled by SCALE and rounded down.  Codebooks start as the parts of the first
    vectors by vec_id.  An entry without parts stays as it is.

    Left out are vectors that are null or empty, hold a null or non-finite component or
    one beyond LARGEST / SCALE, or differ in length from the first one.  Vectors
    whose length ``parts`` does not divide are filled up with zeros.  Fewer vectors than
    ``entries`` make as many entries.  An empty table has no codes and no codebooks.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST / SCALE))
    scaled = F.transform(vector, lambda x: F.floor(x * SCALE).cast("int"))
    rows = table.where((F.size("embedding") > 0) & usable).select("vec_id", "label", scaled.alias("scaled"))
    first = rows.orderBy("vec_id", "scaled").limit(entries).select("scaled").toArrow()["scaled"].to_pylist()
    length = len(first[0]) if first else parts
    width = -(-length // parts)
    if len({len(v) for v in first}) > 1:
        first = rows.where(F.size("scaled") == length).orderBy("vec_id", "scaled").limit(entries).select("scaled").toArrow()["scaled"].to_pylist()
    filled = F.concat("scaled", F.array_repeat(F.lit(0), parts * width - length))
    blocks = saved(_planted(rows.where(F.size("scaled") == length).withColumn("scaled", filled), parts, width), "vector-trees")
    books = np.array([v + [0] * (parts * width - length) for v in first], np.int64).reshape(-1, parts, width).swapaxes(0, 1)

    for _ in range(rounds if first else 0):
        books = _moved(blocks, books)
    return _coded(blocks, books), books


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(frames: Iterator[pa.RecordBatch]):
        totals = np.zeros((parts, entries, 1 + width), np.int64)
        for _, trees in _trees(frames, width):
            for part, (_, points, nodes, radii) in enumerate(trees):
                start, end, entry = nearest_entries(points, nodes, radii, books[part])
                sums = np.zeros((len(points) + 1, 1 + width), np.int64)
                np.cumsum(np.insert(points, 0, 1, axis=1), axis=0, out=sums[1:])
                np.add.at(totals[part], entry, sums[end] - sums[start])
        part, entry = np.nonzero(totals[:, :, 0])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, totals[part, entry].T)], names)

    sums = ["n", *(f"sum_{i}" for i in range(width))]
    names = ["part", "entry", *sums]
    totals = blocks.mapInArrow(add_up, ", ".join(f"{c} long" for c in names)).groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in sums))
    part, entry, n, *sums = (c.to_numpy() for c in totals.toArrow().columns)
    books = books.copy()
    books[part, entry] = np.stack(sums, 1) // n[:, None]
    return books


def _coded(blocks: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, entries, error) of every vector."""
    parts, _, width = books.shape

    def code(frames: Iterator[pa.RecordBatch]):
        for row, trees in _trees(frames, width):
            codes, errors = np.zeros((len(row["vec_id"][0]), parts), np.int32), 0
            for part, (place, points, nodes, radii) in enumerate(trees):
                start, end, entry = nearest_entries(points, nodes, radii, books[part])
                codes[place[_spans(start, end)], part] = np.repeat(entry, end - start)
                back = np.empty_like(points)
                back[place] = points
                errors += ((back - books[part][codes[:, part]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([row["vec_id"].flatten(), row["label"].flatten(), pa.array(list(codes), pa.list_(pa.int32())), pa.array(errors)], ["vec_id", "label", "entries", "error"])

    vec_id, label = (blocks.schema[c].dataType.elementType.simpleString() for c in ("vec_id", "label"))
    return blocks.mapInArrow(code, f"vec_id {vec_id}, label {label}, entries array<int>, error long")


def code_digests(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """vec_id, code (two hex digits for each part), error, label_error and codebooks_sha256 for each coded vector.

    label_error adds up the errors of all vectors with the same label, nulls together.
    """
    codes, books = vector_codes(table, parts, entries, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = saved(codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Vector codes against Lloyd's rounds over all distances."""

import numpy as np
import pytest

from dimloom.llm.vector_codes import cover_tree, nearest_entries, vector_codes

TYPES = "vec_id long, embedding array<float>, label string, scaled string"


def plain_codes(vectors, parts, entries, rounds):
    scaled = np.floor(1024 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), parts, -1)
    books = scaled[:entries].copy()
    for last in [False] * rounds + [True]:
        away = ((scaled[:, None] - books[None]) ** 2).sum(axis=-1)  # by vector, entry and part
        nearest = away.argmin(axis=1)
        if last:
            return nearest, away.min(axis=1).sum(axis=1), books.swapaxes(0, 1)
        for part in range(parts):
            for entry in set(nearest[:, part]):
                mine = scaled[nearest[:, part] == entry, part]
                books[entry, part] = mine.sum(axis=0) // len(mine)


@pytest.mark.parametrize("entries", [3, 40])
def test_codes_equal_plain_rounds(spark, entries):
    random = np.random.default_rng(1)
    vectors = np.concatenate((random.normal(size=(150, 8)), np.repeat(random.normal(size=(2, 8)), 40, axis=0), random.normal(size=(5, 8)) * 1000)).astype(np.float32)
    rows = [(i, v.tolist(), None, "other") for i, v in enumerate(vectors)]
    odd = [(-1, None, "a", ""), (-2, [], "a", ""), (-3, [1.0] * 7 + [float("nan")], "a", ""), (-4, [1.0] * 7 + [None], "a", ""), (900, [1.0, 2.0], "a", ""), (901, [1e9] * 8, "a", "")]
    codes, books = vector_codes(spark.createDataFrame(rows + odd, TYPES).repartition(3), parts=2, entries=entries)
    nearest, errors, wanted = plain_codes(vectors, 2, entries, 4)
    found = {r.vec_id: (r.entries, r.error) for r in codes.collect()}
    assert (books == wanted).all()
    assert found == {i: (nearest[i].tolist(), errors[i]) for i in range(len(vectors))}


def test_length_that_parts_do_not_divide_and_empty_table(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25, -0.001], "a", ""), (1, [0.5, 0.25, -0.001], "a", "")], TYPES)
    codes, books = vector_codes(table, parts=2)
    assert books.tolist() == [[[512, 256]] * 2, [[-2, 0]] * 2]
    assert [(r.entries, r.error) for r in codes.collect()] == [([0, 0], 0)] * 2
    assert vector_codes(table.limit(0))[0].count() == 0


def test_whole_subtrees_are_assigned_at_once():
    centres = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    points = np.repeat(centres, 500, axis=0) + np.random.default_rng(2).integers(0, 50, (1500, 2))
    place, nodes, radii = cover_tree(points)
    start, end, entry = nearest_entries(points[place], nodes, radii, centres)
    assert len(start) < 30 and (end - start).sum() == 1500
    for a, b, e in zip(start, end, entry, strict=True):
        assert set(place[a:b] // 500) == {e}

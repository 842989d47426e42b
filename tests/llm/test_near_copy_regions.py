"""Squares of a region: the outline filter keeps every document that has a link to find."""

import numpy as np

from dimloom.llm import near_copies


def test_outline_filter_keeps_all_documents_with_links(spark):
    rng = np.random.default_rng(5)
    nodes, sets = [], []
    for family in range(12):
        base = rng.integers(0, 1 << 40, 40 + 30 * family)
        for copy in range(4):
            changed = base.copy()
            changed[: copy * len(base) // 20] = rng.integers(0, 1 << 40, copy * len(base) // 20)
            sets.append(set(changed.tolist()))
    for node, shingles in enumerate(sets):
        outline = np.bincount([s % near_copies.OUTLINE for s in shingles], minlength=near_copies.OUTLINE)
        nodes.append((node, len(shingles), outline.tolist()))
    regions = [(node % 2, node, node // 8) for node in range(len(sets))] + [(7, node, node) for node in range(len(sets))]

    found = near_copies._with_partners(
        spark.createDataFrame(regions, "region long, node long, component long"),
        spark.createDataFrame(nodes, "node long, n long, outline array<int>"),
        80,
    )
    found = {tuple(row) for row in found.collect()}

    linked = {
        x
        for x in regions
        for y in regions
        if x[0] == y[0] and x[2] != y[2] and 100 * len(sets[x[1]] & sets[y[1]]) >= 80 * len(sets[x[1]] | sets[y[1]])
    }
    assert linked and linked <= found <= set(regions)
    assert not {row for row in found if row[0] != 7}  # elsewhere only documents of one group are alike


def test_outline_filter_of_no_regions_is_empty(spark):
    regions = spark.createDataFrame([], "region long, node long, component long")
    nodes = spark.createDataFrame([], "node long, n long, outline array<int>")
    assert near_copies._with_partners(regions, nodes, 80).isEmpty()

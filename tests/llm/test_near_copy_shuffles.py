"""Near copies: little is shuffled, and groups stay exact."""

from pyspark.sql import functions as F

from dimloom.llm import components, near_copies


def test_rare_shingles_are_dealt_by_region_once(spark):
    rows = [(1, [5, 6]), (1, [5, 6]), (2, [6, 7]), (3, [8]), (None, [])]
    regions = near_copies._first_regions(spark.createDataFrame(rows, "node long, rare array<long>"))
    assert sorted(map(tuple, regions.collect())) == [(6, 1, 1, 2, 1), (6, 2, 2, 2, 1)]
    plan = regions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1


def test_outlines_of_long_texts_take_a_byte_a_bucket(spark):
    """Counts beyond a byte go around; the distance stays a lower bound."""
    nodes = spark.createDataFrame([(1, 900, [300 - 256, 0, -128]), (2, 900, [290 - 256, 5, 127])], "node long, n long, outline array<byte>")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    assert near_copies._apart(pairs, nodes, "a", "b").first().apart == 10 + 5 + 1


def test_components_of_long_chains_and_rings(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000 + i, 1000 + (i + 1) % 50) for i in range(50)] + [(7000, 7000), (None, 3)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).groupBy("component").agg(F.min("node"), F.count("*"))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(0, 301), (1000, 50), (7000, 1)]

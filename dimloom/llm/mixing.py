"""Sampling of documents so that sources, languages and topics meet target shares of the tokens.

Token totals of every (source, language, topic) cell are raked by iterative
proportional fitting: cells are scaled to the source targets, then to the
language targets, then to the topic targets, until all three hold.  A document
is drawn with its cell's scaled over present tokens.  The sample is as large as
the targets allow while cells that lack tokens for their share, which are drawn
whole, make up at most SHORT of the mixture.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

ROUNDS = 15
CELL = ["source", "lang", "topic"]
SHORT = 0.01  # share of the mixture that may lie in cells with too few tokens for it
STEPS = 64  # groups of cells for each doubling of the ratio of wanted to present tokens
SEED = 11


def form_topic(text: Column) -> Column:
    """A coarse topic by form: table, settings, list or prose."""
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    bars = F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))
    equals = F.length(text) - F.length(F.replace(text, F.lit("="), F.lit("")))
    return F.when(bars >= 2 * lines, "table").when(equals >= lines, "settings").when(F.length(text) < 80 * lines, "list").otherwise("prose")


def word_tokens(text: Column) -> Column:
    """An estimate of a text's tokens: four bytes each, one at least."""
    return F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("long")


def raked(cells: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, rounds: int = ROUNDS) -> DataFrame:
    """``cells`` (source, lang, topic, tokens) with ``weight``, the share of tokens each should have.

    ``targets`` gives shares for the values of a column; values it omits, and
    columns without targets, keep their present share.
    There is one row for each combination that occurs, a small table, which is
    therefore raked in one partition.
    """
    cells = saved(cells.coalesce(1), "cells").coalesce(1)
    everything = Window.partitionBy(F.lit(0))
    cells = cells.withColumn("weight", F.col("tokens") / F.sum("tokens").over(everything))
    for column in CELL:
        same = Window.partitionBy(column)
        given = (targets or {}).get(column) or {}
        wanted = F.sum("weight").over(same)
        if given:
            listed = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
            wanted = F.coalesce(listed[F.col(column)].cast("double"), wanted)
        cells = cells.withColumn("wanted", wanted).withColumn("n", F.count("*").over(same))
        cells = cells.withColumn(f"to_{column}", F.col("wanted") / F.sum(F.col("wanted") / F.col("n")).over(everything)).drop("wanted", "n")
    cells = saved(cells, "raking")
    for turn in range(rounds):
        cells = cells.coalesce(1)
        for column in CELL:
            here = F.sum("weight").over(Window.partitionBy(column))
            cells = cells.withColumn("weight", F.when(here > 0, F.col("weight") * F.col(f"to_{column}") / here).otherwise(0.0))
        if turn % 5 == 4:
            cells = saved(cells, "raking")
    return cells.drop(*[f"to_{c}" for c in CELL])


def whole_ratio(cells: DataFrame) -> float:
    """The ratio of wanted to present tokens from which on a cell of :func:`raked` is drawn whole.

    Cells are grouped by their ratio, so what is collected does not grow with them.
    """
    ratio = F.col("weight") / F.col("tokens")
    groups = cells.where("weight > 0").groupBy(F.round(F.log2(ratio) * STEPS).alias("step")).agg(F.sum("weight").alias("weight"), F.max(ratio).alias("ratio"))
    above = 0.0
    for group in sorted(groups.collect(), key=lambda g: -g.step):
        above += group.weight
        if above > SHORT:
            return group.ratio
    return 1.0


def drawn(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, topic: Column | None = None, seed: int = SEED) -> DataFrame:
    """Every document's calibrated probability and whether it is drawn.

    ``docs`` has doc_id, text, source and lang.  Returns doc_id, text_key,
    source, lang, topic, tokens, probability and sampled.  A null source,
    language or text counts as an empty one.  The draw hashes doc_id, text and
    seed, so it is the same on every run, and repeated rows share their fate.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        (form_topic(text) if topic is None else F.coalesce(topic, F.lit(""))).alias("topic"),
        word_tokens(text).alias("tokens"),
    )
    rows = saved(rows, "rows")
    cells = raked(rows.groupBy(*CELL).agg(F.sum("tokens").alias("tokens")), targets)
    part = F.col("weight") / F.col("tokens") / whole_ratio(cells)
    # Rounding in the raking must not leave out documents of a cell that is drawn whole.
    cells = saved(cells.select(*CELL, F.when(part > 1 - 1e-9, 1.0).otherwise(part).alias("probability")), "probabilities")
    chance = F.xxhash64(F.lit(seed), "doc_id", "text_key") / 2.0**64 + 0.5
    return rows.join(cells, CELL).withColumn("sampled", (F.col("probability") == 1) | (chance < F.col("probability")))


def mixed(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`drawn` samples, with all their columns."""
    chosen = drawn(docs, targets).where("sampled").select(F.col("doc_id").alias("_chosen"), F.col("text_key").alias("_key")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_chosen")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    return docs.join(chosen, same, "left_semi")

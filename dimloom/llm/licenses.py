"""License notices in texts: fixed phrases, and text blocks that contain most words of a notice.

Blocks are sentences, lines, and windows of words over the lines of a wrapped sentence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

# License phrases, word by word, and the label each one gives.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Notices whose words, if a block holds enough of them, give a label: label,
# notice, words that must be among them, and words of other licenses that rule the label out.
NOTICES = [
    ("mit", "released under the mit license", "mit license", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission granted software documentation", ""),
    ("apache-2", "licensed under the apache license version 2 0", "apache license 2", ""),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", ""),
    ("cc-by-nc", "licensed under the creative commons attribution noncommercial license", "creative commons noncommercial", ""),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu license 3", "lesser library affero"),
    ("gpl-3", "free software redistribute it and or modify it under the terms of the gnu general public license", "redistribute gnu license", "lesser library affero 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution source binary permitted", ""),
]
CONTAINED = 0.8  # share of a notice's distinct words that a block must hold
SPAN = 28  # words over which a notice may be wrapped: the longest has 22, and others may stand between them

_OTHER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # what separates lower-cased words
_BLOCK_END = r"\n|[.!?]\s"
_PARAGRAPH_END = r"\n[ \t\r#*/;-]*\n|[.!?]\s"  # a line of comment signs is as good as a blank one


def _lower(text: Column) -> Column:
    """A-Z lower-cased; the two other letters whose lower case has an ASCII letter are kept out of it."""
    return F.lower(F.replace(F.replace(text, F.lit("K"), F.lit("ß")), F.lit("İ"), F.lit("ß")))


def _wrapped(text: Column) -> Column:
    """Words of sentences that run over several lines, in overlapping windows: any SPAN words in a row share one."""
    several = F.filter(F.split(text, _PARAGRAPH_END), lambda part: F.contains(part, F.lit("\n")))

    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SPAN, F.lit(1)), F.lit(SPAN))
        return F.transform(starts, lambda at: F.slice(words, at, 2 * SPAN))

    return F.flatten(F.transform(F.transform(several, lambda part: F.split(part, _OTHER)), windows))


def _described(docs: DataFrame, contained: float) -> DataFrame:
    """(doc_id, text_key, n_words, places, blocks) from one reading of the texts.

    places has a struct (label, n, first, last) for each phrase found; blocks has
    the notice words of every text block that holds enough of them for any notice.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    text = text.select("doc_id", F.xxhash64("text").alias("text_key"), _lower(F.col("text")).alias("text"))
    text = text.withColumn("words", F.concat(F.lit("  "), F.trim(F.regexp_replace("text", _OTHER, "  ")), F.lit("  ")))

    def before(part: Column) -> Column:
        """Words in a part of ``words`` that begins or ends between two words."""
        return F.size(F.filter(F.split(part, " +"), lambda w: w != "")).cast("long")

    places = []
    for phrase, label in PHRASES.items():
        words = phrase.split()
        spelled = " " + "  ".join(words) + " "
        n = ((F.length("words") - F.length(F.replace("words", F.lit(spelled), F.lit("")))) / len(spelled)).cast("long")
        last = before(F.col("words")) - before(F.substring_index("words", spelled, -1)) - len(words)
        place = F.struct(F.lit(label).alias("label"), n.alias("n"), before(F.substring_index("words", spelled, 1)).alias("first"), last.alias("last"))
        places.append(F.when(F.contains("words", F.lit(spelled)), place))

    listed = F.array(*[F.lit(w) for w in sorted({w for _, notice, _, others in NOTICES for w in f"{notice} {others}".split()})])
    fewest = min(math.ceil(contained * len(set(notice.split()))) for _, notice, _, _ in NOTICES)
    blocks = F.concat(F.transform(F.split("text", _BLOCK_END), lambda block: F.split(block, _OTHER)), _wrapped(F.col("text")))
    held = F.transform(blocks, lambda words: F.array_intersect(words, listed))
    gaps = F.length("words") - F.length(F.replace("words", F.lit("  "), F.lit(" ")))  # one beside each word, and one more
    return text.select(
        "doc_id",
        "text_key",
        F.when(F.trim("words") == "", 0).otherwise(gaps - 1).cast("long").alias("n_words"),
        F.array_compact(F.array(*places)).alias("places"),
        F.filter(held, lambda words: F.size(words) >= fewest).alias("blocks"),
    )


def _notice_blocks(described: DataFrame, contained: float) -> DataFrame:
    """(text_key, label, score) for every text block that holds at least ``contained`` of a notice's words.

    An exact set-similarity join.  The words of each notice are ordered by how
    many blocks of the whole corpus hold them, rarest first.  A block that
    holds k of a notice's n words must hold one of its first n - k + 1, and have
    k notice words at all; only blocks that do are compared word by word.
    A block must also hold the notice's telling words, and none of other licenses.
    """
    spark = described.sparkSession
    blocks = described.select("text_key", F.explode("blocks").alias("words"))
    counts = blocks.select(F.explode("words").alias("word")).groupBy("word").count()
    rows = [(i, label, telling.split(), others.split(), word) for i, (label, notice, telling, others) in enumerate(NOTICES) for word in sorted(set(notice.split()))]
    notices = spark.createDataFrame(rows, "notice int, label string, telling array<string>, others array<string>, word string")
    ranked = notices.join(counts, "word", "left").groupBy("notice", "label", "telling", "others").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word"))).alias("ranked"))
    ranked = ranked.select("label", "telling", "others", F.col("ranked.word").alias("notice"), F.ceil(F.size("ranked") * F.lit(contained)).cast("int").alias("least"))
    starts = ranked.select("*", F.posexplode("notice").alias("place", "word")).where("place <= size(notice) - least")

    met = blocks.withColumn("word", F.explode("words")).join(F.broadcast(starts), "word")  # at most one row for each word of NOTICES
    met = met.where("size(words) >= least and size(notice) - place >= least")
    met = met.where((F.size(F.array_except("telling", "words")) == 0) & ~F.arrays_overlap("others", "words"))
    shared = F.size(F.array_intersect("words", "notice"))
    return met.where(shared >= F.col("least")).groupBy("text_key", "label").agg(F.max(shared / F.size("notice")).alias("score"))


def license_notices(docs: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """Labels of every document: (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    n_base counts the places of PHRASES, first_word and last_word are the
    smallest and largest word index where one starts (null without any).
    labels adds those of NOTICES; score is 1 with a phrase, else the largest
    share of a notice that one block holds, 0 if none holds enough.  A null text is empty.
    """
    described = saved(_described(docs, contained), "described")
    notices = _notice_blocks(described, contained).groupBy("text_key").agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    joined = described.join(notices, "text_key", "left")

    def spelled(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = F.col("places.label")
    return joined.select(
        "doc_id",
        "n_words",
        F.aggregate("places", F.lit(0).cast("long"), lambda total, p: total + p["n"]).alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.last").alias("last_word"),
        spelled(base).alias("base_labels"),
        spelled(F.concat(base, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )

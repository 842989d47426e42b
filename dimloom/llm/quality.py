"""Quality rules: counts that reject plain junk, and a likelihood ratio against trusted text.

Words and word pairs are hashed into FEATURES slots.  One set of slot counts is
taken over all documents, another over one half of the trusted ones; a
document's score is the mean log ratio of the two distributions over its words
and pairs.  The other half, which scores as any unseen clean text does, sets a
threshold for each language: halfway between its lowest trusted documents and
the highest of those labelled poor, but never above the former.  Both ends are
measured from the language's median score and blended with those of all
languages, the more so the fewer labels a language has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.llm.saved import saved
from dimloom.llm.words import blocks, mix, word_hashes

FEATURE_BITS = 18
TRUSTED = 20_000  # labelled documents the trusted distribution is fitted on, at most
SMOOTHING = 0.5
TAIL = 0.001  # share of labelled documents left out at the ends of the scores that the threshold lies between
SHARED_LABELS = 50  # labelled documents that the ends of all languages together count for beside a language's own
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words in repeated three-word windows
SYMBOLS = b"#*$%&|<>"

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _features(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and of all pairs inside a text, and the text each belongs to."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:-1] == text[1:]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
    slots = np.concatenate((words, pairs)) >> np.uint64(64 - FEATURE_BITS)
    return slots.astype(np.int64), np.concatenate((text, text[:-1][inside]))


def _texts(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for rows in frames:
        at = 0
        for block in blocks(t.as_py() for t in rows["text"].cast(pa.binary())):
            yield rows.slice(at, len(block)), block
            at += len(block)


def slot_ratios(docs: DataFrame, trusted: list[int]) -> np.ndarray:
    """Per slot, the log of its share in trusted documents over its share in all documents."""
    size = 1 << FEATURE_BITS
    chosen = docs.sparkSession.sparkContext.broadcast(np.array(sorted(trusted), np.int64))

    def count(frames):
        total = np.zeros((2, size), np.int64)
        for rows, block in _texts(frames):
            slots, text = _features(*word_hashes(block))
            good = np.isin(rows["doc_id"].to_numpy(zero_copy_only=False), chosen.value)
            total[0] += np.bincount(slots, minlength=size)
            total[1] += np.bincount(slots[good[text]], minlength=size)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], ["slot", "n", "good"])

    rows = docs.mapInArrow(count, "slot long, n long, good long").groupBy("slot").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).toArrow()
    total = np.full((2, size), SMOOTHING)
    at = rows["slot"].to_numpy()
    total[0][at] += rows["n"].to_numpy()
    total[1][at] += rows["good"].to_numpy()
    share = total / total.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def _measures(block: list[bytes], ratios: np.ndarray) -> list[np.ndarray]:
    """Per text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score."""
    exact, first = word_hashes(block, lower=False)
    n_words = np.diff(first)
    data = np.frombuffer(b" ".join(block) + b" ", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in block])

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)[ends - 1])))

    duplicates = []
    for text in block:
        seen, repeats = set(), 0
        for line in text.split(b"\n"):
            if line in seen:
                repeats += 1
            elif line.strip(b" \t\x0b\x0c\r"):
                seen.add(line)
        duplicates.append(repeats)

    text = np.repeat(np.arange(len(block)), n_words)
    repeated = np.zeros(len(exact) + 2, bool)
    if len(exact) > 2:
        windows = mix(mix(exact[:-2] * np.uint64(5) + exact[1:-1]) * np.uint64(3) + exact[2:] + text[2:].astype(np.uint64))
        at = np.flatnonzero(text[:-2] == text[2:])
        _, which, times = np.unique(windows[at], return_inverse=True, return_counts=True)
        again = at[times[which] > 1]
        repeated[again] = repeated[again + 1] = repeated[again + 2] = True
    n_repeats = np.bincount(text[repeated[: len(exact)]], minlength=len(block))

    slots, owner = _features(*word_hashes(block))
    sums = np.bincount(owner, ratios[slots], minlength=len(block))
    score = sums / np.maximum(np.bincount(owner, minlength=len(block)), 1)
    return [n_words, per_text(_STARTS_CHARACTER[data] & ~_SPACE[data]), per_text(_SYMBOL[data]), np.array(duplicates), n_repeats, score]


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's measures and verdict.

    ``docs`` has doc_id, text and, if languages differ, lang, ``labels`` doc_id,
    quality and toxic; other columns are ignored.  Trusted documents are labelled
    quality 1 and not toxic; the ratio is fitted on at most TRUSTED of them.  Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines with a word, equal to an earlier
    line), n_repeat_words (words in three-word windows found twice or more),
    base_failed, kept and score.  A null or empty text has no words and fails.
    Without any trusted document only the counts decide.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("")) if "lang" in docs.columns else F.lit("")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), lang.alias("lang"))
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    fitted = F.xxhash64(F.lit("fitted"), "doc_id") % 2 == 0
    trusted = [r[0] for r in good.where(fitted).orderBy(F.xxhash64("doc_id")).limit(TRUSTED).collect()]
    ratios = docs.sparkSession.sparkContext.broadcast(slot_ratios(docs, trusted) if trusted else np.zeros(1 << FEATURE_BITS))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(frames):
        for rows, block in _texts(frames):
            *counts, score = _measures(block, ratios.value)
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["lang"], *(pa.array(c.astype(np.int64)) for c in counts), pa.array(score)], ["doc_id", "lang", *names, "score"])

    measured = saved(docs.mapInArrow(measure, f"doc_id long, lang string, {', '.join(f'{n} long' for n in names)}, score double"), "measured")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    poor = labels.where("quality = 0").select(F.col("doc_id").cast("long")).distinct()
    known = good.where(~fitted).withColumn("good", F.lit(True)).unionByName(poor.withColumn("good", F.lit(False)))
    scored = measured.where(~failed)
    middles = saved(scored.groupBy("lang").agg(F.percentile_approx("score", 0.5, 10_000).alias("middle")), "middles")
    apart = F.col("score") - F.col("middle")
    ends = [
        F.count_if("good").alias("n_good"),
        F.count_if(~F.col("good")).alias("n_poor"),
        F.percentile_approx(F.when(F.col("good"), apart), TAIL, 100_000).alias("low"),
        F.percentile_approx(F.when(~F.col("good"), apart), 1 - TAIL, 100_000).alias("high"),
    ]
    labelled = saved(scored.join(known, "doc_id").join(F.broadcast(middles), "lang").select("lang", "score", "middle", "good"), "labelled")
    common = labelled.agg(*ends).first()

    def blended(end: str, n: str) -> Column:
        shared = F.lit(common[end]).cast("double")
        return F.coalesce((F.col(n) * F.col(end) + SHARED_LABELS * shared) / (F.col(n) + SHARED_LABELS), shared)

    low, high = blended("low", "n_good"), blended("high", "n_poor")
    # Few labelled documents do not show how low clean text can score.
    lowest = low - 1 / max(common.n_good, 1) ** 0.5
    least = saved(middles.join(labelled.groupBy("lang").agg(*ends), "lang", "left").select("lang", (F.col("middle") + F.least(lowest, (low + high) / 2)).alias("least")), "thresholds")
    kept = ~failed & (F.col("least").isNull() | (F.col("score") >= F.col("least")))
    return measured.join(F.broadcast(least), "lang", "left").select("doc_id", *names, "score", "base_failed", kept.alias("kept"))

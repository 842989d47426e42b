"""Repair of conversations whose turns are missing, repeated, empty, cut short or out of turn.

A repaired conversation may open with the system and then alternates between
user and assistant, ending with the assistant.  Every row is kept, given the
other role or deleted, and empty turns may be inserted; the cheapest edits win.

Only a row's role and fault bear on the choice, so a conversation is a string of
few different letters.  Re-Pair names the pairs of letters that are frequent in the
whole table, again and again.  Each name stands for a stretch of turns, whose
effect is worked out once for all conversations that hold it: a table of the
cheapest edits that lead from any role before the stretch to any role after it.
Such tables combine like matrices, with the least sum in place of the sum of products,
so a long conversation is put together from the tables of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.llm.saved import saved

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_COST = 3  # for a row that stays though its text is cut short

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
MUST_GO = "-"  # letter of a blank or repeated row; others have their role's initial, a capital if cut short
OTHER = "x"
SEGMENT_BITS = 12  # rows of a conversation that one group holds, as a power of two
PAIR_ROUNDS = 6  # limits the work of naming pairs; results do not depend on it
FIRST_NAME = 0xE000
BATCH_ROWS = 1000

# What stands so far: nothing, a system turn, a user turn, or an assistant turn.  Which role may follow, and what stands then.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)

Edits = tuple[int, str]  # cost, and the initials of the edits
Table = tuple[tuple[Edits | None, ...], ...]


def combined(left: Table, right: Table) -> Table:
    """The cheapest edits over two stretches in a row; of equally cheap ones the first in ASCII order.

    Equally cheap edits of the same rows never begin with one another (an insertion
    more would cost more), so the best whole consists of best parts.
    """
    columns = tuple(zip(*right, strict=True))
    return tuple(tuple(min(((a[0] + b[0], a[1] + b[1]) for a, b in zip(row, column, strict=True) if a and b), default=None) for column in columns) for row in left)


def _table(edits: dict[tuple[int, int], list[Edits]]) -> Table:
    return tuple(tuple(min(edits.get((i, j), []), default=None) for j in range(4)) for i in range(4))


def _insertions() -> Table:
    one = {(i, j): [(COSTS[INSERT], INSERT)] for i in range(4) for role, j in NEXT[i].items() if role != "s"}
    none_or_one = _table({(i, i): [(0, "")] for i in range(4)} | one)
    return combined(none_or_one, none_or_one)


INSERTIONS = _insertions()


def letter_table(letter: str) -> Table:
    """The edits of one row, after any insertions before it."""
    role, more = letter.lower(), CUT_COST if letter.isupper() else 0
    edits = {(i, i): [(COSTS[DELETE], DELETE)] for i in range(4)}
    if letter != MUST_GO:
        for i in range(4):
            for new, j in NEXT[i].items():
                if new == role:
                    edits.setdefault((i, j), []).append((COSTS[KEEP] + more, KEEP))
                elif new != "s":
                    edits.setdefault((i, j), []).append((COSTS[REROLE] + more, REROLE))
    return combined(INSERTIONS, _table(edits))


def frequent_pairs(strings: DataFrame) -> list[tuple[str, str]]:
    """(pair, name) in the order in which Re-Pair replaces them in ``strings`` (letters, n).

    Each round counts all pairs of neighbours and names the most frequent ones that
    share no letter, so that the replacements of a round do not disturb each other.
    """
    rules = []
    for _ in range(PAIR_ROUNDS):
        strings = saved(strings, "letters")
        pairs = F.explode(F.expr("transform(sequence(1, length(letters) - 1), i -> substr(letters, i, 2))")).alias("pair")
        counts = strings.where(F.length("letters") > 1).select("n", pairs).groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").toArrow()
        used, new = set(), []
        for _, pair in sorted(zip(counts["n"].to_pylist(), counts["pair"].to_pylist(), strict=True), key=lambda x: (-x[0], x[1])):
            if used.isdisjoint(pair):
                used.update(pair)
                new.append((pair, chr(FIRST_NAME + len(rules) + len(new))))
        if not new:
            break
        rules += new
        strings = strings.select("n", shortened("letters", new).alias("letters"))
    return rules


def shortened(letters: str, rules: list[tuple[str, str]]) -> F.Column:
    """The column ``letters`` with every pair of ``rules`` replaced by its name."""
    column = F.col(letters)
    for pair, name in rules:
        column = F.replace(column, F.lit(pair), F.lit(name))
    return column


def name_tables(rules: list[tuple[str, str]]) -> dict[str, Table]:
    """The table of every letter and name, each name's from those of its pair."""
    tables = {x: letter_table(x) for x in (MUST_GO, *"suaxSUAX")}
    for (left, right), name in rules:
        tables[name] = combined(tables[left], tables[right])
    return tables


def cheapest(letters: str, tables: dict[str, Table]) -> Edits:
    """The cheapest edits of a whole conversation."""
    parts = [tables[x] for x in letters] + [INSERTIONS]
    while len(parts) > 1:
        parts = [combined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return min(parts[0][0][j] for j in COMPLETE if parts[0][0][j])


def _in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which grows by conversation and turn, and what the choice of edits needs of each row."""
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    body = F.rtrim("text", F.lit(SPACE))
    initial = F.substr("role", F.lit(1), F.lit(1))
    turns = turns.withColumns({
        "initial": F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER),
        "blank": body == "",
        "cut": ~F.substr(body, F.lit(-1)).isin(*SENTENCE_ENDS),
        "same": F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")),
    })
    return saved(turns.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns-in-order")


def _faults(ordered: DataFrame) -> DataFrame:
    """One row per conversation: its letters, shortened by names in ``rules`` later, its initials and counts of faults."""
    rows = ordered.select("conv_id", "place", "initial", "blank", "cut", "same")
    firsts = rows.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = firsts.select(F.col("conv_id").alias("of"), F.col("same").alias("as"), "first")
    rows = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("same") == F.col("as")), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(F.col("cut"), "truncated")
    rows = rows.withColumn("fault", F.coalesce(fault, F.lit("")))
    letter = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    listed = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"), "initial")))
    counts = [F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")]
    segments = rows.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(listed.alias("rows"), *counts)
    joined = (F.array_join(f"rows.{c}", "").alias(a) for c, a in (("letter", "letters"), ("initial", "initials")))
    return saved(segments.select("conv_id", "segment", *joined, "blank", "duplicate", "truncated"), "turn-letters")


def chosen_edits(ordered: DataFrame) -> DataFrame:
    """conv_id, the counts blank, duplicate, truncated and illegal, cost and audit (the edits' initials) of each conversation."""
    segments = _faults(ordered)
    rules = frequent_pairs(segments.groupBy("letters").agg(F.count("*").alias("n")))
    tables = ordered.sparkSession.sparkContext.broadcast(name_tables(rules))
    parts = F.array_sort(F.collect_list(F.struct("segment", shortened("letters", rules).alias("letters"), "initials")))
    chats = segments.groupBy("conv_id").agg(parts.alias("parts"), *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")))
    chats = chats.select("conv_id", "blank", "duplicate", "truncated", *(F.array_join(f"parts.{c}", "").alias(c) for c in ("letters", "initials")))

    def choose(frames: Iterator[pa.RecordBatch]):
        edits = lru_cache(1 << 14)(lambda letters: cheapest(letters, tables.value))
        illegal = lru_cache(1 << 14)(lambda initials: sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials)))
        for frame in frames:
            costs, audits = zip(*map(edits, frame["letters"].to_pylist()), strict=True) if frame.num_rows else ((), ())
            found = [pa.array(map(illegal, frame["initials"].to_pylist()), pa.int64()), pa.array(costs, pa.int64()), pa.array(audits, pa.string())]
            yield pa.RecordBatch.from_arrays([*frame.columns[:4], *found], [*frame.schema.names[:4], "illegal", "cost", "audit"])

    types = chats.schema["conv_id"].dataType.simpleString()
    return saved(chats.mapInArrow(choose, f"conv_id {types}, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "chosen-edits")


def _repaired(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, edit, role, text) of every turn after repair.  Before a conversation's first row comes one with its audit as text."""
    rows = (row for frame in frames for row in zip(*(frame[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True))
    for conv_id, turns in groupby(rows, itemgetter(0)):
        last = ""
        for edit in next(turns)[2]:
            role, text = ("", "") if edit == INSERT else next(turns)[1:]
            if edit == DELETE:
                continue
            if edit in (INSERT, REROLE):
                role = "assistant" if last == "u" else "user"
            last = role[0]
            yield conv_id, edit, role, text


def _with_audits(ordered: DataFrame, chosen: DataFrame) -> DataFrame:
    """All rows, each conversation's together and in order after one with its audit; read as a stream, so none is held whole."""
    audits = chosen.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audits.unionByName(ordered.select("conv_id", "place", "role", "text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def _digest(turns: Iterator[tuple]) -> str:
    total = sha256()
    for i, (_, _, role, text) in enumerate(turns):
        total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
    return total.hexdigest()


def repaired_chats(turns: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, turn, edit, role, text) of ``turns`` (conv_id, turn, role, text).

    ``turn`` counts from 0 and ``edit`` is KEEP, REROLE or INSERT.  Rows are taken by
    turn (null first), then role and text; rows without conv_id are one
    conversation, and a null role or text is empty.  Blank and repeated rows always go.
    """
    ordered = _in_order(turns)

    def repair(frames: Iterator[pa.RecordBatch]):
        for some in batched(((turn, *row) for _, rows in groupby(_repaired(frames), itemgetter(0)) for turn, row in enumerate(rows)), BATCH_ROWS):
            turn, conv_id, edit, role, text = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(conv_id, key), pa.array(turn, pa.int64()), *map(pa.array, (edit, role, text))], ["conv_id", "turn", "edit", "role", "text"])

    key = ordered.select("conv_id").limit(0).toArrow().schema[0].type
    return _with_audits(ordered, chosen_edits(ordered)).mapInArrow(repair, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, turn long, edit string, role string, text string")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``: faults found in ``turns``, the edits and their cost, and a digest.

    gaps counts turn numbers missing between the first and the last, illegal the
    neighbours whose roles may not follow each other, both before repair.
    repaired_sha256 is taken over ``role:text`` of the repaired turns, joined by
    newlines.  A conversation without rows has zeros, an empty audit and the
    digest of nothing.
    """
    ordered = _in_order(turns)
    chosen = chosen_edits(ordered)

    def digest(frames: Iterator[pa.RecordBatch]):
        for some in batched(((conv_id, _digest(rows)) for conv_id, rows in groupby(_repaired(frames), itemgetter(0))), BATCH_ROWS):
            ids, digests = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, key), pa.array(digests)], ["conv_id", "repaired_sha256"])

    key = ordered.select("conv_id").limit(0).toArrow().schema[0].type
    digests = _with_audits(ordered, chosen).mapInArrow(digest, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
    gaps = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")).alias("gaps"))
    found = conversations.select("conv_id").distinct()
    for part in (gaps, chosen, digests):
        found = found.join(part.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    nothing = sha256().hexdigest()
    return found.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))

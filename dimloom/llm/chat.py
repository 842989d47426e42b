"""Conversations as training text that reads back exactly.

A turn is written ``### role: text</turn>`` and a newline.  The reader ends a
text at the first ``</turn>`` or ``###``.  Each turn is written plainly and read
back; where that changes it, its control characters are escaped.  The finished
conversation is read back once more and must equal its source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>"
# Characters that control strings need, and how each is written inside a text. The backslash comes first.
ESCAPES = {"\\": "\\b", "<": "\\l", "#": "\\h", ":": "\\c"}
LEARNED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    return reduce(lambda t, x: F.replace(t, F.lit(x[0]), F.lit(x[1])), ESCAPES.items(), text)


def _plain(text: Column) -> Column:
    return reduce(lambda t, x: F.replace(t, F.lit(x[1]), F.lit(x[0])), reversed(ESCAPES.items()), text)


def _written(role: Column, body: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(AFTER_ROLE), body, F.lit(f"{CLOSE}\n"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(piece: Column) -> Column:
        inside = F.substr(piece, F.locate(OPEN, piece) + len(OPEN))
        role = F.substring_index(inside, AFTER_ROLE, 1)
        text = F.substring_index(F.substr(inside, F.length(role) + len(AFTER_ROLE) + 1), "###", 1)
        return F.struct(_plain(role).alias("role"), _plain(text).alias("text"))

    pieces = F.split(formatted, CLOSE)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, learned) for each conversation of ``turns`` (conv_id, turn, role, text).

    ``learned`` lists the parts of ``formatted`` that training counts, as
    (start, length) in characters from 0: the texts of the assistant.  Turns are
    ordered by turn, then role and text; a null role or text is empty, a null
    turn comes first, and rows without conv_id are one conversation.  Repeated
    rows are repeated turns.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = F.array(F.struct("role", "text"))
    turns = turns.withColumns({"as_role": _escaped(F.col("role")), "body": F.col("text")})
    same = read_turns(_written(F.col("as_role"), F.col("body"))) == source
    turns = turns.withColumn("body", F.when(same, F.col("text")).otherwise(_escaped(F.col("text"))))
    turns = turns.withColumn("written", _written(F.col("as_role"), F.col("body")))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    head = F.length("as_role") + len(OPEN) + len(AFTER_ROLE)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("written")).over(order), F.lit(0)))
    part = F.struct("start", "written", "role", "text", (F.col("start") + head).alias("from"), F.length("body").alias("length"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts")).withColumn("formatted", F.array_join("parts.written", ""))
    recovered = F.transform("parts", lambda p: F.struct(p["role"].alias("role"), p["text"].alias("text"))) == read_turns(F.col("formatted"))
    learned = F.transform(F.filter("parts", lambda p: p["role"] == LEARNED_ROLE), lambda p: F.struct(p["from"].alias("start"), p["length"].alias("length")))
    checked = F.when(recovered, F.col("formatted")).otherwise(F.raise_error(F.concat(F.lit("conversation does not read back: "), F.coalesce(F.col("conv_id").cast("string"), F.lit("null")))))
    return chats.select("conv_id", checked.alias("formatted"), learned.alias("learned"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, read back from it.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline for each turn),
    loss_chars and loss_sha256 (all learned text, unescaped) and formatted_chars.
    """
    chats = formatted_chats(turns).withColumn("turns", read_turns(F.col("formatted")))
    learned = F.array_join(F.transform("learned", lambda p: _plain(F.substr(F.col("formatted"), (p["start"] + 1).cast("int"), p["length"].cast("int")))), "")
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    chats = chats.withColumn("loss", learned)
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

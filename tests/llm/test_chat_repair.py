"""Conversation repair against a plain search over all edits."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from dimloom.llm.chat_repair import cheapest, combined, letter_table, name_tables, repair_digests, repaired_chats

TYPES = "conv_id long, turn long, role string, text string, place string"
NAMES = {"u": "user", "a": "assistant"}


def every_repair(letters):
    """(cost, audit) of the best edits, by trying all with at most two insertions before each row and at the end."""
    found = []
    gaps = list(product(("", "I", "II"), repeat=len(letters) + 1))
    for edits in product("KDR", repeat=len(letters)):
        for gap in gaps:
            audit = "".join(g + e for g, e in zip(gap, (*edits, ""), strict=True))
            cost, roles, rows = 0, "", iter(letters)
            for edit in audit:
                x = next(rows) if edit != "I" else "."
                if edit in "KR" and x == "-":
                    break
                cost += {"K": 0, "D": 4, "R": 3, "I": 3}[edit] + (3 if edit in "KR" and x.isupper() else 0)
                roles += "" if edit == "D" else x.lower() if edit == "K" else "a" if roles[-1:] == "u" else "u"
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    found.append((cost, audit))
    return min(found)


def test_cheapest_edits_equal_all_edits():
    tables = name_tables([("ua", ""), ("", "")])
    choose = random.Random(3)
    for letters in ["", "u", "a", "-", "su", "UA", "xx", "aua", *("".join(choose.choices("suax-SUA", k=3)) for _ in range(25))]:
        assert cheapest(letters, tables) == every_repair(letters), letters
    assert tables[""] == combined(tables[""], combined(letter_table("u"), letter_table("a")))


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up conversations with faults.
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 3, "user", "And"), (1, 4, "assistant", " \n"),
        (2, None, "system", "Be kind."), (2, 5, "assistant", "Sure! "),
        (3, 0, None, None),
        (None, 0, "user", "Who?"), (None, 1, "user", "Me."),
    ]
    long = [(4, i, NAMES["ua"[i % 2]], f"Turn {i}.") for i in range(5001)]
    return spark.createDataFrame([(*r, "other") for r in rows + long], TYPES).repartition(5)


def test_repaired_turns(turns):
    found = {}
    for r in repaired_chats(turns).orderBy("conv_id", "turn").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert found[1] == [("K", "user", "Hello?"), ("K", "assistant", "Yes.")]
    assert found[2] == [("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Sure! ")]
    assert found[None] == [("K", "user", "Who?"), ("R", "assistant", "Me.")]
    assert 3 not in found
    assert len(found[4]) == 5002 and found[4][-1] == ("I", "assistant", "")


def test_digests(spark, turns):
    ids = turns.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repair_digests(turns, ids).collect()}
    nothing = sha256().hexdigest()
    assert found[9] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert found[3] == (0, 1, 0, 0, 0, 4, "D", nothing)
    assert found[1] == (1, 1, 1, 1, 1, 12, "KKDDD", sha256(b"user:Hello?\nassistant:Yes.").hexdigest())
    assert found[4][:6] == (0, 0, 0, 0, 0, 3) and found[4][6] == "K" * 5001 + "I"
    assert repair_digests(turns.limit(0), ids.limit(0)).count() == 0

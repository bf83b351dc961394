"""Repair of conversations against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import re

import pytest
from pyspark.sql import functions as F

from gasledger.llm.conversations import ENDS, PART_BITS, parse, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """Least (cost, edits) by trying edits in order of cost; turns as the letters that ``parse`` takes."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if (at, roles[-2:], len(roles) % 2, edits) in seen:
            continue
        seen.add((at, roles[-2:], len(roles) % 2, edits))
        ways = [(3, "I", 0, r) for r in "ua"] if edits.count("I") <= len(turns) + 1 else []
        if at < len(turns):
            letter = turns[at]
            ways.append((4, "D", 1, ""))
            if not letter.isdigit():
                extra = 3 * letter.isupper()
                ways += [(extra, "K", 1, letter.lower())] + [(3 + extra, "R", 1, r) for r in "ua"]
        for more, edit, step, role in ways:
            if re.fullmatch(r"s?(ua)*u?", roles + role):
                heapq.heappush(queue, (cost + more, edits + edit, at + step, roles + role))


@pytest.mark.parametrize("length", [1, 2, 3])
def test_cells_hold_the_cheapest_edits(length):
    for turns in map("".join, itertools.product("suaxUS1", repeat=length)):
        cells = parse(turns)
        assert min(cells[0, end] for end in ENDS if (0, end) in cells) == cheapest(turns), turns


@pytest.mark.parametrize("turns", ["uuaasA", "auauau", "suuxaa1u", "aaaaaa", "sUaSu3", "ssuaau"])
def test_longer_conversations(turns):
    cells = parse(turns)
    assert min(cells[0, end] for end in ENDS if (0, end) in cells) == cheapest(turns)


def test_repairs_of_single_conversations(spark):
    given = {
        "sound": [(1, "system", "Be brief."), (2, "user", "Hi!"), (3, "assistant", "Hello.")],
        "faults": [(1, "user", "Hi."), (2, "user", "Hi."), (3, "assistant", " \n"), (4, "assistant", "It is"), (None, "user", None)],
        "roles": [(1, None, "Who?"), (2, "tool", "Me."), (2, "tool", "Me.")],
        "open": [(1, "user", "Well?")],
        None: [(1, "user", "Lost."), (2, "assistant", "Found.")],
    }
    rows = [(c, *turn, "x", "x") for c, turns in given.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, conversation string, row string")
    found = {}
    for r in repair_conversations(turns).orderBy("conversation", "place").collect():
        found.setdefault(r["conversation"], []).append(r)
    short = {c: [(r["edit"], r["role"], r["text"], r["fault"]) for r in rows] for c, rows in found.items()}
    assert short["sound"] == [("K", "system", "Be brief.", None), ("K", "user", "Hi!", None), ("K", "assistant", "Hello.", None)]
    assert short["faults"] == [
        ("D", None, " ", "blank"), ("K", "user", "Hi.", None), ("D", None, "Hi.", "duplicate"), ("D", None, " \n", "blank"), ("K", "assistant", "It is", "truncated"),
    ]
    assert sum(r["cost"] for r in found["faults"]) == 15
    assert [(e, r) for e, r, *_ in short["roles"]] == [("R", "user"), ("R", "assistant"), ("D", None)]
    assert [(e, r) for e, r, *_ in short["open"]] in ([("K", "user"), ("I", "assistant")], [("I", "user"), ("R", "assistant")])
    assert [e for e, *_ in short[None]] == ["K", "K"]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_in_parts(spark):
    n = 5 << PART_BITS
    row = spark.range(n).select(
        F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat("id", F.lit(".")).alias("text"),
    )
    found = repair_conversations(row.where("turn not in (1024, 3001)")).orderBy("place").collect()
    assert [r["place"] for r in found] == list(range(len(found)))
    kept = "".join(r["role"][0] for r in found if r["role"])
    assert SOUND.fullmatch(kept) and sum(r["cost"] for r in found) == 6
    given = "".join("ua"[k % 2] for k in range(n) if k not in (1024, 3001))
    cells = parse(given)
    assert (6, "".join(r["edit"] for r in found)) == min(cells[0, end] for end in ENDS if (0, end) in cells)

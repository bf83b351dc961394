"""Repair of the turn structure of conversations at the least cost.

A sound conversation is empty, or pairs of user and assistant turns after at most one
system turn. The repair grammar is in Chomsky normal form: its symbols are pairs of places
in that pattern, and a symbol (from, to) covers either a single turn or two neighbouring
spans as (from, via) and (via, to). A cell holds the cheapest edits that let a span lead
from one place to another. Cells are combined bottom-up by span length; any split of a
span gives the same cell, so halves are enough and long conversations are parsed in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasledger.llm.storage import materialize
from gasledger.operators.keys import mark_later_occurrences

SPACE = " \t\n\x0b\x0c\r"
PART_BITS = 10  # a part has up to 2 ** 10 turns

# Places in a conversation: before all, after system, after user, after assistant.
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# A turn as one letter: its role's initial (x: any other), a capital if truncated, a digit if it must go.
SOUND, CUT, GONE = "suax", "SUAX", "0123"
INITIALS = str.maketrans(CUT + GONE, SOUND + SOUND)

Cells = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans together: least cost first, then the edits that sort first."""
    cells: Cells = {}
    for (start, via), (cost, edits) in left.items():
        for (also, end), (more, others) in right.items():
            if also == via:
                found = (cost + more, edits + others)
                if (start, end) not in cells or found < cells[start, end]:
                    cells[start, end] = found
    return cells


def _inserted() -> Cells:
    """Cells of inserted turns alone, closed under further insertion."""
    one = {(p, p): (0, "") for p in range(4)} | {(p, q): (INSERT, "I") for role in ROLES for p, q in STEPS[role].items()}
    return combine(combine(one, one), one)


def _turn(letter: str) -> Cells:
    """Cells of one turn with any insertions around it."""
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if letter not in GONE:
        extra = TRUNCATED if letter in CUT else 0
        ways = [(STEPS[role], REROLE, "R") for role in ROLES] + [(STEPS.get(letter.lower(), {}), 0, "K")]
        for steps, cost, edit in ways:
            for place in steps.items():
                cells[place] = min((cost + extra, edit), cells.get(place, (99, "")))
    return combine(combine(_inserted(), cells), _inserted())


TURNS = {letter: _turn(letter) for letter in SOUND + CUT + GONE}


def parse(turns: str) -> Cells:
    """Cells of a whole run of turns, at least one."""
    spans = [TURNS[letter] for letter in turns]
    while len(spans) > 1:
        spans = [combine(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


_parse_again = lru_cache(100_000)(parse)  # most conversations are short and look like many others


def _parse_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        cells = [(_parse_again if len(turns) <= 16 else parse)(turns) for turns in frame["turns"]]
        yield frame.assign(
            places=[[4 * p + q for p, q in c] for c in cells],
            costs=[[cost for cost, _ in c.values()] for c in cells],
            edits=[[edits for _, edits in c.values()] for c in cells],
        )


def _choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the cheapest cells through the parts of each conversation; one row for each part and the turns it ends up with."""
    for frame in frames:
        for conversation, parts in zip(frame["conversation"], frame["parts"]):
            best: Cells = {(0, 0): (0, "")}
            for part in parts:
                cells = zip(part["places"], part["costs"], part["edits"])
                best = combine(best, {divmod(int(place), 4): (int(cost), edits) for place, cost, edits in cells})
            audit = min(best[0, end] for end in ENDS if (0, end) in best)[1]
            at, place = 0, 0
            for part in parts:
                begin, row, rows, roles = at, 0, [], []
                while row < len(part["turns"]) or (part is parts[-1] and at < len(audit)):
                    edit, role = audit[at], None
                    initial = part["turns"][row].translate(INITIALS) if edit == "K" else "a" if place == 2 else "u"
                    if edit != "D":
                        place = STEPS[initial][place]
                        role = None if edit == "K" else ROLES[initial]
                    rows.append(None if edit == "I" else part["first"] + row)
                    roles.append(role)
                    row += edit != "I"
                    at += 1
                yield pd.DataFrame({"conversation": [conversation], "begin": [begin], "edits": [list(audit[begin:at])], "rows": [rows], "roles": [roles]})


def _initial(role: Column) -> Column:
    return F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring(role, 1, 1)), F.lit(0)), F.lit(4))


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """One row per turn, given or inserted: (conversation, place, turn, given_role, role, text, fault, edit, cost).

    ``place`` counts the turns of a conversation from 0 in the order of ``turn``, nulls first,
    then role and a digest of the text. ``fault`` is the first that applies: 'blank' (nothing
    but white space), 'duplicate' (role and text came earlier in the conversation),
    'truncated' (the last character is none of ``.!?``), or null. ``edit`` is K (kept), R (gets ``role``
    instead of ``given_role``), D (deleted) or I (inserted, without text). What remains is a
    sound conversation; no other edits cost less, and none that cost the same sort before these.

    Roles count by their first letter. Null roles and texts are taken as one space, so such
    turns need another role or go. Turns without a conversation id form one conversation.
    Rows repeated in full are duplicates. Other columns are not used.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(" "))
    given = turns.select(
        F.col(id_column).alias("conversation"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit(" ")).alias("given_role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    order = ["conversation", "turn", "given_role", "digest"]
    marks = given.select(*order, (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("truncated"))
    # Numbers rise along the whole order, so a run of turns of any conversation can be cut anywhere.
    numbered = marks.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    marked = mark_later_occurrences(materialize(numbered, "turns"), ["conversation", "given_role", "digest"], ["row"], "later")
    fault = F.when(F.col("blank"), "blank").when(F.col("later"), "duplicate").when(F.col("truncated"), "truncated")
    marked = materialize(marked.select("row", *order, fault.alias("fault")), "faults")

    letters = F.when(F.col("fault") == "truncated", CUT).when(F.col("fault").isNotNull(), GONE).otherwise(SOUND)
    letter = F.substring(letters, _initial(F.col("given_role")), F.lit(1))
    parts = marked.groupBy("conversation", F.shiftright("row", PART_BITS).alias("part")).agg(
        F.min("row").alias("first"), F.array_sort(F.collect_list(F.struct("row", letter.alias("letter")))).alias("letters")
    )
    parts = parts.select("conversation", "first", F.array_join(F.col("letters.letter"), "").alias("turns"))
    kind = parts.schema["conversation"].dataType.simpleString()
    cells = "places array<int>, costs array<bigint>, edits array<string>"
    parsed = parts.mapInPandas(_parse_parts, f"conversation {kind}, first bigint, turns string, {cells}")
    whole = parsed.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("first", "turns", "places", "costs", "edits"))).alias("parts"))
    chosen = whole.mapInPandas(_choose, f"conversation {kind}, begin bigint, edits array<string>, rows array<bigint>, roles array<string>")
    edits = chosen.select("conversation", "begin", F.posexplode(F.arrays_zip("edits", "rows", "roles")).alias("k", "edit"))
    edits = edits.select("conversation", (F.col("begin") + F.col("k")).alias("place"), F.col("edit.edits").alias("edit"), F.col("edit.rows").alias("row"), F.col("edit.roles").alias("role"))

    edited = edits.join(marked.drop("conversation"), "row", "left")
    texts = given.dropDuplicates(order)
    same = [edited[c].eqNullSafe(texts[c]) for c in order]
    joined = edited.join(texts, same[0] & same[1] & same[2] & same[3], "left")
    price = F.when(F.col("edit") == "R", REROLE).when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).otherwise(0)
    extra = F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), TRUNCATED).otherwise(0)
    role = F.when(F.col("edit") != "D", F.coalesce("role", edited["given_role"]))
    return joined.select(
        edited["conversation"],
        "place",
        edited["turn"],
        edited["given_role"],
        role.alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "fault",
        "edit",
        (price + extra).cast("bigint").alias("cost"),
    )

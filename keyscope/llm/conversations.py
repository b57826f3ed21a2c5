"""Repair of the turn structure of conversations, with the fewest changes.

A conversation should be an optional system turn, then user and assistant in
turn, ending with the assistant. Turns that are blank or repeated must go. The
cheapest edits are found by dynamic programming from the last turn to the
first. Of its cost vectors only every so many are kept, about the square root
of the number of turns; walking forward, each block between two of them is
computed once more. Very long conversations thus need little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyscope.llm.common import named, stored

SPACE = " \t\n\x0b\x0c\r"
#: What has been written so far: nothing, a system turn, or turns up to a user's or an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that each of them needs next.
EXPECTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Number of each initial, and what is wrong with a turn.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Inserted turns at the end, and what they cost: a system turn lacks two turns, a question its answer.
LAST = ("", "II", "I", "")
FAULTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (also columns ``turn``, ``role`` and ``text``): its faults and cheapest repair.

    Turns are taken in order of ``turn`` (nulls first), then role and text. A
    null role or text counts as one space. ``gaps`` counts missing turn
    numbers. The first fault of each turn counts: ``blank``, ``duplicate``
    (role and text seen earlier) or ``truncated`` (its last character ends no
    sentence). ``illegal`` counts neighbours that may not follow each other.

    ``audit`` has a letter per edit, in order: K keeps a turn, R makes it a
    user's or an assistant's (cost 2), D deletes it (3), I inserts an empty one
    (2); each truncated turn that stays costs 1. It is the cheapest sequence
    that leaves a well-formed conversation or nothing, of equally cheap ones
    the first in the alphabet; ``cost`` is what it costs.

    ``conversations`` can name ids to be returned even without a turn: they
    have no faults and no edits. A null id is a conversation like any other.
    One task reads all turns of a conversation in order, but holds no text.
    """
    rows = _turns(turns, id_col)
    inner = F.btrim("text", F.lit(SPACE))
    facts = rows.select(
        *rows.columns,
        F.lit(True).alias("present"),
        F.left("role", F.lit(1)).alias("initial"),
        F.when(inner == "", BLANK).when(F.right(inner, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED).alias("fault"),
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)).alias("content"),
    )
    if conversations is not None:
        ids = conversations.select(F.struct(named(id_col).alias("id")).alias("of")).distinct()
        facts = facts.unionByName(ids.withColumn("present", F.lit(False)), allowMissingColumns=True)
    ordered = _in_order(facts, "turn", "role", "text").select("of", "present", "turn", "initial", "fault", "content")
    schema = StructType([rows.schema["of"], *StructType.fromDDL(FAULTS).fields])
    names = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for of, present, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if current is None or current.of != of:
                    if current is not None:
                        done.append(current.result())
                    current = Conversation(of)
                if present:
                    current.add(*turn)
            yield pa.RecordBatch.from_pylist(done, names)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.result()], names)

    return ordered.mapInArrow(task, schema).select(F.col("of.id").alias(id_col), *schema.names[1:])


def _turns(turns: DataFrame, id_col: str) -> DataFrame:
    def filled(column: str):
        return F.coalesce(named(column).cast("string"), F.lit(" ")).alias(column)

    return turns.select(F.struct(named(id_col).alias("id")).alias("of"), F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"))


def _in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """All rows of a conversation one after the other in one partition."""
    return rows.repartition("of").sortWithinPartitions("of", *columns)


class Conversation:
    """What is known of a conversation while its turns go by."""

    def __init__(self, of: dict):
        self.of = of
        self.initials, self.faults, self.contents = bytearray(), bytearray(), bytearray()
        self.first = self.last = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, initial: str, fault: int, content: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        number = INITIALS.get(initial, EMPTY)
        if self.initials:
            before = self.initials[-1]
            self.illegal += not (before and number == EXPECTED[before])
        self.initials.append(number)
        self.faults.append(fault)
        self.contents += content

    def result(self) -> dict:
        faults = np.frombuffer(self.faults, np.uint8).copy()
        if len(faults) > 1:
            contents = np.frombuffer(self.contents, "V32")
            seen = np.ones(len(faults), bool)
            seen[np.unique(contents, return_index=True)[1]] = False
            faults[seen & (faults != BLANK)] = DUPLICATE
        counts = np.bincount(faults, minlength=4).tolist()
        audit, cost = cheapest_edits((np.frombuffer(self.initials, np.uint8) * 4 + faults).tobytes())
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return {
            "of": self.of, "gaps": gaps, "blank": counts[BLANK], "duplicate": counts[DUPLICATE], "truncated": counts[TRUNCATED],
            "illegal": self.illegal, "cost": cost, "audit": audit,
        }


def cheapest_edits(turns: bytes) -> tuple[str, int]:
    """The edits of turns, each given as 4 times its initial's number plus its fault, and what they cost."""
    step = isqrt(len(turns)) + 1
    end = tuple(INSERT_COST * len(inserted) for inserted in LAST)
    kept, costs = {}, end
    for i in range(len(turns), 0, -1):
        if i % step == 0 or i == len(turns):
            kept[i] = costs
        costs = plan(turns[i - 1], costs)[0]
    letters, state = [], EMPTY
    for start in range(0, len(turns), step):
        stop = min(start + step, len(turns))
        block, costs = [], kept[stop]
        for i in range(stop, start, -1):
            costs, moves = plan(turns[i - 1], costs)
            block.append(moves)
        for moves in reversed(block):
            edits, state = moves[state]
            letters.append(edits)
    audit = "".join(letters) + LAST[state]
    stays = sum(edits[-1] != "D" for edits, turn in zip(letters, turns, strict=True) if turn % 4 == TRUNCATED)
    costs = INSERT_COST * audit.count("I") + REROLE_COST * audit.count("R") + DELETE_COST * audit.count("D")
    return audit, costs + TRUNCATED_COST * stays


@lru_cache(maxsize=1 << 16)
def plan(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Given what the turns after this one cost from each state: the same with this turn, and the edits up to it.

    Costs are relative to that of the first state, so that few different ones occur.
    """
    initial, fault = divmod(turn, 4)
    used = []
    for state, then in enumerate(EXPECTED):
        options = [(DELETE_COST + after[state], "D", state)]
        if fault in (SOUND, TRUNCATED):
            stays = TRUNCATED_COST if fault == TRUNCATED else 0
            options.append((REROLE_COST + stays + after[then], "R", then))
            if initial == then or initial == SYSTEM and state == EMPTY:
                options.append((stays + after[initial], "K", initial))
        used.append(min(options))
    costs = [cost for cost, _, _ in used]
    for state in (USER, ASSISTANT, EMPTY, SYSTEM):  # a turn inserted before this one
        costs[state] = min(costs[state], INSERT_COST + costs[EXPECTED[state]])

    def edits(state: int) -> tuple[str, int]:
        cost, letter, then = used[state]
        insert = INSERT_COST + costs[EXPECTED[state]] == costs[state]
        if insert and not (cost == costs[state] and letter < "I"):
            more, then = edits(EXPECTED[state])
            return "I" + more, then
        return letter, then

    return tuple(cost - costs[EMPTY] for cost in costs), tuple(edits(state) for state in range(4))


def repaired_turns(turns: DataFrame, audits: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """The turns that remain after the edits of ``audits`` (of :func:`audit_conversations`): id, ``place``, ``role`` and ``text``.

    ``place`` counts from 0. The turns of a conversation come one after the
    other, in order, within one partition.
    """
    rows = _turns(turns, id_col).withColumn("part", F.lit(1))
    # each audit goes ahead of the turns that it is about
    first = audits.select(F.struct(named(id_col).alias("id")).alias("of"), F.lit(0).alias("part"), "audit")
    ordered = _in_order(first.unionByName(rows, allowMissingColumns=True), "part", "turn", "role", "text").select("of", "audit", "role", "text")
    schema = StructType([rows.schema["of"], *StructType.fromDDL("place long, role string, text string").fields])
    names = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, audit, at, state, place = None, "", 0, EMPTY, 0

        def inserted() -> Iterator[dict]:
            nonlocal at, state, place
            while at < len(audit) and audit[at] == "I":
                at, state, place = at + 1, EXPECTED[state], place + 1
                yield {"of": of, "place": place - 1, "role": ROLES[state], "text": ""}

        for batch in batches:
            found = []
            for own, edits, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if edits is not None:
                    found += inserted()
                    of, audit, at, state, place = own, edits, 0, EMPTY, 0
                    continue
                found += inserted()
                letter, at = audit[at], at + 1
                if letter != "D":
                    state = EXPECTED[state] if letter == "R" else INITIALS[role[0]]
                    found.append({"of": of, "place": place, "role": ROLES[state] if letter == "R" else role, "text": text})
                    place += 1
            yield pa.RecordBatch.from_pylist(found, names)
        yield pa.RecordBatch.from_pylist(list(inserted()), names)

    return ordered.mapInArrow(task, schema).select(F.col("of.id").alias(id_col), "place", "role", "text")


def conversation_digests(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation, written as ``role:text`` lines, over turns as :func:`repaired_turns` returns them."""
    rows = turns.select(F.struct(named(id_col).alias("id")).alias("of"), "place", F.concat_ws(":", "role", "text").alias("line"))
    schema = StructType([rows.schema["of"], *StructType.fromDDL("sha256 string").fields])
    names = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, digest = None, None
        for batch in batches:
            done = []
            for own, place, line in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if digest:
                        done.append({"of": of, "sha256": digest.hexdigest()})
                    of, digest = own, sha256()
                digest.update(("\n" if place else "").encode() + line.encode())
            yield pa.RecordBatch.from_pylist(done, names)
        if digest:
            yield pa.RecordBatch.from_pylist([{"of": of, "sha256": digest.hexdigest()}], names)

    return rows.mapInArrow(task, schema).select(F.col("of.id").alias(id_col), "sha256")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, *, id_col: str = "conv_id") -> DataFrame:
    """:func:`audit_conversations` with ``repaired_sha256``, the digest of each repaired conversation, to compare repairs by."""
    audits = stored(audit_conversations(turns, conversations, id_col=id_col), "conversations")
    digests = conversation_digests(repaired_turns(turns, audits, id_col=id_col), id_col=id_col).withColumnRenamed(id_col, "of")
    return audits.join(digests, named(id_col).eqNullSafe(F.col("of")), "left").select(
        *audits.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )

"""Repair of conversations whose turns don't alternate as they should.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or nothing. Turns are kept, given another role, deleted or inserted at the least cost.
For every length that the alternating string of roles can have, the turns are aligned to it in
an edit-distance table; the table only covers the band of cells that the best repair so far
leaves open, and the edits are traced through it.

Long conversations are cut into stretches. A stretch is repaired once for each role that may
come before it, and neighbouring stretches are joined where their roles meet, over and over,
so that no task needs a whole conversation. Only a digest of one has to read it in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlake.llm.components import saved
from eventlake.operators.sequence import with_sequence

#: Turns in a stretch, and stretches that are joined at a time.
STRETCH = 64
WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
NEVER = 1 << 60
#: What a conversation has so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
PATHS = "paths array<struct<entry:int,exit:int,cost:long,audit:string>>, first string, last string, illegal long"
PATHS_ARROW = pa.schema([
    ("paths", pa.list_(pa.struct([("entry", pa.int32()), ("exit", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))),
    ("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64())])


def _alternating(entry: int, length: int) -> list[tuple[str, int]]:
    """The role strings of ``length`` that may follow ``entry``, and what they leave last."""
    if not length:
        return [("", entry)]
    roles = ("au" if entry == USER else "ua") * (length // 2 + 1)
    found = [(roles[:length], USER if roles[length - 1] == "u" else ASSISTANT)]
    if entry == START:
        found.append(("s" + roles[:length - 1], SYSTEM if length == 1 else USER if roles[length - 2] == "u" else ASSISTANT))
    return found


def _uneven(turns: int, roles: int) -> int:
    """The least cost of bringing so many turns to so many roles."""
    return DELETE * (turns - roles) if turns > roles else INSERT * (roles - turns)


def _fit(turn: str, role: str) -> int:
    """The cost of keeping a turn in the place of ``role``."""
    if turn == "-" or (role == "s" and turn not in "sS"):
        return NEVER
    return REROLE * (turn.lower() != role) + TRUNCATED * turn.isupper()


def _align(turns: str, roles: str, limit: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest alignment; None if it costs more than ``limit``.

    The table holds what is still to pay from each cell on, so the trace can start at the
    first turn and take the alphabetically least of the edits that stay cheapest.
    """
    n, m = len(turns), len(roles)
    rest = [[NEVER] * (m + 2) for _ in range(n + 2)]
    for i in range(n, -1, -1):
        ahead = m - (n - i)
        for j in range(min(m, i + limit // INSERT, ahead + limit // DELETE), max(0, i - limit // DELETE, ahead - limit // INSERT) - 1, -1):
            if i == n and j == m:
                rest[i][j] = 0
                continue
            cost = DELETE + rest[i + 1][j]
            if j < m and roles[j] != "s":
                cost = min(cost, INSERT + rest[i][j + 1])
            if i < n and j < m:
                cost = min(cost, _fit(turns[i], roles[j]) + rest[i + 1][j + 1])
            rest[i][j] = cost
    if rest[0][0] > limit:
        return None
    i, j, edits = 0, 0, []
    while i < n or j < m:
        if i < n and rest[i][j] == DELETE + rest[i + 1][j]:
            edits.append("D")
            i += 1
        elif j < m and roles[j] != "s" and rest[i][j] == INSERT + rest[i][j + 1]:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == roles[j] else "R")
            i, j = i + 1, j + 1
    return rest[0][0], "".join(edits)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(turns: str, entry: int) -> dict[int, tuple[int, str]]:
    """For each role that can be last, the cheapest edits of ``turns`` after ``entry``.

    A turn is written as the initial of its role, ``x`` for an unknown one, in upper case if
    its text breaks off, or as ``-`` if it must go.
    """
    n, sound, best = len(turns), len(turns) - turns.count("-"), {}
    # Deleting all turns and inserting two at most always works, unless a system turn is needed.
    anything = DELETE * n + 2 * INSERT
    for length in sorted(range(n + anything // INSERT + 1), key=lambda length: abs(length - sound)):
        for roles, last in _alternating(entry, length):
            limit = best[last][0] if last in best else anything
            if _uneven(n, length) <= limit:
                found = _align(turns, roles, limit)
                if found and (last not in best or found < best[last]):
                    best[last] = found
    return best


def _joined(left: list[dict], right: list[dict]) -> list[dict]:
    """The cheapest ways through two neighbouring stretches."""
    best = {}
    for a in left:
        for b in right:
            if a["exit"] == b["entry"]:
                way, found = (a["entry"], b["exit"]), (a["cost"] + b["cost"], a["audit"] + b["audit"])
                if way not in best or found < best[way]:
                    best[way] = found
    return [{"entry": e, "exit": x, "cost": cost, "audit": audit} for (e, x), (cost, audit) in best.items()]


def _breaks(initials: str) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _stretch(number: int, turns: str, initials: str) -> dict:
    entries = [START] if number == 0 else [START, SYSTEM, USER, ASSISTANT]
    return {"paths": [{"entry": e, "exit": x, "cost": cost, "audit": audit}
                      for e in entries for x, (cost, audit) in cheapest_edits(turns, e).items()],
            "first": initials[0], "last": initials[-1], "illegal": _breaks(initials)}


def _longer_stretch(parts: list[dict]) -> dict:
    whole = parts[0]
    for part in parts[1:]:
        whole = {"paths": _joined(whole["paths"], part["paths"]), "first": whole["first"], "last": part["last"],
                 "illegal": whole["illegal"] + part["illegal"] + _breaks(whole["last"] + part["first"])}
    return whole


def _by_row(rows: DataFrame, work: Callable[..., dict], *columns: str) -> DataFrame:
    """``conv, number`` and what ``work`` makes of the other ``columns`` of every row."""
    schema = StructType([*rows.select("conv", "number").schema, *StructType.fromDDL(PATHS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [work(*values) for values in zip(*(batch[c].to_pylist() for c in columns))]
            found = pa.Table.from_pylist(made, schema=PATHS_ARROW)
            yield pa.RecordBatch.from_arrays([batch["conv"], batch["number"], *(c.combine_chunks() for c in found.columns)],
                                             ["conv", "number", *found.column_names])

    return rows.mapInArrow(run, schema)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv, turn, role, text, seq``: every conversation's turns counted from 0 in their order.

    ``conv`` is a struct of ``conv_id``, so that turns without one form a conversation too.
    Null turns come first; of equal ones the smaller role, then the smaller text. A null role
    or text counts as a space.
    """
    space = F.lit(" ")
    plain = turns.select(F.struct("conv_id").alias("conv"), "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    return with_sequence(plain, ["conv"], [F.col("turn").asc_nulls_first(), "role", "text"])


def judged_turns(numbered: DataFrame) -> DataFrame:
    """``conv, turn, seq, initial, fault``: ``blank``, ``duplicate``, ``truncated`` or null."""
    core = F.rtrim("text", F.lit(WHITE))
    rows = numbered.select("conv", "turn", "seq", F.substring("role", 1, 1).alias("initial"),
                           F.unhex(F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))).alias("content"),
                           (core == "").alias("blank"), F.substring(core, -1, 1).isin(".", "!", "?").alias("ended"))
    first = rows.groupBy("conv", "content").agg(F.min("seq").alias("first"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("seq") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated"))
    return rows.join(first, ["conv", "content"]).select(
        "conv", "turn", "seq", F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x").alias("initial"), fault.alias("fault"))


def audits(numbered: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts missing turn numbers, the next three count turns by their first fault, and
    ``illegal`` counts neighbours whose roles may not follow each other. ``audit`` has a letter
    for each edit of the cheapest repair, in order: Keep, Rerole, Delete or Insert.
    """
    judged = saved(judged_turns(numbered))
    must_go = F.col("fault").isin("blank", "duplicate")
    code = F.when(must_go, "-").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    number = F.floor(F.col("seq") / STRETCH).alias("number")

    def in_order(column: Column, name: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", column.alias("of")))), lambda t: t["of"]), "").alias(name)

    parts = saved(_by_row(judged.groupBy("conv", number).agg(in_order(code, "turns"), in_order(F.col("initial"), "initials")),
                          _stretch, "number", "turns", "initials"))
    while (parts.agg(F.max("number")).first()[0] or 0) > 0:
        grouped = (parts.groupBy("conv", F.floor(F.col("number") / STRETCH).alias("number"))
                   .agg(F.array_sort(F.collect_list(F.struct(F.col("number").alias("at"), F.struct("paths", "first", "last", "illegal").alias("part")))).alias("parts"))
                   .withColumn("parts", F.col("parts.part")))
        parts = saved(_by_row(grouped, _longer_stretch, "parts"))
    # Struct fields compare in order, so the least way is the cheapest, then the first by its letters.
    ways = F.filter("paths", lambda p: (p["entry"] == START) & p["exit"].isin(START, ASSISTANT))
    way = F.array_min(F.transform(ways, lambda p: F.struct(p["cost"].alias("cost"), p["audit"].alias("audit"))))
    repairs = parts.select("conv", "illegal", way.alias("way")).select("conv", "illegal", "way.cost", "way.audit")
    counts = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    return counts.join(repairs, "conv").select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_turns(numbered: DataFrame, audited: DataFrame) -> DataFrame:
    """``conv, place, role, text`` of the repaired conversations; inserted turns have an empty text."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, audit in enumerate(batch["audit"].to_pylist()):
                # Pairs are even, so an odd number of turns starts with a system turn.
                out, seq, rows = -((len(audit) - audit.count("D")) % 2), 0, []
                for place, edit in enumerate(audit):
                    if edit != "D":
                        rows.append((place, None if edit == "I" else seq, None if edit == "K" else ("user", "assistant")[out % 2]))
                        out += 1
                    seq += edit != "I"
                    if len(rows) == 1 << 14 or (rows and place == len(audit) - 1):
                        places, seqs, roles = zip(*rows)
                        yield pa.RecordBatch.from_arrays([batch["conv"].take(pa.array([i] * len(rows))), pa.array(places, pa.int64()),
                                                          pa.array(seqs, pa.int64()), pa.array(roles, pa.string())], ["conv", "place", "seq", "new_role"])
                        rows = []

    schema = StructType([audited.schema["conv"], *StructType.fromDDL("place long, seq long, new_role string")])
    edits = audited.select("conv", "audit").mapInArrow(follow, schema)
    return (edits.join(numbered.select("conv", "seq", "role", "text"), ["conv", "seq"], "left")
            .select("conv", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv, repaired_sha256`` over the lines ``role:text`` of each conversation.

    Such a digest needs its input in order, so one task reads a conversation, turn by turn.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv: pa.Array, state) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([conv, pa.array([state.hexdigest()])], ["conv", "repaired_sha256"])

        now, held, state = None, None, None
        for batch in batches:
            for i, (conv, role, text) in enumerate(zip(*(batch[c].to_pylist() for c in ("conv", "role", "text")))):
                if state is None or conv != now:
                    if state is not None:
                        yield row(held, state)
                    now, held, state = conv, batch["conv"].slice(i, 1), hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state is not None:
            yield row(held, state)

    schema = repaired.select("conv").schema.add("repaired_sha256", "string")
    return repaired.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(digest, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """The ``audits`` of ``turns (conv_id, turn, role, text)`` with ``conv_id`` and ``repaired_sha256``.

    A conversation with no turn left has the digest of an empty text. An empty table has no rows.
    """
    numbered = numbered_turns(turns)
    audited = saved(audits(numbered))
    digests = conversation_digests(repaired_turns(numbered, audited))
    nothing = hashlib.sha256().hexdigest()
    return (audited.join(digests, "conv", "left")
            .select("conv.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256")))

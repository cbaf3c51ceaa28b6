"""Repair of conversations whose turns were lost, doubled, emptied, cut off or given a wrong role.

A sound conversation may open with a system turn; then user and assistant take turns, and the
assistant has the last word. The repair is the cheapest list of edits that gets there: keep a
turn, give it the other role, delete it, or insert an empty one. Of equally cheap lists the one whose
letters (D, I, K, R) come first in ASCII order is taken.

The costs of finishing from each state are worked out from the last turn backwards, but kept only
at checkpoints, about as many as there are turns between two of them. The walk forwards then works out one
stretch at a time again and takes the first edit that is tight, that is, one that costs no more than the
best way on. So a conversation of n turns needs memory for the square root of n cost vectors.

Order and faults of the turns are found by Spark over small rows without texts, with long conversations
spread over several tasks. Texts move once, when the edits are applied to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlens.llm.common import new_folder, stored, text_or_empty

DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
#: States: nothing yet, after the system, after the user, after the assistant. Who may speak next, and
#: the state then; the turn that an insertion or a new role gives.
AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
FAULTS = ("none", "truncated", "blank", "duplicate")
#: One letter per turn: its role's initial (s, u, a, or another) and its fault.
CODES = {chr(ord("A") + 4 * fault + role): ("sua?"[role], FAULTS[fault]) for fault in range(4) for role in range(4)}
_BLANK, _ENDED = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


def _with_insertions(costs: list[float]) -> list[float]:
    """Costs from each state if turns may also be inserted before going on."""
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return [min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant]


def _before(code: str, after: list[float]) -> list[float]:
    """The cost vector before a turn, from that after it."""
    role, fault = CODES[code]
    extra = UNFINISHED if fault == "truncated" else 0
    costs = [DELETE + c for c in after]
    if fault in ("none", "truncated"):
        for state in range(4):
            kept = AFTER[state].get(role)
            costs[state] = min(costs[state], REROLE + extra + after[NEXT[state]], inf if kept is None else extra + after[kept])
    return _with_insertions(costs)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, edits) that repair a conversation given by one letter of ``CODES`` per turn."""
    n, step = len(codes), isqrt(len(codes)) + 1
    costs = _with_insertions([0, inf, inf, 0])
    checkpoints = {n: costs}
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            checkpoints[i] = costs
    total, state, out = int(costs[0]), 0, []
    for start in range(0, n + 1, step):
        end = min(start + step, n)
        known = [checkpoints[end]]
        for i in range(end - 1, start - 1, -1):
            known.append(_before(codes[i], known[-1]))
        known.reverse()
        for i in range(start, n + 1 if end == n else end):
            here = known[i - start]
            role, fault = CODES[codes[i]] if i < n else ("", "end")
            extra = UNFINISHED if fault == "truncated" else 0
            while True:
                left = here[state]
                if i < n and DELETE + known[i - start + 1][state] == left:
                    out.append("D")
                    break
                if i == n and left == 0:
                    break
                if INSERT + here[NEXT[state]] == left:
                    out.append("I")
                    state = NEXT[state]
                    continue
                kept = AFTER[state].get(role)
                if kept is not None and extra + known[i - start + 1][kept] == left:
                    out.append("K")
                    state = kept
                else:
                    out.append("R")
                    state = NEXT[state]
                break
        if end == n:
            break
    return total, "".join(out)


@lru_cache(maxsize=1 << 16)
def _often(codes: str) -> tuple[int, str]:
    """``cheapest_edits`` of short conversations, most of which are alike."""
    return cheapest_edits(codes)


def _turns(table: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv_id, turn, role, text, content): the order of turns is that of turn, nulls first, then content."""
    rows = table.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        text_or_empty(role).alias("role"), text_or_empty(text).alias("text"))
    return rows.withColumn("content", F.xxhash64("role", "text"))


def conversation_audits(table: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Per conversation: conv_id, gaps (turn numbers missing between the least and the greatest), blank,
    duplicate and truncated turns (each turn counts for its first fault), illegal (neighbours that may not follow
    each other), cost and audit, the letters of the cheapest edits.

    A turn is blank without a character other than ASCII white space, a duplicate if role and text stood
    earlier in the conversation, and truncated if it doesn't end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted; a
    truncated one costs extra if it stays. Null roles and texts count as empty, turns without a number
    come first, and rows without a conversation form one. Turns of one number are ordered by a hash of their content.
    An empty table gives an empty result.
    """
    rows = _turns(table, conversation_column, turn_column, role_column, text_column)
    rows = rows.select("conv_id", F.coalesce("turn", F.lit(-(2**63))).alias("place"), "turn", "content",
                       F.expr("case left(role, 1) when 's' then 0 when 'u' then 1 when 'a' then 2 else 3 end").alias("role"),
                       F.when(~F.col("text").rlike(_BLANK), 2).when(~F.col("text").rlike(_ENDED), 1).otherwise(0).alias("fault"))
    # A content that also stands under an earlier number is a duplicate; copies under one number are neighbours below.
    repeated = (rows.groupBy("conv_id", "content").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
                .select(F.col("conv_id").alias("_conv"), F.col("content").alias("_content"), "first"))
    rows = (rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("content") == F.col("_content")), "left")
            .select("conv_id", "turn", "content", "role", "fault", (F.col("place") > F.coalesce("first", "place")).alias("later")))
    layout = "conv_id long, part int, codes string, least long, greatest long, numbers long"

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The turns of each conversation in this task as letters; batches come in order."""
        part = TaskContext.get().partitionId()
        done, own, codes, least, last_turn, numbers, last = [], None, [], None, None, 0, None

        def close() -> None:
            if codes:
                done.append((own, part, "".join(codes), least, last_turn, numbers))

        for batch in batches:
            for conv, turn, content, role, fault, later in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if conv != own or not codes:
                    close()
                    own, codes, least, last_turn, numbers, last = conv, [], None, None, 0, None
                if fault != 2 and (later or last == (turn, content)):
                    fault = 3
                codes.append(chr(65 + 4 * fault + role))
                last = turn, content
                if turn is not None and turn != last_turn:
                    least, last_turn, numbers = turn if least is None else least, turn, numbers + 1
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema=kinds)
                done.clear()
        close()
        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in done], schema=kinds)

    names = ["conv_id", "part", "codes", "least", "greatest", "numbers"]
    kinds = pa.schema([*zip(names, [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()], strict=True)])
    parts = (rows.repartitionByRange("conv_id", "turn", "content").sortWithinPartitions("conv_id", "turn", "content").mapInArrow(stretches, layout))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "codes", "least", "greatest", "numbers"))).alias("parts"))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv, parts in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                codes, numbers, greatest = "".join(p["codes"] for p in parts), 0, None
                least = next((p["least"] for p in parts if p["least"] is not None), None)
                for p in parts:
                    numbers += p["numbers"] - (p["numbers"] > 0 and p["least"] == greatest)
                    greatest = greatest if p["greatest"] is None else p["greatest"]
                roles = "".join(CODES[c][0] for c in codes)
                sound = sum(roles.count(pair) for pair in ("su", "ua", "au"))
                faults = [CODES[c][1] for c in codes]
                cost, edits = _often(codes) if len(codes) < 64 else cheapest_edits(codes)
                out.append({"conv_id": conv, "gaps": 0 if least is None else greatest - least + 1 - numbers, **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
                            "illegal": len(codes) - 1 - sound, "cost": cost, "audit": edits})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([(c, pa.string() if c == "audit" else pa.int64()) for c in columns]))

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return whole.mapInArrow(audit, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def repaired_turns(table: DataFrame, audits: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """(conv_id, place, role, text): the turns after the edits of ``audits``, places from 0.

    A conversation passes through one task as a sorted stream, turn by turn, and comes out in order;
    only its edits are held in memory.
    """
    turns = _turns(table, conversation_column, turn_column, role_column, text_column).withColumn("audit", F.lit(None).cast("string"))
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("content"), "audit")
    layout = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, letters, at, state, place, out = None, "", 0, 0, 0, []

        def say(role: str | None, text: str) -> None:
            nonlocal state, place
            state = NEXT[state] if role is None else AFTER[state][role[0]]
            out.append({"conv_id": conv, "place": place, "role": ROLES[state] if role is None else role, "text": text})
            place += 1

        def insert() -> None:
            nonlocal at
            while letters[at : at + 1] == "I":
                say(None, "")
                at += 1

        for batch in batches:
            for number, role, text, audit in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "audit")), strict=True):
                if audit is not None:
                    conv, letters, at, state, place = number, audit, 0, 0, 0
                else:
                    edit, at = letters[at], at + 1
                    if edit != "D":
                        say(role if edit == "K" else None, text)
                insert()
            yield pa.RecordBatch.from_pylist(out, schema=layout)
            out.clear()

    order = ["conv_id", F.isnull("audit"), "turn", "content"]
    return (turns.unionByName(edits).repartition("conv_id").sortWithinPartitions(*order)
            .select("conv_id", "role", "text", "audit").mapInArrow(apply, "conv_id long, place long, role string, text string"))


def repair_report(table: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text): its audit and repaired_sha256, the digest of the
    repaired ``role:text`` lines joined by line feeds."""
    audits = stored(conversation_audits(table), f"{new_folder(table.sparkSession, 'conversation-repair')}/audits")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sha, done = None, None, []
        for batch in batches:
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if sha is not None:
                        done.append((own, sha.hexdigest()))
                    own, sha = conv, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_pydict({"_conv": pa.array([x[0] for x in done], pa.int64()), "sha": pa.array([x[1] for x in done], pa.string())})
            done.clear()
        if sha is not None:
            yield pa.RecordBatch.from_pydict({"_conv": pa.array([own], pa.int64()), "sha": [sha.hexdigest()]})

    digests = repaired_turns(table, audits).mapInArrow(digest, "_conv long, sha string")
    return (audits.join(digests, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
            .select(*audits.columns, F.coalesce("sha", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))

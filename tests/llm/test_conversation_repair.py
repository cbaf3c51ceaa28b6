"""Repairs against a search of all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from brokerlens.llm.conversation_repair import CODES, cheapest_edits, conversation_audits, repair_report, repaired_turns


def least_edits(turns):
    """(cost, edits, repaired turns) by Dijkstra's search over (turn, roles so far); ``turns`` hold (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, last, kept = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, kept
        if (i, last) in seen:
            continue
        seen.add((i, last))
        wanted = "u" if last in ("", "s", "a") else "a"
        name = {"u": "user", "a": "assistant"}[wanted]
        heapq.heappush(heap, (cost + 3, edits + "I", i, wanted, (*kept, (name, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, kept))
            if fault in ("none", "truncated"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", i + 1, wanted, (*kept, (name, text))))
                if role[:1] == wanted or role[:1] == "s" and last == "":
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, role[0], (*kept, (role, text))))


def test_edits_are_the_cheapest_and_first():
    made = random.Random(7)
    for n in [0, 1, 2, 3, 4, 5, 9, 16, 17, 40] * 60:
        codes = "".join(made.choices([*CODES], [9 if c in "ABC" else 1 for c in CODES], k=n))
        assert cheapest_edits(codes) == least_edits([(CODES[c][0], "", CODES[c][1]) for c in codes])[:2], codes


def test_whole_repairs(spark):
    """Conversations made up for the test, with missing numbers, nulls, copies, empty and unfinished turns."""
    made, rows = random.Random(8), []
    for conv in range(80):
        n = made.choice([1, 2, 5, 9, 150])
        for turn in range(n):
            for _ in range(made.choice([0, *[1] * 12, 2])):
                rows.append((conv if conv else None, turn if made.random() < 0.97 else None, made.choices(["system", "user", "assistant", None, "tool"], [1, 8, 8, 1, 1])[0],
                             made.choices([f"{made.choice('ab')} {turn}.", f"cut {turn}", " \n", None, "Again?\n "], [12, 2, 1, 1, 1])[0]))
    rows += [row for row in rows if made.random() < 0.05]
    made.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as part", "'x' as codes", "2 as place")
    found = {r.conv_id: r for r in repair_report(table).collect()}
    assert set(found) == {r[0] for r in rows}
    audits = conversation_audits(table)
    kept = {}
    for r in sorted(repaired_turns(table, audits).collect(), key=lambda r: r.place):
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    order = {r: r[4] for r in table.selectExpr("conv_id", "turn", "role", "text", "xxhash64(coalesce(role, ''), coalesce(text, ''))").distinct().collect()}
    place = {tuple(r)[:4]: h for r, h in order.items()}
    for conv, r in found.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, place[x]))
        turns, seen = [], set()
        for _, _, role, text in own:
            role, text = role or "", text or ""
            ends = re.findall(r"[^\x20\x09-\x0D]", text)
            turns.append((role, text, "blank" if not ends else "duplicate" if (role, text) in seen else "none" if ends[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        cost, edits, repaired = least_edits(turns)
        numbers = {x[1] for x in own if x[1] is not None}
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits)
        assert kept.get(conv, []) == [*repaired]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
    assert repair_report(table.limit(0)).count() == 0

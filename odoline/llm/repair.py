"""Repair of conversations whose turns are out of order, doubled, empty or cut off.

A sound conversation is an optional system turn, then pairs of a user and an
assistant turn; no turns at all are sound too.  Each turn can be kept, given
to another speaker or deleted, and an empty turn can be inserted anywhere.
Blank turns and repeats have to be deleted; to leave a turn in that breaks
off costs extra.

The cheapest way is a lightest derivation, found as Knuth's generalisation of
shortest paths finds it.  An item says that the first i turns are repaired and
whose turn comes next.  A rule makes a heavier item from an item and an edit:
costs add up, and the edits' initials are joined.  Items wait in an agenda
ordered by (cost, initials).  Neither ever falls along a derivation, so the
first time an item comes off the agenda it is final, and so is the goal.

A long conversation is repaired a block of turns at a time: only the final
items at the block's end (at most four) start the next agenda.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from odoline.llm.batches import fields_of

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

#: What edits cost, and what a turn that breaks off adds where it stays.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
LEFT_TRUNCATED = 5

#: From who spoke last (nobody, system, user, assistant) by who speaks now.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ENDS = ("", "a")
SPEAKERS = {"u": "user", "a": "assistant"}
BLOCK = 256

RESULT = (
    "turns bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "cost bigint, audit string, repaired array<struct<role:string,text:string>>"
)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, a repeat of an earlier turn, or without an end mark."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append(BLANK if not text else DUPLICATE if turn in seen else None if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return found


def _block_items(block: list[tuple[str, str | None]], entering: dict, last: bool) -> dict:
    """Lightest (cost, initials by block) of every state at the end of a block of (role initial, fault).

    Turns are inserted before a turn of the block, and after all turns only at
    the end of the conversation, so no two ways differ by where a block ends.
    """
    agenda = [(cost, before, "", 0, state) for state, (cost, before) in entering.items()]
    heapq.heapify(agenda)
    final, at_end = set(), {}
    while agenda:
        cost, before, audit, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        follow = NEXT[state]
        steps = [(INSERT, i, follow[s], 0) for s in SPEAKERS if s in follow]
        if i == len(block):
            at_end[state] = (cost, (*before, audit))
            if not last:
                continue
            if state in ENDS:
                return {state: at_end[state]}
        else:
            initial, fault = block[i]
            steps.append((DELETE, i + 1, state, 0))
            if fault not in (BLANK, DUPLICATE):
                extra = LEFT_TRUNCATED if fault else 0
                steps += [(REROLE, i + 1, follow[s], extra) for s in SPEAKERS if s in follow]
                if initial in follow:
                    steps.append((KEEP, i + 1, follow[initial], extra))
        for edit, place, after, extra in steps:
            if (place, after) not in final:
                heapq.heappush(agenda, (cost + COSTS[edit] + extra, before, audit + edit, place, after))
    return at_end


def cheapest_edits(turns: list[tuple[str, str | None]], block: int = BLOCK) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of (role initial, fault), the first in ASCII order of equal ones.

    An item met on its way out of one block enters the next one; a block's
    end is left only by an edit of a turn, so an insertion there belongs to
    what follows.
    """
    items = {"": (0, ())}
    for start in range(0, max(1, len(turns)), block):
        part = turns[start : start + block]
        last = start + block >= len(turns)
        items = _block_items(part, items, last)
    ((cost, audit),) = items.values()
    return cost, "".join(audit)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns that edits leave, as role and text."""
    rest, state, repaired = iter(turns), "", []
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(SPEAKERS[s] for s in SPEAKERS if s in NEXT[state])
        state = role[0]
        repaired.append({"role": role, "text": text})
    return repaired


def repair_turns(rows: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, from rows of turn, role and text in order."""
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    numbers = [r["turn"] for r in rows if r["turn"] is not None]
    cost, audit = cheapest_edits(list(zip(initials, found, strict=True)))
    pairs = zip(initials, initials[1:], strict=False)
    return {
        "turns": len(turns),
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        BLANK: found.count(BLANK), DUPLICATE: found.count(DUPLICATE), TRUNCATED: found.count(TRUNCATED),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in pairs),
        "cost": cost, "audit": audit, "repaired": apply_edits(turns, audit),
    }


def repair_conversations(turns: DataFrame, key: str = "conv_id", present: Column | None = None) -> DataFrame:
    """One row for each conversation: key, counts of faults, cost and initials of the edits, and the repaired turns.

    ``turns`` has the key, turn, role and text.  Turns are taken in the order
    of turn (NULL first), then role and text, so equal rows and ties have one
    result.  NULL roles and texts count as empty; a turn whose role doesn't
    begin with s, u or a can't be kept as it is.  ``gaps`` counts the numbers
    missing between the first and last turn.  Rows for which ``present`` isn't
    true only name their conversation; one without other rows has zeros and no
    turns.  A conversation has to fit a task, as it does where it is trained on.
    """
    row = F.struct(F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    present = F.lit(True) if present is None else present
    grouped = turns.groupBy(key).agg(F.sort_array(F.collect_list(F.when(present, row))).alias("rows_in"))
    names = re.findall(r"(\w+) (?:bigint|string|array)", RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                results = [repair_turns(rows) for rows in part.column("rows_in").to_pylist()]
                columns = [pa.array([r[n] for r in results], types[n]) for n in names]
                yield pa.RecordBatch.from_arrays([part.column(key), *columns], names=[key, *names])

    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    types = dict.fromkeys(names, pa.int64()) | {"audit": pa.string(), "repaired": pa.list_(turn_type)}
    return grouped.mapInArrow(run, ", ".join([*fields_of(grouped, [key]), RESULT]))


def repair_report(turns: DataFrame, key: str = "conv_id", present: Column | None = None) -> DataFrame:
    """The repaired conversations with a digest of their turns (``role:text``, one a line) in place of these."""
    text = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    repaired = repair_conversations(turns, key, present)
    return repaired.withColumn("repaired_sha256", F.sha2(text, 256)).drop("repaired", "turns")

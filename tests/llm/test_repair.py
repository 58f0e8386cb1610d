"""Cheapest repairs of conversations against a search of all edits."""

from __future__ import annotations

import random
import re

from odoline.llm.repair import BLANK, DUPLICATE, TRUNCATED, cheapest_edits, repair_conversations, repair_report

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id int, turn int, role string, text string"


def edits_by_search(turns: list[tuple]) -> tuple[int, str]:
    """The cheapest edits of (role initial, fault) among all that could be no dearer than deleting everything."""
    best = (2 * len(turns), "D" * len(turns))
    waiting = [(0, "", "", 0)]
    while waiting:
        i, roles, audit, cost = waiting.pop()
        if cost > best[0]:
            continue
        waiting += [(i, roles + s, audit + "I", cost + 5) for s in "ua"]
        if i == len(turns):
            best = min(best, (cost, audit)) if SOUND.match(roles) else best
            continue
        initial, fault = turns[i]
        waiting.append((i + 1, roles, audit + "D", cost + 2))
        if fault in (None, TRUNCATED):
            more = cost + 5 * (fault == TRUNCATED)
            waiting.append((i + 1, roles + initial, audit + "K", more))
            waiting += [(i + 1, roles + s, audit + "R", more + 1) for s in "ua"]
    return best


def test_edits_are_the_cheapest_whatever_the_block():
    rng = random.Random(3)
    for _ in range(400):
        turns = [(rng.choice("suaua?"), rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randrange(7))]
        wanted = edits_by_search(turns)
        assert [cheapest_edits(turns, block) for block in (1, 2, 100)] == [wanted] * 3, turns


def test_repaired_turns(spark):
    # Made-up chats: a doubled question with a cut-off answer, a sound one, only blanks, none of its rows present.
    rows = [
        (1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 2, "assistant", "Because it"), (1, 3, "assistant", "Because."),
        (2, None, "system", "Be brief."), (2, 1, "user", "Hm?"), (2, 2, "assistant", "Yes!"),
        (3, 5, None, None), (3, 9, "user", " \n"), (4, 1, "user", "Gone."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in repair_conversations(turns, present=turns.conv_id != 4).collect()}
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [found[1][c] for c in columns] == [1, 0, 1, 1, 2, 4, "KDDK"]
    assert [tuple(t) for t in found[1]["repaired"]] == [("user", "Why?"), ("assistant", "Because.")]
    assert [found[2][c] for c in columns] == [0, 0, 0, 0, 0, 0, "KKK"]
    assert [found[3][c] for c in columns] == [3, 2, 0, 0, 1, 4, "DD"]
    assert [found[4][c] for c in columns] == [0, 0, 0, 0, 0, 0, ""]
    assert found[4]["repaired"] == []


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(5001)]
    row = repair_report(spark.createDataFrame(rows, SCHEMA)).first()
    # One user turn is too many, and only without the last do the others still take turns.
    assert (row["cost"], row["audit"]) == (2, "K" * 5000 + "D")
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []

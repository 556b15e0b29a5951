"""Conversation repair against a search of all edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re

from econpanel.llm.repair import Costs, cheapest_edits, repair_conversations, repair_digests

TURNS = "conv_id long, turn long, role string, text string, audit string"


def edits_by_search(initials: list[str], found: list[str | None], costs: Costs) -> tuple[int, str]:
    """The cheapest of all ways to edit the turns, of equal ones the first in the alphabet."""
    limit = len(initials) * costs.delete
    ways = []

    def go(i: int, roles: str, audit: str, cost: int) -> None:
        if cost > limit:
            return
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            ways.append((cost, audit))
        for role in "ua":
            go(i, roles + role, audit + "I", cost + costs.insert)
        if i < len(initials):
            go(i + 1, roles, audit + "D", cost + costs.delete)
            if found[i] not in ("blank", "duplicate"):
                extra = costs.truncated if found[i] else 0
                go(i + 1, roles + initials[i], audit + "K", cost + extra)
                for role in "ua":
                    go(i + 1, roles + role, audit + "R", cost + extra + costs.rerole)

    go(0, "", "", 0)
    return min(ways)


def test_edits_are_the_cheapest_and_then_the_first_in_the_alphabet():
    rng = random.Random(3)
    for k in range(400):
        n = rng.randint(0, 4)
        initials = rng.choices("suax", k=n)
        found = rng.choices([None, "blank", "duplicate", "truncated"], [5, 1, 1, 2], k=n)
        costs = Costs() if k % 2 else Costs(rng.randint(0, 3), rng.randint(1, 3), rng.randint(2, 6), rng.randint(0, 5))
        assert cheapest_edits(initials, found, costs) == edits_by_search(initials, found, costs)


def test_faults_are_counted_and_mended(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"),
        (1, 1, "user", "Hello.", "x"),
        (1, 1, "user", "Hello.", "x"),
        (1, 3, "user", "Good day!", "x"),
        (1, 4, "assistant", " \n", "x"),
        (1, 6, "user", "What now", "x"),
        (2, None, None, None, None),
        (2, None, None, None, None),
    ]
    names = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, TURNS), names).collect()}
    assert found[1][1:8] == (2, 1, 1, 1, 2, 7, "KKDRDD")
    kept = [("system", "Be kind."), ("user", "Hello."), ("assistant", "Good day!")]
    assert [tuple(t) for t in found[1].repaired] == kept
    assert found[2][1:] == (0, 2, 0, 0, 1, 4, "DD", [])
    assert found[3][1:] == found[None][1:] == (0, 0, 0, 0, 0, 0, "", [])


def test_an_inserted_turn_is_empty_and_fits(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello.", "x")], TURNS)
    (found,) = repair_conversations(rows, costs=Costs(delete=9, insert=1)).collect()
    assert (found.cost, found.audit) == (1, "KI")
    assert [tuple(t) for t in found.repaired] == [("user", "Hello."), ("assistant", "")]


def test_no_turns_and_very_long_conversations(spark):
    assert repair_digests(spark.createDataFrame([], TURNS)).collect() == []
    rows = [(1, i, ("user", "assistant")[i % 2], f"Text {i}." * (9999 if i == 5 else 1), "") for i in range(3000)]
    (found,) = repair_digests(spark.createDataFrame(rows, TURNS)).collect()
    assert (found.cost, found.audit) == (0, "K" * 3000)

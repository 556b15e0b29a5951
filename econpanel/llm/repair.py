"""Conversation repair: the cheapest edits that make roles alternate and leave no faulty turn.

Every edit of a turn is a step through a small graph of what may follow what. Costs and the letters of
the edits are added up in one integer: its high digits hold the cost, and below them every letter has a
digit of its own, by its place, with zeros behind the last. The smallest integer is therefore the
cheapest way, and of equally cheap ones the first in the alphabet, and its low digits read as the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = tuple(".!?")
#: The edits in the order of the alphabet, which their digits follow from 1.
LETTERS = "DIKR"
DIGIT_BITS = 3

#: What may follow each state of a conversation: an optional system turn, then pairs of user and assistant.
STEPS = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("user", "a"): "pair",
    ("pair", "u"): "user",
}
COMPLETE = ("start", "pair")
ALLOWED_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}


class Costs(NamedTuple):
    """What edits cost; `truncated` is added for a truncated turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn (role, text): blank, duplicate, truncated or None."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].rstrip(WHITE_SPACE)
        if not said:
            found.append("blank")
        elif turn in seen:
            found.append("duplicate")
        else:
            found.append(None if said.endswith(SENTENCE_ENDS) else "truncated")
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], found: list[str | None], costs: Costs) -> tuple[int, str]:
    """The cost of the cheapest edits and their letters in order."""
    n = len(initials)
    # Deleting a neighbour instead of inserting keeps the order of roles, and deleting all turns is a way too.
    most = 0 if costs.insert > 2 * costs.delete else n * costs.delete // costs.insert
    width = n + most

    def edge(cost: int, letter: str, place: int) -> int:
        return (cost << DIGIT_BITS * width) + (LETTERS.index(letter) + 1 << DIGIT_BITS * (width - 1 - place))

    # The smallest sum for every state and number of inserted turns.
    best = {("start", 0): 0}

    def reach(ways: dict[tuple[str, int], int], state: str | None, inserted: int, total: int) -> None:
        if state and total < ways.get((state, inserted), total + 1):
            ways[state, inserted] = total

    for i in range(n + 1):
        for inserted in range(most):
            for state in [s for s, k in best if k == inserted]:
                total = best[state, inserted] + edge(costs.insert, "I", i + inserted)
                for role in ROLES:
                    reach(best, STEPS.get((state, role)), inserted + 1, total)
        if i == n:
            break
        ways: dict[tuple[str, int], int] = {}
        extra = costs.truncated if found[i] == "truncated" else 0
        for (state, inserted), total in best.items():
            place = i + inserted
            reach(ways, state, inserted, total + edge(costs.delete, "D", place))
            if found[i] not in ("blank", "duplicate"):
                reach(ways, STEPS.get((state, initials[i])), inserted, total + edge(extra, "K", place))
                for role in ROLES:
                    reach(ways, STEPS.get((state, role)), inserted, total + edge(costs.rerole + extra, "R", place))
        best = ways
    total = min(total for (state, _), total in best.items() if state in COMPLETE)
    digits = [total >> DIGIT_BITS * k & (1 << DIGIT_BITS) - 1 for k in reversed(range(width))]
    return total >> DIGIT_BITS * width, "".join(LETTERS[d - 1] for d in digits if d)


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after edits; what came before decides which role a changed or inserted turn gets."""
    rest, out, state = iter(turns), [], "start"
    for letter in audit:
        turn = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        initial = turn[0][:1] if letter == "K" else "a" if state == "user" else "u"
        out.append(turn if letter == "K" else (ROLES[initial], turn[1]))
        state = STEPS[state, initial]
    return out


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, costs: Costs = Costs()) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired turns.

    `turns` holds conv_id, turn, role and text. A turn without words is `blank`, one whose role and text
    came before a `duplicate`, and one that does not end a sentence `truncated`; only its first fault
    counts. Edits keep a turn, change its role to user or assistant, delete it, or insert an empty one;
    blank turns and duplicates have to go. What is left is empty, or pairs of user and assistant turns,
    with a system turn before them or not; roles are told apart by their first letter.

    Returns conv_id; gaps, the turn numbers missing between the first and the last; the counts blank,
    duplicate and truncated; illegal, the neighbours whose roles must not follow each other; cost; audit,
    the letters of the edits in order (D, I, K, R), of equally cheap ones the first in the alphabet; and
    `repaired`, an array of (role, text).

    Turns are sorted by turn, role and text, null turns first, so ties and repeated rows have one order.
    Null roles and texts count as one space. Conversations that only `conversations` names (by conv_id)
    have no turns, no faults and no edits. Other columns are not used. A repaired conversation is one row,
    so it has to fit in one.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    numbers = F.filter("turns.turn", lambda t: t.isNotNull())
    span = F.array_max(numbers) - F.array_min(numbers) + 1
    grouped = (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("gaps", F.coalesce(span - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long"))
    )
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
        grouped = ids.join(grouped, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), "turns"
        )
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    repaired_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: dict[str, list] = {name: [] for name in (*counts, "audit", "repaired")}
            for held in batch.column("turns"):
                said = [(t["role"], t["text"]) for t in held.as_py() or []]
                initials, found = [role[:1] for role, _ in said], faults(said)
                cost, audit = cheapest_edits(initials, found, costs)
                for fault in counts[:3]:
                    rows[fault].append(found.count(fault))
                pairs = zip(initials, initials[1:], strict=False)
                rows["illegal"].append(sum(a + b not in ALLOWED_PAIRS for a, b in pairs))
                rows["cost"].append(cost)
                rows["audit"].append(audit)
                rows["repaired"].append([{"role": role, "text": text} for role, text in apply_edits(said, audit)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    batch.column("gaps"),
                    *(pa.array(rows[name], pa.int64()) for name in counts),
                    pa.array(rows["audit"], pa.string()),
                    pa.array(rows["repaired"], repaired_type),
                ],
                ["conv_id", "gaps", *rows],
            )

    kind = turns.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{name} long" for name in ("gaps", *counts))
    schema = f"conv_id {kind}, {longs}, audit string, repaired array<struct<role: string, text: string>>"
    return grouped.select("conv_id", "gaps", "turns").mapInArrow(repair, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The faults and edits of every conversation, and a digest of the repaired one."""
    lines = F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text))
    digest = F.sha2(F.array_join(lines, "\n").cast("binary"), 256)
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", digest).drop("repaired")

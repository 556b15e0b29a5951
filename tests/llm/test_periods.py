"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import random

import pytest

from econpanel.llm.periods import find_runs, run_digests


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch that keeps a period, for each period from 1, unless a smaller one fits it too."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    out: list[str | None] = [None, "", " \n", "a a a a a", "a a a a a a", "a b " * 4, "é é é\té é é é", "x " * 2000]
    for _ in range(400):
        words: list[str] = []
        for _ in range(rng.randint(0, 8)):
            period = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 6))
            words += (period * rng.randint(1, 7))[: rng.randint(1, 30)]
        out.append(" ".join(words))
    return [*out, *out[-20:]]


def test_runs_equal_a_search_of_every_period(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        want = runs_by_search(words)
        assert [tuple(r) for r in row.runs] == want
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(want, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.strongest and tuple(row.strongest)) == best


def test_a_text_without_runs_has_no_strongest_one(spark):
    rows = [(1, "one two three"), (2, "go on " * 5), (3, "one two three four " * 50_000)]
    found = {r.doc_id: r for r in run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][1:6] == (0, None, None, None, None)
    assert found[2][1:6] == (1, 0, 10, 2, 5000)
    assert found[3][1:6] == (1, 0, 200_000, 4, 50_000_000)

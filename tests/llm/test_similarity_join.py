"""The similarity join against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random

import pytest

from econpanel.llm import similarity_join
from econpanel.llm.meetings import confirmed
from econpanel.llm.similarity_join import group_similar


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    """The smallest id that each text reaches, by comparing all pairs of sets of word runs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in texts}

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in texts:
            a, b = sets[i], sets[j]
            if j < i and a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and find(i) != find(j):
                common = len(a & b)
                if 100 * common >= percent * (len(a) + len(b) - common):
                    low, high = sorted((find(i), find(j)))
                    root[high] = low
    return {i: find(i) for i in texts}


def found(spark, texts: dict[int, str | None], size: int) -> dict[int, int]:
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, root string")
    return {r.doc_id: r.component_id for r in group_similar(rows, size).collect()}


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_a_comparison_of_all_pairs(spark, size):
    rng = random.Random(size)
    originals = [[f"w{rng.randrange(400)}" for _ in range(rng.randint(20, 200))] for _ in range(10)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "One", 5: "one two", 6: "deep " * 20_000}
    for i in range(10, 400):
        words = list(rng.choice(originals))
        for _ in range(rng.randint(0, len(words) // 12)):
            words[rng.randrange(len(words))] = f"v{rng.randrange(1000)}"
        texts[i] = " ".join(words)
    assert found(spark, texts, size) == components(texts, size, 80)


def test_partners_among_many_texts_that_are_nearly_as_close(spark):
    """All texts share 78 percent of their unions, and each has one partner with which it shares 82."""
    core = [f"c{k}" for k in range(1752)]
    texts = {}
    for pair in range(150):
        both = [f"p{pair}x{k}" for k in range(50)]
        for side in range(2):
            texts[2 * pair + side] = " ".join([*core, *both, *(f"o{pair}x{side}x{k}" for k in range(198))])
    assert found(spark, texts, 1) == {i: i - i % 2 for i in texts}


def test_a_set_in_many_pairs_is_compared_with_all_partners(spark):
    sets = spark.createDataFrame([(i, [1, 2, 3, 4 + i % 2]) for i in range(1500)], "id long, shingles array<long>")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 1500)], "a long, b long")
    assert sorted(r.b for r in confirmed(pairs, sets, 80).collect()) == list(range(2, 1500, 2))


def test_versions_of_one_text_are_joined_without_searching_for_their_pairs(spark, monkeypatch):
    rng = random.Random(4)
    original = [f"w{k}" for k in range(300)]
    texts = {300: " ".join(original)}
    for i in range(300):
        words = list(original)
        for k in rng.sample(range(1, 299, 2), 12):
            words[k] = f"v{i}x{k}"
        texts[i] = " ".join(words)
    searched = []

    def search(*args):
        pairs = search_trees(*args)
        searched.append(pairs.count())
        return pairs

    search_trees = similarity_join.search_trees
    monkeypatch.setattr(similarity_join, "search_trees", search)
    assert found(spark, texts, 2) == dict.fromkeys(texts, 0)
    assert sum(searched) < 30

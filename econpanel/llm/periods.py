"""Periodic runs: stretches of a text in which the same words come round again and again.

Two places of a run that lie one period apart go on alike until the run ends, so they are suffixes with
a long common prefix. The suffixes of a text are therefore sorted, and classes of suffixes are united
by decreasing length of their common prefix, as Kruskal's algorithm unites trees by decreasing weight.
Each class keeps its positions in order. Where a union makes two positions neighbours, and they lie
closer together than they agree, a run starts at the first of them.

Only stretches in which every short window of words recurs can hold runs. They are cut out first, so
that ordinary prose costs no more than hashing its words.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from fractions import Fraction
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpanel.llm.words import SPACED, Words, chunks, cut, hashes, mix, text_bytes, whole_windows, windows

#: A run has at least this many words, and its period fits into it at least this many times.
MIN_WORDS, MIN_TIMES = 6, 4
#: Words that a run's first two periods have in common at least, counted from the start of each.
SHARED = MIN_WORDS - 1
#: Rounds in which stretches without runs are cut away; more would only save time.
CUTS = 8


def recurring_stretches(words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches begin and end whose windows of SHARED words all recur in the same stretch."""
    at = np.flatnonzero(whole_windows(words, SHARED))
    window = windows(codes, SHARED)
    stretch = words.text_of[at]
    for _ in range(CUTS):
        keys = mix(stretch) ^ window[at]
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        again = np.zeros(len(at), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        done = again.all()
        at, text = at[again], words.text_of[at[again]]
        stretch = np.cumsum(np.concatenate([[0], (np.diff(at) != 1) | (np.diff(text) != 0)])[: len(at)])
        if done:
            break
    first = np.flatnonzero(np.diff(stretch, prepend=-1))
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return at[first], at[last] + SHARED


def sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and the place of each suffix in it, by prefix doubling."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    step = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        keys = rank * (len(rank) + 1) + following
        order = np.argsort(keys, kind="stable")
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if rank[order[-1]] == len(rank) - 1:
            return order, rank
        step *= 2


def common_prefixes(symbols: list[int], order: list[int], rank: list[int]) -> np.ndarray:
    """How many symbols each suffix has in common with the one before it in order."""
    common = [0] * len(symbols)
    n = 0
    for i, place in enumerate(rank):
        if place:
            j = order[place - 1]
            end = len(symbols) - max(i, j)
            while n < end and symbols[i + n] == symbols[j + n]:
                n += 1
            common[place] = n
            n = max(0, n - 1)
        else:
            n = 0
    return np.array(common)


def runs_of(symbols: np.ndarray) -> dict[tuple[int, int], int]:
    """The smallest period of every run, by its start and end."""
    if not len(symbols):
        return {}
    order, rank = sorted_suffixes(symbols)
    word, place = symbols.tolist(), order.tolist()
    common = common_prefixes(word, place, rank.tolist())
    label = list(range(len(word)))
    classes: dict[int, list[int]] = {}
    found: dict[tuple[int, int], int] = {}

    def seed(i: int, j: int, agree: int) -> None:
        period = j - i
        if period + agree >= max(MIN_WORDS, MIN_TIMES * period) and (i == 0 or word[i - 1] != word[j - 1]):
            span = (i, j + agree)
            found[span] = min(period, found.get(span, period))

    by_length = np.argsort(-common, kind="stable")
    for k in by_length[: np.count_nonzero(common >= SHARED)].tolist():
        agree = int(common[k])
        a, b = label[place[k - 1]], label[place[k]]
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            a, large, small = b, small, large
        before = -1
        for x in small:
            at = bisect(large, x)
            if at and large[at - 1] != before:
                seed(large[at - 1], x, agree)
            if at < len(large):
                seed(x, large[at], agree)
            large.insert(at, x)
            label[x] = a
            before = x
        classes[a] = large
    return found


def text_runs(words: Words) -> list[list[tuple[int, int, int]]]:
    """The runs of each text as (start, length, period), by start and then by period."""
    codes = hashes(words.data, words.starts, words.ends)
    out: list[list[tuple[int, int, int]]] = [[] for _ in words.counts]
    starts, ends = recurring_stretches(words, codes)
    if not len(starts):
        return out
    # Stretches lie behind one another, each with words of its own and closed by a word found nowhere else.
    lengths = ends - starts + 1
    offsets = np.cumsum(lengths) - lengths
    stretch = np.repeat(np.arange(len(starts)), lengths)
    at = np.arange(len(stretch)) - offsets[stretch] + starts[stretch]
    symbols = np.append(codes, np.uint64(0))[at] ^ mix(stretch)
    symbols[offsets + lengths - 1] = mix(np.arange(len(starts)) + (1 << 40))
    symbols = np.unique(symbols, return_inverse=True)[1]
    for (start, end), period in runs_of(symbols).items():
        place = int(at[start])
        text = int(np.searchsorted(words.first, place, "right")) - 1
        out[text].append((place - int(words.first[text]), end - start, period))
    for runs in out:
        runs.sort(key=lambda r: (r[0], r[2]))
    return out


def _strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def find_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document, and its text with each run cut down to one period.

    A run is a stretch of words in which each word equals the one a period before it; it has MIN_WORDS
    words or more, holds its smallest period MIN_TIMES times or more, and ends where the next word
    breaks the period. `docs` holds doc_id and text. Returns doc_id; n_words; `runs`, an array of
    (start, length, period) in words from 0, by start; `strongest`, the run that repeats most, of
    equals the first, or null; and `collapsed_text`, the remaining words joined by single spaces. Words
    end at ASCII white space. Null and empty texts have no words and no runs. Repeated rows are judged
    alike; other columns are not used.
    """
    chosen = docs.select("doc_id", "text")
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def as_run(r: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), r, strict=True))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = cut(*text_bytes(part.column("text")), SPACED)
                runs = text_runs(words)
                texts = []
                for k, text in enumerate(part.column("text")):
                    held = (text.as_py() or "").encode().split()
                    kept = np.ones(len(held), bool)
                    for start, length, period in runs[k]:
                        kept[start + period : start + length] = False
                    texts.append(b" ".join(compress(held, kept) if runs[k] else held).decode())
                best = [_strongest(r) for r in runs]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(words.counts, pa.int64()),
                        pa.array([[as_run(r) for r in found] for found in runs], pa.list_(run)),
                        pa.array([r and as_run(r) for r in best], run),
                        pa.array(texts, pa.string()),
                    ],
                    ["doc_id", "n_words", "runs", "strongest", "collapsed_text"],
                )

    span = "struct<start: long, length: long, period: long>"
    kind = chosen.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<{span}>, strongest {span}, collapsed_text string"
    return chosen.mapInArrow(scan, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs every document has, the strongest of them, and digests of all runs and of the
    collapsed text."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return find_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )

"""Quality rules: counts that expose junk, and a logistic regression over hashed n-grams.

The regression sees words, word pairs and runs of four bytes, each hashed into its own table of
weights. A text's score sums the mean weight of each kind, so long and short texts compare. It is
trained on a bounded sample of labelled texts and turned into a probability by Platt scaling on
rows that the training left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from econpanel.llm.training import Adam, column, fit_platt, labelled_sample, sigmoid
from econpanel.llm.words import SPACED, Words, chunks, cut, hashes, mix, text_bytes, whole_windows, windows

TABLE_BITS = 18
#: Labelled rows that the regression learns from, at most.
MAX_TRAINING_ROWS = 3000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts with at least this probability of good quality are kept.
KEEP_PROBABILITY = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LINE = np.ones(256, bool)
LINE[0x0A] = False
#: Bytes that begin a character.
CHARACTER = (np.arange(256) & 0xC0) != 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of `values` between consecutive bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def _repeated(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each code, whether an equal one stands before it, and whether one stands anywhere else."""
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    later, other = np.zeros(len(codes), bool), np.zeros(len(codes), bool)
    later[order[1:]] = same
    other[order[1:]] = same
    other[order[:-1]] |= same
    return later, other


def count_junk(words: Words, codes: np.ndarray) -> dict[str, np.ndarray]:
    """The columns COUNTS of each text, given its words and their hashes.

    n_dup_lines counts lines with a word that equal an earlier line of the text, and n_repeat_words
    the words in any three consecutive ones that occur again in the text, first places included."""
    data, offsets = words.data, words.offsets
    in_word = SPACED[data]
    lines = cut(data, offsets, LINE)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.ends] > filled[lines.starts]
    line_codes = hashes(data, lines.starts, lines.ends) ^ mix(lines.text_of)
    again = np.zeros(len(filled), bool)
    again[filled] = _repeated(line_codes[filled])[0]
    triples = np.flatnonzero(whole_windows(words, 3))
    repeated = np.zeros(len(codes) + 2, bool)
    repeated[triples] = _repeated(windows(codes, 3)[triples] ^ mix(words.text_of[triples]))[1]
    covered = repeated[:-2].copy()
    covered[1:] |= repeated[: max(0, len(codes) - 1)]
    covered[2:] |= repeated[: max(0, len(codes) - 2)]
    return {
        "n_words": words.counts,
        "word_chars": _sums(in_word & CHARACTER[data], offsets),
        "n_symbols": _sums(SYMBOLS[data], offsets),
        "n_dup_lines": _sums(again, lines.first),
        "n_repeat_words": _sums(covered, words.first),
    }


def hashed_features(words: Words, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words, word pairs and four-byte runs: table rows in text order, and each text's bounds.

    Pairs and runs that reach into the next text are few and count to the first one."""
    shift = np.uint64(64 - TABLE_BITS)
    pairs = np.concatenate([windows(codes, 2), codes[-1:]])
    padded = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    n = len(words.data)
    runs = padded[:n] | padded[1 : n + 1] << 8 | padded[2 : n + 2] << 16 | padded[3 : n + 3] << 24
    runs = (runs * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
    return [(codes >> shift, words.first), (pairs >> shift, words.first), (runs, words.offsets)]


@dataclass
class QualityModel:
    """Weights by kind of feature and row, and the scaling of scores to probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def raw(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        total = 0.0
        for weights, (rows, bounds) in zip(self.weights, features, strict=True):
            sums = np.concatenate([[0.0], np.cumsum(weights[rows.astype(np.int64)], dtype=np.float64)])
            total = total + np.diff(sums[bounds]) / np.maximum(np.diff(bounds), 1)
        return total

    def probability(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return sigmoid(self.slope * self.raw(features) + self.offset)


def train(texts: pa.Array, y: np.ndarray, steps: int = 60, rate: float = 0.5) -> QualityModel:
    """Fit the regression on four fifths of the rows and its calibration on the rest.

    Rows of one class alone, or none, give a model that finds every text good or, if all are
    labelled bad, every text bad."""
    model = QualityModel(np.zeros((3, 1 << TABLE_BITS), np.float32), 0.0, 5.0)
    if len(np.unique(y)) < 2:
        model.offset = -5.0 if len(y) and not y.any() else 5.0
        return model
    held = len(y) // 5

    def features(part: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        words = cut(*text_bytes(part), SPACED)
        return hashed_features(words, hashes(words.data, words.starts, words.ends))

    seen, goal = features(texts.slice(held)), y[held:]
    balance = np.where(goal == 1, 0.5 / max(goal.mean(), 1e-3), 0.5 / max(1 - goal.mean(), 1e-3))
    optimiser = Adam([model.weights], rate)
    for _ in range(steps):
        error = (sigmoid(model.raw(seen)) - goal) * balance / len(goal)
        gradient = np.zeros_like(model.weights)
        for k, (rows, bounds) in enumerate(seen):
            lengths = np.diff(bounds)
            each = np.repeat(error / np.maximum(lengths, 1), lengths)
            gradient[k] = np.bincount(rows.astype(np.int64), each, 1 << TABLE_BITS)
        optimiser.step([gradient + 1e-7 * model.weights])
    model.slope, model.offset = fit_platt(model.raw(features(texts.slice(0, held))), y[:held])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Quality counts and verdict of every document, scored in Arrow batches.

    `docs` holds doc_id and text, `labels` doc_id and quality (1 good, 0 bad). Returns doc_id, the
    columns COUNTS, `base_failed` (fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT
    percent of them repeated), `probability` of good quality, and `kept`: not failed, and probably
    good. Words end at ASCII white space. A null text is empty and fails. Repeated rows are judged
    alike; other columns are not used.
    """
    sample = labelled_sample(docs, labels, "quality", max_training_rows)
    model = train(column(sample, "text"), sample["y"].to_numpy())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    selected = docs.select("doc_id", "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words = cut(*text_bytes(part.column("text")), SPACED)
                codes = hashes(words.data, words.starts, words.ends)
                counts = count_junk(words, codes)
                n = counts["n_words"]
                failed = (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                p = shared.value.probability(hashed_features(words, codes))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), **{c: pa.array(counts[c]) for c in COUNTS}}
                    | {"base_failed": failed, "probability": p, "kept": ~failed & (p >= KEEP_PROBABILITY)}
                )

    return selected.mapInArrow(
        score,
        StructType(
            [selected.schema["doc_id"]]
            + [StructField(c, LongType()) for c in COUNTS]
            + [StructField("base_failed", BooleanType()), StructField("probability", DoubleType())]
            + [StructField("kept", BooleanType())]
        ),
    )

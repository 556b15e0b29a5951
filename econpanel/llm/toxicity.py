"""Toxicity: a small convolutional text classifier with thresholds calibrated by language.

Words are hashed to embeddings, filters of several widths run over them, and each filter keeps its
strongest answer anywhere in the text, so one insult in a long text counts as much as in a short
one. A word's embedding sums those of the word and of its first bytes, so that inflected and
compound forms of a known word are understood. The first embedding number starts at how much more
often a word occurs in toxic training texts than chance would have it, which gives the filters
something to find from the first step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from econpanel.llm.training import Adam, column, fit_platt, labelled_sample, sigmoid
from econpanel.llm.words import ALPHANUMERIC, LOWER, chunks, cut, hashes, mix, text_bytes

VOCABULARY_BITS = 20
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Labelled rows that the classifier learns from, at most.
MAX_TRAINING_ROWS = 6000
#: Lengths in bytes of the beginnings that share an embedding.
PREFIXES = (4, 6)
#: Bytes of text hashed at once.
HASHED_BYTES = 1 << 20
#: Words convolved at once.
SLICE = 1 << 17
#: Fewer calibration rows of a language than this leave it at the threshold of all languages.
MIN_LANGUAGE_ROWS = 100


def word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each word the embedding rows that it sums, and each text's first word (and the end).

    Hashing takes many times the memory of the texts, so only a part of them is hashed at once."""
    rows, counts = [np.zeros((0, 1 + len(PREFIXES)), np.int32)], [np.zeros(1, np.int64)]
    for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), size=HASHED_BYTES):
        data, offsets = text_bytes(part.column("text"))
        words = cut(LOWER[data], offsets, ALPHANUMERIC)
        codes = [hashes(words.data, words.starts, words.ends)]
        for n in PREFIXES:
            codes.append(mix(hashes(words.data, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n)))
        rows.append((np.stack(codes, 1) >> np.uint64(64 - VOCABULARY_BITS)).astype(np.int32))
        counts.append(words.counts)
    return np.concatenate(rows), np.cumsum(np.concatenate(counts))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    intercept: np.ndarray
    slope: float = 1.0
    offset: float = 0.0
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def answers(self, rows: np.ndarray, width: int) -> np.ndarray:
        """Each filter of one width at each place of one run of words."""
        held = self.embeddings[rows].sum(1)
        n = len(rows) - width + 1
        weights = self.filters[WIDTHS.index(width)].reshape(width, DIMENSIONS, FILTERS)
        return sum(held[k : k + n] @ weights[k] for k in range(width)) + self.biases[WIDTHS.index(width)]

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Per text, each filter's strongest answer, at least 0."""
        out = np.zeros((len(first) - 1, len(WIDTHS) * FILTERS), np.float32)
        for k, width in enumerate(WIDTHS):
            for start in range(0, len(rows), SLICE):
                part = rows[start : start + SLICE + width - 1]
                if len(part) < width:
                    continue
                found = self.answers(part, width)
                a, b = np.searchsorted(first, [start, start + len(found)], "right")
                texts = np.arange(a - 1, min(b, len(first) - 1))
                lows = np.clip(first[texts] - start, 0, None)
                highs = np.clip(first[texts + 1] - start - width + 1, 0, len(found))
                full = highs > lows
                if full.any():
                    bounds = np.stack([lows[full], highs[full]], 1).ravel()
                    best = np.maximum.reduceat(np.vstack([found, np.zeros((1, FILTERS), np.float32)]), bounds)[::2]
                    place = (texts[full], slice(k * FILTERS, (k + 1) * FILTERS))
                    out[place] = np.maximum(out[place], best)
        return out

    def raw(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.pooled(rows, first) @ self.output + self.intercept[0]

    def score(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.raw(rows, first).astype(np.float64) + self.offset)


def _surprise(rows: np.ndarray, first: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per word, how far its share of toxic texts exceeds chance, in standard deviations."""
    toxic, found = np.zeros(1 << VOCABULARY_BITS), np.zeros(1 << VOCABULARY_BITS)
    for i, label in enumerate(y):
        once = np.unique(rows[first[i] : first[i + 1]])
        found[once] += 1
        toxic[once] += label
    chance = found * y.mean()
    above = toxic - chance
    return (np.sign(above) * np.maximum(np.abs(above) - 1, 0) / np.sqrt(chance + 1)).astype(np.float32)


def train(sample: pa.Table, epochs: int = 3, batch: int = 64, rate: float = 0.01) -> ToxicityModel:
    """Fit the classifier on four fifths of the rows, and its calibration and thresholds on the rest.

    Rows of one class alone, or none, give a model with the same extreme score for every text."""
    random = np.random.default_rng(1)
    n_out = len(WIDTHS) * FILTERS
    model = ToxicityModel(
        np.zeros((1 << VOCABULARY_BITS, DIMENSIONS), np.float32),
        [random.normal(0, 0.1, (w * DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros((len(WIDTHS), FILTERS), np.float32),
        np.full(n_out, 0.1, np.float32),
        np.zeros(1, np.float32),
    )
    y = sample["y"].to_numpy()
    if len(np.unique(y)) < 2:
        model.output[:] = 0
        model.offset = 5.0 if y.any() else -5.0
        return model
    texts, held = column(sample, "text"), len(y) // 5
    rows, first = word_rows(texts.slice(held))
    goal = y[held:]
    model.embeddings[:, 0] = np.clip(_surprise(rows, first, goal) / 2, -2, 2)
    for weights in model.filters:
        weights[::DIMENSIONS] += 0.5
    params = [*model.filters, model.biases, model.output, model.intercept]
    optimiser = Adam(params, rate)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(goal)), max(1, len(goal) // batch)):
            gradients = [np.zeros_like(p) for p in params]
            moved = []
            for i in chosen:
                words = rows[first[i] : first[i + 1]]
                best = np.zeros(n_out, np.float32)
                places = np.full(n_out, -1)
                for k, width in enumerate(WIDTHS):
                    if len(words) >= width:
                        found = model.answers(words, width)
                        at = found.argmax(0)
                        best[k * FILTERS : (k + 1) * FILTERS] = found[at, np.arange(FILTERS)]
                        places[k * FILTERS : (k + 1) * FILTERS] = at
                active = best > 0
                best = np.where(active, best, 0)
                error = (sigmoid(best @ model.output + model.intercept[0]) - goal[i]) / len(chosen)
                gradients[-2] += error * best
                gradients[-1] += error
                back = np.where(active, error * model.output, 0)
                for j in np.flatnonzero(active):
                    k, f = divmod(j, FILTERS)
                    window = words[places[j] : places[j] + WIDTHS[k]]
                    gradients[k][:, f] += back[j] * model.embeddings[window].sum(1).ravel()
                    gradients[len(WIDTHS)][k, f] += back[j]
                    moved.append((window, back[j] * model.filters[k][:, f].reshape(-1, 1, DIMENSIONS)))
            optimiser.step(gradients)
            if moved:
                changes = np.concatenate([g for _, g in moved]) * -rate
                np.add.at(model.embeddings, np.concatenate([w for w, _ in moved]), changes)
    _calibrate(model, sample.slice(0, held))
    return model


def _calibrate(model: ToxicityModel, rows: pa.Table) -> None:
    """Scale scores to probabilities, and set the threshold with the fewest errors per language."""
    y = rows["y"].to_numpy()
    raw = model.raw(*word_rows(column(rows, "text")))
    model.slope, model.offset = fit_platt(raw.astype(np.float64), y)
    scores = sigmoid(model.slope * raw + model.offset)
    steps = np.linspace(0.3, 0.7, 41)

    def fewest_errors(chosen: np.ndarray) -> float:
        errors = [((scores[chosen] >= t) != y[chosen]).sum() for t in steps]
        return float(np.mean(steps[np.asarray(errors) == min(errors)]))

    langs = np.asarray(rows["lang"].to_pylist(), dtype=object)
    model.threshold = fewest_errors(np.ones(len(y), bool))
    for lang in {x for x in langs if x is not None}:
        if (langs == lang).sum() >= MIN_LANGUAGE_ROWS:
            model.thresholds[lang] = fewest_errors(langs == lang)


def score_toxicity(docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """`docs` with `toxicity`, the probability that its text is toxic, and the verdict `rejected`.

    `docs` holds doc_id and text, and may hold lang, which chooses the threshold of the verdict and
    never enters the score. `labels` holds doc_id and toxic (1 or 0). Null texts are empty and get
    the score of a text without words; unknown and null languages get the common threshold. Other
    columns pass through, but ones with the names of the results are replaced.
    """
    model = train(labelled_sample(docs, labels, "toxic", max_training_rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("toxicity", "rejected")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in chunks(batch):
                scores = model.score(*word_rows(part.column("text")))
                langs = part.column("lang").to_pylist() if "lang" in part.schema.names else [None] * len(scores)
                limits = np.array([model.thresholds.get(x, model.threshold) for x in langs])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores), pa.array(scores >= limits)],
                    [*part.schema.names, "toxicity", "rejected"],
                )

    results = [StructField("toxicity", DoubleType()), StructField("rejected", BooleanType())]
    return kept.mapInArrow(score, StructType([*kept.schema.fields, *results]))

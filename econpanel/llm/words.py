"""Words of whole text batches as numpy arrays: bounds, 64-bit hashes and sums per document.

A batch of texts is one Arrow string column, so all of its characters lie in one UTF-8 buffer.
Separators are ASCII, and no byte of a multi-byte character is ASCII, so words can be cut from the
bytes without decoding. Every step is one array operation over the batch, whatever the number and
length of its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of the words that end at ASCII white space: everything but space, tab, LF, VT, FF and CR.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of alphanumeric words: digits, letters and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: Each byte with ASCII capitals made small.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

#: Texts of about this many bytes are worked on at once, which bounds a task's memory.
CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix generator)."""
    x = np.asarray(x, np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(256)) | np.uint64(1)


@dataclass
class Words:
    """Words of a batch in order. `starts` and `ends` are byte offsets into `data`, `first` has the
    index of each text's first word and, at the end, the number of words."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a string column as bytes, and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def cut(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Cut texts into runs of the bytes that `letters` marks. No word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]] if len(edges) else edges
    begins[joined] = stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order, not empty and do not overlap.

    A hash sums byte code x position code over the span, so equal spans agree wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(before, lengths)
    held = data[place + np.repeat(starts, lengths)]
    codes = mix(np.arange(int(lengths.max())) + 1000)
    return mix(np.add.reduceat(BYTE_CODES[held] * codes[place], before) + lengths.astype(np.uint64))


def windows(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each `size` consecutive codes, by the index of the first."""
    n = max(0, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + codes[k : k + n]
    return mix(out)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Whether the window that starts at each word lies in one text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return left >= size


def chunks(batch: pa.RecordBatch, text: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes of text each; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end

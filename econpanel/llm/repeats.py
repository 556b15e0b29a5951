"""Remove passages that occurred before, anywhere in the corpus, with repeated-phrase automata.

A phrase is a window of consecutive words. Documents are dealt into blocks of about BLOCK_BYTES, and
each block reports every phrase once, at its first place in the block. Reports meet by an anchor, the
smallest hash of the short runs in the phrase: equal phrases have equal anchors, and neighbouring
phrases mostly share one, so they travel in one row. Of equal phrases, those of later documents are
confirmed as repeats. Each block then compiles the anchoring runs of its repeats into Aho-Corasick
automata, whose letters are words, and streams its documents through them to locate every occurrence;
around each, the whole phrases are compared.

A passage that many documents share is reported once per block, and no document is ever compared
with a phrase that its block does not hold, so the work grows with the corpus and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpanel.llm.words import SPACED, Words, cut, hashes, mix, text_bytes, whole_windows, windows

#: Text per block; with at most AUTOMATON_RUNS runs per automaton it bounds a task's memory.
BLOCK_BYTES = 2 << 20
AUTOMATON_RUNS = 100_000
#: Words of the short runs whose smallest hash is a phrase's anchor.
ANCHOR_WORDS = 8
#: Bytes of a phrase's code beside its anchor; together they hold 104 bits.
CODE_BYTES = 5
#: Letters begin after the surrogates of UTF-16, which no string may hold.
FIRST_LETTER, LETTERS = 0xE000, 1_050_000
#: Stands for a null doc_id, which comes before all others.
NO_ID = -(2**63)


def _phrases(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a block and their hashes, where its phrases start, and their anchors and codes."""
    words = cut(*text_bytes(texts), SPACED)
    codes = hashes(words.data, words.starts, words.ends)
    starts = np.flatnonzero(whole_windows(words, size))
    short = min(ANCHOR_WORDS, size)
    runs = windows(codes, short)
    anchors = runs[starts]
    for k in range(1, size - short + 1):
        np.minimum(anchors, runs[starts + k], out=anchors)
    return words, codes, starts, anchors, windows(codes, size)[starts] >> np.uint64(64 - 8 * CODE_BYTES)


def _sorted_block(block: pa.Table) -> tuple[np.ndarray, pa.Array]:
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    texts = block["text"].cast(pa.large_string()).combine_chunks()
    return block["id"].to_numpy(), texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)


def _first_places(keys: np.ndarray) -> np.ndarray:
    """The index of the first of each group of equal keys, in order."""
    return np.sort(np.unique(keys, return_index=True)[1])


def remove_repeats(docs: DataFrame, phrase_words: int = 20) -> DataFrame:
    """Every document without the words of phrases that start earlier in the corpus.

    `docs` holds doc_id and text. A word goes if some window of `phrase_words` consecutive words over
    it has the same words as a window that starts earlier: in a document with a smaller doc_id, or
    before it in the same one. Returns doc_id, n_words, `removed`, the word ranges taken out as
    (start, end), n_removed and `kept_text`, the other words joined by single spaces. Words end at
    ASCII white space. Null texts have no words, shorter texts lose none, and a null doc_id comes
    before all others. Of repeated rows the first counts as the earlier document. Other columns are
    not used.
    """
    chosen = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // BLOCK_BYTES + 1

    def block_of(rows: DataFrame) -> DataFrame:
        return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))

    blocks = block_of(chosen)

    def report(block: pa.Table) -> pa.Table:
        """A row per run of phrases with one anchor: anchor, document and the phrases' codes."""
        ids, texts = _sorted_block(block.select(["id", "text"]))
        words, _, starts, anchors, codes = _phrases(texts, phrase_words)
        first = _first_places(mix(anchors) ^ codes)
        owner, anchors, codes = ids[words.text_of[starts[first]]], anchors[first], codes[first]
        new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(owner) != 0)) + 1
        bounds = np.concatenate([[0], new, [len(codes)]]) if len(codes) else np.zeros(1, np.int64)
        packed = np.ascontiguousarray(codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES])
        offsets = pa.py_buffer((bounds * CODE_BYTES).astype(np.int32))
        held = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(packed)])
        runs = bounds[:-1]
        return pa.table({"anchor": anchors[runs].view(np.int64), "id": owner[runs], "codes": held})

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by anchor and document, the phrases that an earlier document has."""
        last, seen = None, np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            held = batch.column("codes")
            lengths = np.diff(np.frombuffer(held.buffers()[1], np.int32, len(held) + 1, held.offset * 4)) // CODE_BYTES
            packed = np.frombuffer(b"".join(held.to_pylist()), np.uint8).reshape(-1, CODE_BYTES)
            codes = np.zeros((len(packed), 8), np.uint8)
            codes[:, :CODE_BYTES] = packed
            anchors = batch.column("anchor").to_numpy()
            keys = mix(np.repeat(anchors, lengths).view(np.uint64)) ^ codes.view("<u8").ravel()
            repeat = np.ones(len(keys), bool)
            repeat[_first_places(keys)] = False
            if anchors[0] == last:
                repeat |= np.isin(keys, seen)
            of_last = keys[np.repeat(anchors == anchors[-1], lengths)]
            seen = np.union1d(seen, of_last) if anchors[-1] == last else np.unique(of_last)
            last = anchors[-1]
            ids = np.repeat(batch.column("id").to_numpy(), lengths)
            yield pa.RecordBatch.from_pydict({"id": ids[repeat], "phrase": keys[repeat].view(np.int64)})

    reports = blocks.groupBy("block").applyInArrow(report, "anchor long, id long, codes binary")
    repeats = block_of(
        reports.repartition("anchor").sortWithinPartitions("anchor", "id").mapInArrow(confirm, "id long, phrase long")
    )

    def locate(block: pa.Table, known: pa.Table) -> pa.Table:
        """Find the block's repeats in its documents and take them out."""
        ids, texts = _sorted_block(block.select(["id", "text"]))
        words, codes, starts, anchors, phrases = _phrases(texts, phrase_words)
        keys = mix(anchors) ^ phrases
        first = _first_places(keys)
        earlier = np.isin(keys[first], known["phrase"].to_numpy().view(np.uint64))
        again = np.ones(len(keys), bool)
        again[first] = False
        wanted = earlier | np.isin(keys[first], keys[again])
        first, earlier = first[wanted], earlier[wanted]
        letters = np.unique(codes, return_inverse=True)[1] % LETTERS + FIRST_LETTER
        stream = letters.astype("<u4").tobytes().decode("utf-32-le")
        short = min(ANCHOR_WORDS, phrase_words)
        reach = phrase_words - short
        one_each = first[np.unique(anchors[first], return_index=True)[1]]
        places = starts[one_each][:, None] + np.arange(reach + 1)
        anchored = windows(codes, short)[places] == anchors[one_each][:, None]
        runs = starts[one_each] + anchored.argmax(1)
        near = np.zeros(len(codes) + 1, np.int64)
        for shard in range(0, len(runs), AUTOMATON_RUNS):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
            for start in runs[shard : shard + AUTOMATON_RUNS].tolist():
                automaton.add_word(stream[start : start + short])
            automaton.make_automaton()
            found = np.fromiter((end for end, _ in automaton.iter(stream)), np.int64) - short + 1
            near += np.bincount(np.maximum(found - reach, 0), minlength=len(near))
            near -= np.bincount(found + 1, minlength=len(near))
        located = np.flatnonzero(np.cumsum(near)[starts] > 0)
        order = np.argsort(keys[first])
        match = np.searchsorted(keys[first][order], keys[located])
        match = order[np.minimum(match, len(first) - 1)] if len(first) else match
        same = keys[first[match]] == keys[located] if len(first) else np.zeros(0, bool)
        gone = starts[located[same][(located[same] != first[match[same]]) | earlier[match[same]]]]
        edges = np.bincount(gone, minlength=len(codes) + 1) - np.bincount(gone + phrase_words, minlength=len(codes) + 1)
        removed = np.cumsum(edges)[:-1] > 0
        rows = []
        for k, text in enumerate(texts.to_pylist()):
            gone = removed[words.first[k] : words.first[k + 1]]
            kept = compress((text or "").encode().split(), ~gone)
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]])))
            spans = [{"start": a, "end": b} for a, b in turns.reshape(-1, 2).tolist()]
            rows.append((ids[k], len(gone), spans, int(gone.sum()), b" ".join(kept).decode()))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "removed": span, "n_removed": pa.int64(), "kept_text": pa.string()}
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})

    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, n_removed long, kept_text string"
    located = blocks.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(locate, schema)
    return located.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """How many words every document has and loses to repeats, and the SHA-256 of what it keeps."""
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )

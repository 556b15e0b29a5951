"""Where documents with similar sets of shingles must meet: at one of their rarest shingles.

Two sets that have most of their union in common share some shingle among the first fifth of each, in
any order that is the same for all sets. With common shingles last in that order, documents meet at few
places and almost only with documents like them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from econpanel.llm.words import LOWER, SPACED, chunks, cut, hashes, mix, text_bytes, windows

#: Groups into which shingles are hashed; a document's numbers of shingles in them are its point. Each
#: coordinate is a byte, and what does not fit in is added up as the point's `excess`.
GROUPS = 128
#: Shingles that come last in the order, the most common ones at its end: those met twice in this many,
#: but no more than the driver holds.
COUNTED_AT_ONCE, MAX_COMMON = 4_000_000, 1_000_000
#: Ids that are sent to all tasks at most; with more, texts are brought to their ids instead.
MAX_SENT_IDS = 1_000_000
#: Pairs that may take the set of one document from one task.
PAIRS_A_COPY = 500


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted hashes; a text with fewer words has one shingle,
    all of its words, and a text without words has none. ASCII capitals count as small letters."""
    data, offsets = text_bytes(texts)
    words = cut(LOWER[data], offsets, SPACED)
    codes = hashes(words.data, words.starts, words.ends)
    shingles = windows(codes, size)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            yield np.unique(shingles[a : b - size + 1])
        else:
            yield windows(codes[a:b], b - a) if b > a else codes[:0]


def set_code(shingles: np.ndarray) -> bytes:
    """A 128-bit code of a set."""
    return np.array([mix(shingles).sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()], ">u8").tobytes()


def n_leading(n: int, percent: int) -> int:
    """How many of its first shingles a set of n has to show: the rest alone is too few for a link."""
    return n - -(-percent * n // 100) + 1 if n else 0


def texts_with(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents with `ids` (id)."""
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    few = ids.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS
    return chosen.join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("id"), "left_semi")


def common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents have, sorted, and how common each is in powers of two: at most MAX_COMMON.

    Any choice gives right results, since it only decides in which order shingles are shown. Those that
    do not repeat within a part of the documents are left out before anything is counted together."""

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held) if held else np.zeros(0, np.uint64), return_counts=True)
        return pa.RecordBatch.from_pydict({"shingle": shingles[n > 1].view(np.int64), "n": n[n > 1]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        total = 0
        for batch in batches:
            for part in chunks(batch):
                for s in shingle_sets(part.column("text"), size):
                    held.append(s)
                    total += len(s)
                    if total > COUNTED_AT_ONCE:
                        yield repeated(held)
                        held, total = [], 0
        yield repeated(held)

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counted.where("n > 2").select("shingle", F.floor(F.log2("n")).cast("int").alias("level")).checkpoint()
    total, lowest = 0, 63
    for level, n in common.groupBy("level").count().orderBy(F.desc("level")).collect():
        total += n
        if total > MAX_COMMON:
            break
        lowest = level
    found = common.where(F.col("level") >= lowest).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["level"].to_numpy()[order].astype(np.uint8)


def points(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document n_shingles, set_code, its point as `counts` and `excess`, and `leading`, the shingles at which it
    meets others, rare ones first."""
    known = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, levels = (np.append(x, x.dtype.type(end)) for x, end in zip(known.value, (2**64 - 1, 0), strict=True))
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for s in shingle_sets(part.column("text"), size):
                    at = np.searchsorted(common, s)
                    level = np.where(common[at] == s, levels[at], 0)
                    leading = s[np.argsort(level, kind="stable")][: n_leading(len(s), percent)]
                    counts = np.bincount((s >> np.uint64(57)).astype(np.int64), minlength=GROUPS)
                    held = np.minimum(counts, 255)
                    excess = int((counts - held).sum())
                    rows.append((len(s), set_code(s), held.astype(np.uint8).tobytes(), excess, leading.view(np.int64)))
                n, codes, counts, excess, leading = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(n, pa.int64()),
                        pa.array(codes, pa.binary()),
                        pa.array(counts, pa.binary()),
                        pa.array(excess, pa.int64()),
                        pa.array(leading, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_code", "counts", "excess", "leading"],
                )

    schema = "doc_id long, n_shingles long, set_code binary, counts binary, excess long, leading array<long>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(place, schema)


def meeting_places(texts: DataFrame, percent: int) -> DataFrame:
    """The shingles at which documents meet that may link: shingle, id, the document's number of shingles
    `n`, `rest`, how many of them come from there on in the order, and `central`, how much company the
    document has at its places. An original has more of it than its versions, which have shingles of their own."""
    n = F.col("n_shingles").cast("int").alias("n")
    shown = texts.select(F.col("doc_id").alias("id"), n, F.posexplode("leading").alias("at", "shingle"))
    visitors = F.count("*").over(Window.partitionBy("shingle")).alias("visitors")
    met = shown.select("shingle", "id", "n", (F.col("n") - F.col("at")).alias("rest"), visitors).where("visitors > 1").checkpoint()
    # Two visitors' sizes and orders tell at once whether they have too little in common. Of places with
    # the same visitors, the first in the order shows as much as all of them.
    place = met.groupBy("shingle").agg(
        F.count("*").alias("visitors"),
        F.bit_xor(F.xxhash64("id")).alias("who"),
        F.min("rest").alias("least"),
        F.sum("rest").alias("rests"),
        F.sum("n").alias("sizes"),
    )
    able = place.where(f"visitors > 2 or {100 + percent} * least >= {percent} * sizes")
    first = able.groupBy("visitors", "who").agg(F.max_by("shingle", F.struct("rests", "shingle")).alias("shingle"))
    company = met.groupBy("id").agg((F.sum(F.floor(F.log2("visitors"))) / F.max("n")).alias("central"))
    return met.join(first.select("shingle"), "shingle").join(company, "id").select("shingle", "id", "n", "rest", "central")


def sets_of(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The full sets of shingles of the documents with `ids` (id), as (id, shingles)."""

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                found = [s.view(np.int64) for s in shingle_sets(part.column("text"), size)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return texts_with(docs, ids).mapInArrow(to_sets, "id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least `percent` percent of their union in common.

    The set of a document in many pairs is copied, and its pairs are dealt out to the copies. Only sets
    that a side needs are sent to it."""
    pairs = pairs.select("a", "b")
    few = pairs.limit(MAX_SENT_IDS + 1).count() <= MAX_SENT_IDS

    def with_set(rows: DataFrame, side: str, other: str) -> DataFrame:
        uses = pairs.groupBy(F.col(side).alias("id")).agg(F.ceil(F.count("*") / PAIRS_A_COPY).cast("int").alias("copies"))
        copied = sets.join(F.broadcast(uses) if few else uses, "id").select(
            F.col("id").alias(side), F.col("shingles").alias(f"set_{side}"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
        )
        busy = uses.where("copies > 1").withColumnRenamed("id", side)
        dealt = rows.join(F.broadcast(busy) if few else busy, side, "left").withColumn(
            "copy", (1 + F.pmod(F.xxhash64(other), F.coalesce("copies", F.lit(1)))).cast("int")
        )
        return dealt.drop("copies").join(copied, [side, "copy"]).drop("copy")

    common = F.size(F.array_intersect("set_a", "set_b"))
    together = F.size("set_a") + F.size("set_b") - common
    return with_set(with_set(pairs, "a", "b"), "b", "a").where(100 * common >= percent * together).select("a", "b")

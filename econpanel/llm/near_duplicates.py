"""Near-duplicate documents by a MinHash LSH forest.

Every document gets a signature of minimum hashes over its word shingles. The forest sorts all
signatures in several orders, each starting at another place of the signature, and takes neighbours
with a long common prefix as candidates. How deep two documents are compared follows from the order
itself: in crowded regions neighbours share long prefixes, elsewhere short ones, so every region
yields a few candidates per document and no bucket ever holds all pairs of a group. In regions with
more documents than that, each is also compared with the leader of the whole region, the text with most copies:
versions of one text are often nearer to their original than to each other. What is still apart in such
regions after that is joined exactly, by the documents' rarest shingles.

Candidates are confirmed on the full sets of shingles. Documents with equal sets are one text to the
search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from econpanel.llm.components import component_of_each, connect, texts_of
from econpanel.llm.meetings import confirmed, meeting_places, points, set_code, sets_of, shingle_sets, texts_with
from econpanel.llm.similarity_join import link_all
from econpanel.llm.words import chunks, mix

ORDERS = 24
#: Signature values in which candidates must agree at least, and values that an order sorts by.
MIN_DEPTH, MAX_DEPTH = 5, 9
#: Documents after each one in an order that are looked at.
NEIGHBOURS = 2
#: Parts in which the rows of a region are compared with its leader.
REGION_PARTS = 256
SIGNATURE = ORDERS * MIN_DEPTH
MULTIPLIERS = mix(np.arange(SIGNATURE)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of SIGNATURE hash functions over the shingles."""
    lowest = [(shingles[k : k + 2048, None] * MULTIPLIERS).min(0) for k in range(0, len(shingles), 2048)]
    return (np.min(lowest, axis=0) >> np.uint64(32)).astype(">u4")


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of its shingles, a 128-bit code of their set, and the signature."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                rows = []
                for s in shingle_sets(part.column("text"), size):
                    rows.append((len(s), set_code(s), signature(s).tobytes() if len(s) else b""))
                n, codes, signatures = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(codes, pa.binary()), pa.array(signatures, pa.binary())],
                    ["doc_id", "n_shingles", "set_code", "signature"],
                )

    schema = "doc_id long, n_shingles long, set_code binary, signature binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(sketch, schema)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near rows of a sorted partition that share MIN_DEPTH values, `crowded` where their region
    reaches beyond the neighbours. With a null partner, also the rows of such regions, and the rows at
    the partition's ends, not marked as crowded, whose region may go on in the next one."""
    reach = NEIGHBOURS + 1
    before: pa.Table | None = None
    n_seen = 0

    def paired(rows: pa.Table, partners: pa.Array, crowded: np.ndarray) -> pa.RecordBatch:
        kept = rows.select(["tree", "key", "id", "n", "copies"]).append_column("partner", partners)
        return kept.append_column("crowded", pa.array(crowded)).combine_chunks().to_batches()[0]

    def alone(rows: pa.Table, crowded: bool) -> pa.RecordBatch:
        return paired(rows, pa.nulls(len(rows), pa.int64()), np.full(len(rows), crowded))

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if not len(rows):
            continue
        if n_seen < reach:
            yield alone(rows.slice(0, reach - n_seen), False)
        n_seen += len(rows)
        old = len(before) if before is not None else 0
        rows = pa.concat_tables([before, rows]) if before is not None else rows
        keys = np.frombuffer(b"".join(rows["key"].to_pylist()), ">u4").reshape(len(rows), MAX_DEPTH)[:, :MIN_DEPTH]
        tree, ids, n = (rows[c].to_numpy() for c in ("tree", "id", "n"))
        far = np.flatnonzero((keys[reach:] == keys[:-reach]).all(1) & (tree[reach:] == tree[:-reach]))
        crowded = np.zeros(len(rows), bool)
        crowded[far[:, None] + np.arange(reach + 1)] = True
        for step in range(1, NEIGHBOURS + 1):
            near = (keys[step:] == keys[:-step]).all(1) & (tree[step:] == tree[:-step])
            near &= 100 * np.minimum(n[step:], n[:-step]) >= 80 * np.maximum(n[step:], n[:-step])
            at = np.flatnonzero(near)
            at = at[at + step >= old]
            if len(at):
                yield paired(rows.take(at), pa.array(ids[at + step]), crowded[at])
        if len(far):
            yield alone(rows.filter(pa.array(crowded)), True)
        before = rows.slice(max(0, len(rows) - reach))
    if before is not None:
        yield alone(before, False)


def _parts(rows: DataFrame, *columns: str) -> DataFrame:
    """Rows with their region, dealt out in parts so that no task holds a whole region."""
    region = F.substring("key", 1, 4 * MIN_DEPTH).alias("region")
    return rows.select("tree", region, F.pmod(F.xxhash64("id"), F.lit(REGION_PARTS)).alias("part"), "id", *columns)


def _with_leaders(rows: DataFrame) -> DataFrame:
    """Each row of a region paired with the region's leader, the text with most copies and then the
    smallest id."""
    members = _parts(rows, "n", "copies")
    rank = F.struct("copies", (-F.col("id")).alias("first"), "n")
    parts = members.groupBy("tree", "region", "part").agg(F.max(rank).alias("leader"))
    leaders = parts.withColumn("leader", F.max("leader").over(Window.partitionBy("tree", "region")))
    return (
        members.join(leaders, ["tree", "region", "part"])
        .where(100 * F.least("n", "leader.n") >= 80 * F.greatest("n", "leader.n"))
        .select("tree", "id", (-F.col("leader.first")).alias("partner"))
    )


def _forest(texts: DataFrame) -> DataFrame:
    """The rows that `_neighbours` finds in all orders, also across the ends of partitions."""
    doubled = F.concat("signature", "signature")
    orders = [
        F.struct(F.lit(t).alias("tree"), F.substring(doubled, 4 * MIN_DEPTH * t + 1, 4 * MAX_DEPTH).alias("key"))
        for t in range(ORDERS)
    ]
    forest = texts.select(
        F.inline(F.array(*orders)), F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "copies"
    )
    schema = "tree int, key binary, id long, n long, copies long, partner long, crowded boolean"
    near = (
        forest.repartitionByRange("tree", "key", "id")
        .sortWithinPartitions("tree", "key", "id")
        .mapInArrow(_neighbours, schema)
        .checkpoint()
    )
    edges = near.where("partner is null and not crowded").select("tree", "key", "id", "n", "copies").distinct()
    across = edges.repartitionByRange(1, "tree").sortWithinPartitions("tree", "key", "id").mapInArrow(_neighbours, schema)
    return near.unionByName(across.withColumn("across", F.lit(True)), allowMissingColumns=True).checkpoint()


def _candidates(forest: DataFrame) -> DataFrame:
    """Pairs a < b of documents that are neighbours in some order, or of which one leads the other's
    region, with the number of such orders, and `crowded` where all of those orders were."""
    neighbours = forest.where("partner is not null").select("tree", "id", "partner", "crowded")
    leaders = _with_leaders(forest.where("partner is null and across is null")).withColumn("crowded", F.lit(True))
    pairs = neighbours.union(leaders).where("partner != id")
    return pairs.groupBy(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).agg(
        F.count_distinct("tree").alias("votes"), F.min("crowded").alias("crowded")
    )


def _unsettled(forest: DataFrame, roots: DataFrame) -> DataFrame:
    """The ids in crowded regions whose documents are not all in one group yet."""
    rows = forest.where("partner is null and crowded").select("tree", "key", "id").distinct()
    members = _parts(rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id")), "root")
    ends = members.groupBy("tree", "region", "part").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    region = Window.partitionBy("tree", "region")
    mixed = ends.select("tree", "region", "part", F.min("low").over(region).alias("low"), F.max("high").over(region).alias("high"))
    return members.join(mixed.where("low < high"), ["tree", "region", "part"], "left_semi").select("id").distinct()


def _link_crowded(
    docs: DataFrame, ids: DataFrame, roots: DataFrame, links: DataFrame, size: int, percent: int
) -> DataFrame:
    """`roots` with `links` and all links between the documents of crowded regions, `ids`."""
    texts = texts_of(points(texts_with(docs, ids), size, percent).checkpoint(), "counts", "excess", "leading")
    places = meeting_places(texts, percent).checkpoint()
    by_id = texts.select(F.col("doc_id").alias("id"), "counts", "excess")
    return link_all(docs, places, by_id.checkpoint(), size, percent, roots, links)


def group_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with n_shingles, component_id and kept.

    Documents are linked if their sets of word shingles have at least `percent` percent (80 or more)
    of their union in common. component_id is the smallest doc_id that links reach, and `kept` is
    true for that document. Texts with fewer words have one shingle, all of their words; null texts
    and texts without words have none and stay alone. `docs` holds doc_id and text; other columns
    are not used, and repeated rows are returned as often as they come. Documents with a null doc_id
    are linked with equal sets alone.

    The forest finds a pair at the limit of 80 percent in one order with a probability of a third
    and misses it in all 24 orders once in fifteen thousand times; closer pairs are missed less. In
    regions with more documents than an order compares, no pair is missed that the region holds.
    """
    sketches = _sketches(docs, shingle_words).checkpoint()
    texts = texts_of(sketches, "signature")
    forest = _forest(texts.where("doc_id is not null"))
    candidates = _candidates(forest).checkpoint()

    # A document's best partner links most groups; the other pairs matter only where they join two, and
    # those of crowded regions are found again by the exact join.
    ranked = F.struct("votes", F.col("other"))
    sides = candidates.select("a", F.col("b").alias("other"), "votes").union(candidates.select("b", "a", "votes"))
    best = sides.groupBy("a").agg(F.max(ranked).alias("best")).select("a", F.col("best.other").alias("b"))
    best = best.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    ids = candidates.select("a").union(candidates.select("b")).distinct().toDF("id")
    sets = sets_of(docs, ids, shingle_words).checkpoint()
    groups = connect(confirmed(best, sets, percent))
    rest = (
        candidates.where("not crowded")
        .join(best, ["a", "b"], "left_anti")
        .join(groups.toDF("a", "root_a"), "a", "left")
        .join(groups.toDF("b", "root_b"), "b", "left")
        .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b"))
    )
    links = confirmed(rest, sets, percent).checkpoint()
    unsettled = _unsettled(forest, groups).checkpoint()
    if unsettled.isEmpty():
        roots = connect(links.union(groups.select("id", "root")))
    else:
        roots = _link_crowded(docs, unsettled, groups, links, shingle_words, percent)
    found = component_of_each(sketches, texts, roots)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

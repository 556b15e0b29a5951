"""Similarity join of documents through R-trees over count vectors.

The shingles of a document are hashed into groups, and the numbers of shingles in the groups are its
point. Two sets cannot share more shingles than the coordinates of their points do, taken as the sum of
the smaller ones. A box around many points bounds that sum for all of them, so a search leaves out
whole branches of a tree. Pairs that survive are compared on their full sets.

Documents that can link meet at some rare shingle, and every such place has a tree of its own. Links are
wanted only between documents that are not connected yet. So first every document is compared with the
most central one at each of its places, which joins the versions of one text, and then the trees are
searched for all others, in rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from econpanel.llm.components import component_of_each, connect, texts_of
from econpanel.llm.meetings import GROUPS, confirmed, meeting_places, points, sets_of

#: Children of a node.
FAN = 8
#: Points in a tree, and searches in it, at most; a place with more documents has several trees.
TREE_POINTS = 1024
#: How many others a document takes in the first round, and how many times more in each one after that, until
#: none are left.
NEAREST, DEEPER = 32, 32
#: Pairs of a search and a node that are tested at once.
BATCH = 1 << 16
#: Rows that are gathered before their trees are built.
GATHER = 1 << 14


class Trees:
    """Packed R-trees, one for each value of `tree`, over rows sorted by tree, root and size."""

    def __init__(self, tree: np.ndarray, rows: dict[str, np.ndarray]) -> None:
        level = {"tree": tree, "top": rows["counts"], "excess": rows["excess"], "rest": rows["rest"]}
        level |= {"low_n": rows["n"], "high_n": rows["n"], "low_root": rows["root"], "high_root": rows["root"]}
        self.levels = [level]
        self.starts: list[np.ndarray] = []
        while len(np.unique(level["tree"])) < len(level["tree"]):
            tree = level["tree"]
            new = np.diff(tree, prepend=tree[0] - 1) != 0
            place = np.arange(len(tree)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            starts = np.flatnonzero(place % FAN == 0)
            highest = {k: np.maximum.reduceat(level[k], starts) for k in ("top", "excess", "rest", "high_n", "high_root")}
            lowest = {k: np.minimum.reduceat(level[k], starts) for k in ("low_n", "low_root")}
            level = {"tree": tree[starts], **highest, **lowest}
            self.starts.append(np.append(starts, len(tree)))
            self.levels.append(level)

    def search(self, tree: np.ndarray, asked: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Searches and rows of other roots that may link, and the most that they can share."""
        top = self.levels[-1]["tree"]
        at = np.minimum(np.searchsorted(top, tree), len(top) - 1)
        q = np.flatnonzero(top[at] == tree)
        found = [self._descend(q[k : k + BATCH], at[q[k : k + BATCH]], len(self.levels) - 1, asked, percent) for k in range(0, len(q), BATCH)]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        q, row, shared = (np.concatenate(x) for x in zip(*found, strict=True))
        return q, row, shared

    def _descend(self, q, node, depth, asked, percent):
        level = self.levels[depth]
        n, root = asked["n"][q], asked["root"][q]
        least = np.maximum(level["low_n"][node], -(-percent * n // 100))
        needed = -(-percent * (n + least) // (100 + percent))
        good = (least <= level["high_n"][node]) & (percent * level["low_n"][node] <= 100 * n)
        good &= np.minimum(asked["rest"][q], level["rest"][node]) >= needed
        good &= (level["low_root"][node] != root) | (level["high_root"][node] != root)
        q, node, needed = q[good], node[good], needed[good]
        shared = np.minimum(asked["counts"][q], level["top"][node]).sum(1, dtype=np.int64)
        shared += np.minimum(asked["excess"][q], level["excess"][node])
        good = shared >= needed
        q, node, shared = q[good], node[good], shared[good]
        if not depth:
            return q, node, shared
        starts = self.starts[depth - 1]
        fan = starts[node + 1] - starts[node]
        q = np.repeat(q, fan)
        child = np.arange(len(q)) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(starts[node], fan)
        parts = [self._descend(q[k : k + BATCH], child[k : k + BATCH], depth - 1, asked, percent) for k in range(0, max(len(q), 1), BATCH)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _nearest(table: pa.Table, nearest: int, percent: int) -> pa.RecordBatch:
    """For each asking row of whole trees, its nearest rows of other roots, how many shingles they may
    share with it, and whether there are more."""
    columns = {c: table[c].to_numpy() for c in ("id", "n", "excess", "rest", "root")}
    columns["counts"] = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(-1, GROUPS)
    keys = [table[c].to_numpy() for c in ("shingle", "part", "asked_part")]
    new = np.any([np.diff(k, prepend=k[0]) != 0 for k in keys], axis=0)
    tree = np.cumsum(new)
    asks = table["asks"].to_numpy(zero_copy_only=False)
    held = np.flatnonzero(~asks)
    held = held[np.lexsort((columns["n"][held], columns["root"][held], tree[held]))]
    asks = np.flatnonzero(asks)
    pairs = (np.zeros(0, np.int64),) * 4
    if len(held) and len(asks):
        rows = {k: v[held] for k, v in columns.items()}
        asked = {k: v[asks] for k, v in columns.items()}
        q, row, shared = Trees(tree[held], rows).search(tree[asks], asked, percent)
        order = np.lexsort((rows["id"][row], -shared, q))
        q, row, shared = q[order], row[order], shared[order]
        first = np.searchsorted(q, q)
        place = np.arange(len(q)) - first
        keep = place < nearest
        more = np.searchsorted(q, q, "right") - first > nearest
        pairs = (asked["id"][q[keep]], rows["id"][row[keep]], shared[keep], more[keep])
    asker, partner, shared, more = pairs
    return pa.RecordBatch.from_pydict({"asker": asker, "partner": partner, "shared": shared, "more": more.astype(bool)})


def search_trees(dealt: DataFrame, nearest: int, percent: int) -> DataFrame:
    """Pairs (a, b) of each asking document and its `nearest` over all trees, with `more` where it has others.

    `dealt` holds the trees' rows: shingle, part and asked_part tell the tree, and `asks` the rows that
    search it; the others are its points."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= GATHER:
                table = pa.Table.from_batches(waiting)
                keys = [table[c].to_numpy() for c in ("shingle", "part", "asked_part")]
                last = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0))
                if len(last):
                    yield _nearest(table.slice(0, last[-1] + 1), nearest, percent)
                    waiting = table.slice(last[-1] + 1).to_batches()
        if waiting and sum(map(len, waiting)):
            yield _nearest(pa.Table.from_batches(waiting), nearest, percent)

    tree = ("shingle", "part", "asked_part")
    rows = dealt.repartition(*tree).sortWithinPartitions(*tree)
    found = rows.mapInArrow(search, "asker long, partner long, shared long, more boolean")
    once = found.groupBy("asker", "partner").agg(F.max("shared").alias("shared"), F.max("more").alias("more"))
    by_asker = Window.partitionBy("asker")
    ranked = once.select(
        F.least("asker", "partner").alias("a"),
        F.greatest("asker", "partner").alias("b"),
        (F.col("more") | (F.count("*").over(by_asker) > nearest)).alias("more"),
        F.row_number().over(by_asker.orderBy(F.desc("shared"), "partner")).alias("_k"),
    )
    return ranked.where(F.col("_k") <= nearest).groupBy("a", "b").agg(F.max("more").alias("more"))


def _with_central(places: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each document and the most central one at each of its places, where they are of
    different groups and may link."""
    central = places.groupBy("shingle").agg(F.max(F.struct("central", "id", "n", "rest", "root")).alias("other"))
    enough = (100 + percent) * F.least("rest", "other.rest") >= percent * (F.col("n") + F.col("other.n"))
    pairs = places.join(central, "shingle").where((F.col("root") != F.col("other.root")) & enough)
    return pairs.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def _all_others(places: DataFrame) -> DataFrame:
    """Every place at which documents of several groups meet: all are points, and those outside its
    largest group search every tree of the place. Crowded places have several trees, and several
    copies of each if many search."""
    groups = places.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    sizes = groups.groupBy("shingle").agg(
        F.sum("n").alias("all"), F.max("n").alias("largest"), F.max_by("root", F.struct("n", "root")).alias("main")
    )
    mixed = sizes.where("all > largest").select(
        "shingle",
        "main",
        F.ceil(F.col("all") / TREE_POINTS).alias("parts"),
        F.ceil((F.col("all") - F.col("largest")) / TREE_POINTS).alias("asked_parts"),
    )
    met = places.join(mixed, "shingle")
    code = F.xxhash64("id")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    held = met.select("*", F.pmod(code, "parts").alias("part"), every("asked_parts").alias("asked_part"), F.lit(False).alias("asks"))
    asking = met.where("root != main").select(
        "*", every("parts").alias("part"), F.pmod(code, "asked_parts").alias("asked_part"), F.lit(True).alias("asks")
    )
    return held.union(asking).drop("main", "parts", "asked_parts", "central")


def link_all(
    docs: DataFrame,
    places: DataFrame,
    texts: DataFrame,
    size: int,
    percent: int,
    roots: DataFrame | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """The smallest id that each document reaches by links, as (id, root); roots are left out.

    `places` are the documents' meeting places, and `texts` has their points by id. `roots` are
    groups found before, and `known` links (a, b) that are not in them yet. The rounds end when no two documents of different groups are left that may link."""

    def links(pairs: DataFrame) -> DataFrame:
        ids = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
        return confirmed(pairs, sets_of(docs, ids, size), percent).checkpoint()

    def grouped() -> DataFrame:
        if roots is None:
            return places.withColumn("root", F.col("id"))
        return places.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))

    tried = _with_central(grouped(), percent).checkpoint()
    linked = links(tried)
    for more in (known, roots):
        linked = linked if more is None else linked.union(more)
    roots = connect(linked)
    nearest = NEAREST
    while True:
        pairs = search_trees(_all_others(grouped()).join(texts, "id"), nearest, percent).checkpoint()
        linked = links(pairs.join(tried, ["a", "b"], "left_anti"))
        if not linked.isEmpty():
            roots = connect(linked.union(roots))
        if pairs.where("more").isEmpty():
            return roots
        nearest, tried = nearest * DEEPER, pairs


def group_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with n_shingles and component_id, the smallest doc_id that links reach.

    Documents are linked if their sets of word shingles have at least `percent` percent of their union in
    common; no link is left out. Texts with fewer words have one shingle, all of their words; null texts
    and texts without words have none and stay alone. Equal sets are one text to the search. `docs` holds
    doc_id and text; other columns are not used, and repeated rows are returned as often as they come.
    Documents with a null doc_id are linked with equal sets alone.
    """
    sketches = points(docs, shingle_words, percent).checkpoint()
    texts = texts_of(sketches, "counts", "excess", "leading")
    named = texts.where("doc_id is not null")
    places = meeting_places(named, percent).checkpoint()
    met = places.select("id").distinct()
    by_id = named.select(F.col("doc_id").alias("id"), "counts", "excess").join(met, "id", "left_semi")
    return component_of_each(sketches, texts, link_all(docs, places, by_id.checkpoint(), shingle_words, percent))

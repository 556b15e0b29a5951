"""Connected components of links between ids, and what they say about documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_under_roots(edges: DataFrame) -> bool:
    """Whether every id on the larger side `a` has one link, and none on the smaller side `b`."""
    ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    return ends.groupBy("a").agg(F.sum("up").alias("ups"), F.min("up").alias("low")).where(
        "ups > 1 or (ups = 1 and low = 0)"
    ).isEmpty()


def connect(links: DataFrame) -> DataFrame:
    """The smallest id that each id of `links` (a, b) reaches, as (id, root); roots are left out.

    Alternates two steps that hang every id under the smallest of its neighbours, first among larger
    and then among smaller ones, until every id hangs under its root alone. Every round is written to
    the checkpoint folder, so a lost executor costs at most one round."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while not _hang_under_roots(edges):
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", "low"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
    return edges.toDF("id", "root")


def texts_of(sketches: DataFrame, *columns: str) -> DataFrame:
    """One row per set of shingles: the smallest doc_id that has it, its copies, and further columns."""
    return sketches.where("n_shingles > 0").groupBy("set_code", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in columns)
    )


def component_of_each(sketches: DataFrame, texts: DataFrame, roots: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, from the roots (id, root) of its set's text."""
    classes = (
        texts.select("set_code", F.col("n_shingles").alias("_n"), F.col("doc_id").alias("_first"))
        .join(roots, F.col("_first") == F.col("id"), "left")
        .select("set_code", "_n", F.coalesce("root", "_first").alias("_root"))
    )
    same = (sketches.set_code == classes.set_code) & (sketches.n_shingles == F.col("_n"))
    joined = sketches.join(classes, same, "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("_root", "doc_id").alias("component_id"))

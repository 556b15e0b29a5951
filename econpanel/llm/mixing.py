"""Mix sources to target weights along a curriculum whose source weights change over training.

Each source gets a target in words. Its documents stand in a fixed random order, and that order,
repeated when the target exceeds the source, is its demand line: word c of it is due once the
source's weight schedule, integrated over training time, has asked for c words. Inverting the
integral gives every taken copy its training position between 0 and 1, and sorting by position
interleaves the sources as their schedules ask.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source whose documents are ordered apart, so that no task orders a whole source: ten
#: billion documents of one source make parts of 2.5 million short rows.
PARTS = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float
) -> DataFrame:
    """One row per source: its size, its target in words and its rank by name, null last.

    `sizes` has a row per source with its `source_size`. Sources weigh `weights` in turn and share
    `share` times all words. No target exceeds `max_repeats` times its source; what a full source
    leaves goes to the others by weight. Sorted by size for weight, full sources come first, so the
    level at which the rest settle follows from running sums.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "source",
        "source_size",
        F.row_number().over(by_name).alias("rank"),
        F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
    ).withColumn("most", F.col("source_size") * float(max_repeats))
    everything = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    earlier = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    words_left = F.sum("source_size").over(everything) * float(share) - F.coalesce(
        F.sum("most").over(earlier), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    levels = ranked.withColumn("level", words_left / weight_left)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")))
    target = F.least("most", F.coalesce(settled.over(everything) * F.col("weight"), F.col("most")))
    return levels.select("source", "source_size", "rank", target.alias("target"))


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_repeats: float = 2.0,
    ramps: Sequence[float] = (-0.5, 0.0, 0.5),
    seed: int = 17,
) -> DataFrame:
    """`docs` with source_size, target, taken and positions, the sorted training positions.

    `docs` holds doc_id, source and size (in words); its other columns pass through, but columns
    with the names of the results are replaced. A copy is taken when at least half of it lies below
    the source's target, so each source comes within half a document of its target, and no document
    is taken more than `max_repeats` times, rounded up. `ramps` give, in turn by source, how the
    weight changes over training: at time t it is 1 + ramp * (2t - 1) times its mean. Null sources
    are one source; null sizes count as 0, and documents without words are never taken. Repeated
    rows are documents of their own. The order depends on `seed` and the rows alone, so reruns
    agree.
    """
    code = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = docs.drop("source_size", "target", "taken", "positions").withColumns(
        {"size": F.coalesce("size", F.lit(0)), "_code": code, "_part": F.pmod(code, F.lit(PARTS))}
    )
    parts = placed.groupBy("source", "_part").agg(F.sum("size").alias("part_size"))
    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    targets = source_targets(sources, weights, share, max_repeats)
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    known = starts.join(targets, starts.source.eqNullSafe(targets.source)).select(
        starts.source.alias("_source"),
        F.col("_part").alias("_known_part"),
        *["part_start", "rank", "source_size", "target"],
    )
    joined = placed.join(
        known, (F.col("_part") == F.col("_known_part")) & F.col("source").eqNullSafe(F.col("_source"))
    )
    in_part = Window.partitionBy("rank", "_part").orderBy("_code", "doc_id", "size")
    so_far = F.coalesce(F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    copies = F.sequence(F.lit(0), F.lit(math.ceil(max_repeats) - 1))
    starts_at = F.transform(copies, lambda k: F.col("_start") + k * F.col("source_size"))
    taken = F.filter(
        starts_at, lambda c: (F.col("size") > 0) & (c + F.col("size") / 2 <= F.col("target"))
    )
    ramp = F.get(F.array(*[F.lit(float(r)) for r in ramps]), (F.col("rank") - 1) % len(ramps))

    def due(c: Column) -> Column:
        """The time t with (1 - ramp) t + ramp t^2 = c / target."""
        x, flat = c / F.col("target"), 1 - F.col("_ramp")
        root = flat + F.sqrt(flat * flat + 4 * F.col("_ramp") * x)
        return F.when(root > 0, 2 * x / root).otherwise(F.lit(0.0))

    return (
        joined.withColumns({"_start": F.col("part_start") + so_far, "_ramp": ramp})
        .withColumn("positions", F.transform(taken, due))
        .withColumn("taken", F.size("positions") * F.col("size"))
        .drop("_code", "_part", "_known_part", "_source", "_start", "_ramp", "part_start", "rank")
    )


def training_order(mixture: DataFrame) -> DataFrame:
    """A row per taken copy of a planned mixture with its training_position, in training order, without
    the plan's columns."""
    copies = mixture.withColumn("training_position", F.explode("positions"))
    return copies.orderBy("training_position", "doc_id").drop("positions", "size", "source_size", "target", "taken")


def mixture_by_document(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document, in training order; documents left out come last."""
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    first = F.get("positions", F.lit(0))
    return plan_mixture(sized).orderBy(F.asc_nulls_last(first), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )

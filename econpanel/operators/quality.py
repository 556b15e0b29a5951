"""Audits of delivered tables: profiles, code pairs, grain, key coverage and totals.

Each audit is a single aggregation pass over the facts (plus broadcast lookups of code lists), so
its cost is one scan whatever the number of columns or relations checked.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpanel.functions.numeric import exact, measure_mean
from econpanel.operators.lookup import key_set

# HLL sketch size: 2**14 buckets give a relative standard error of about 0.8%.
SKETCH_LG_K = 14
# Rows that one task puts together when they are dealt out by a column that hardly repeats.
ROWS_A_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks take ``df`` apart by a column that hardly repeats.

    Grouping by such a column saves nothing before the shuffle and keeps every value in memory. Rows
    that are dealt out to this many tasks first are grouped where they arrive, so a task's memory does
    not grow with the table. Parquet rows are counted from the files' footers.
    """
    return max(1, math.ceil(df.count() / ROWS_A_TASK))


def _unpivot_profile(
    stats: DataFrame, columns: Sequence[str], first: str = "_first", last: str = "_last"
) -> DataFrame:
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_nulls_{i}").alias("null_count"),
                    F.col(f"_distinct_{i}").alias("distinct_count"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return stats.select(rows.alias("_c"), "_rows", first, last).select(
        F.col("_c.column_name").alias("column_name"),
        F.col("_rows").alias("row_count"),
        F.col("_c.null_count").alias("null_count"),
        F.col("_c.distinct_count").alias("distinct_count"),
        F.col(first).alias("first_year"),
        F.col(last).alias("last_year"),
    )


def sketchable(df: DataFrame, column: str) -> Column:
    """The column as a type the HLL sketch accepts; other types become their exact text."""
    kind = df.schema[column].dataType.typeName()
    c = F.col(column)
    return c if kind in ("integer", "long", "string", "binary") else c.cast("string")


def profile_table(
    df: DataFrame,
    columns: Sequence[str],
    period: Column,
    sketched: Sequence[str] = (),
    ids: Sequence[str] = (),
) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values, with the table's first and last period.

    One aggregate computes every column's counts in the same scan. Exact distinct counts of
    several columns are planned by Spark as one expanded aggregation. Those of the ``sketched``
    columns are estimates from HLL sketches, built per task and merged, so no value is shuffled.
    The ``ids``, columns whose values hardly repeat, are counted exactly in a scan of their own.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}"))
        if c in ids:
            continue
        if c in sketched:
            distinct = F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(df, c), SKETCH_LG_K))
        else:
            distinct = F.count_distinct(F.col(c))
        aggs.append(distinct.alias(f"_distinct_{i}"))
    aggs += [F.min(period).alias("_first"), F.max(period).alias("_last")]
    stats = df.agg(*aggs)
    for i, c in enumerate(columns):
        if c in ids:
            once = df.select(c).repartition(tasks_for(df), c).distinct()
            stats = stats.unionByName(once.agg(F.count(c).alias(f"_distinct_{i}")), allowMissingColumns=True)
    if ids:
        # Each figure stands in one of the rows and is NULL in the others.
        stats = stats.agg(*[F.max(c).alias(c) for c in stats.columns])
    return _unpivot_profile(stats, columns)


def code_pair_audit(
    df: DataFrame, left: str, right: str, allowed: Iterable[tuple[int, int]]
) -> DataFrame:
    """Row count per occurring pair of two code columns, flagging pairs outside ``allowed``."""
    ok = F.lit(False)
    for a, b in allowed:
        ok = ok | ((F.col(left) == a) & (F.col(right) == b))
    return (
        df.groupBy(left, right)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("allowed", F.coalesce(ok, F.lit(False)))
    )


def remap_codes(df: DataFrame, column: str, mapping: dict[int, int]) -> DataFrame:
    """Replace codes in ``column`` simultaneously by ``mapping``; other values, NULL too, pass."""
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == old, F.lit(new)) if expr is None else expr.when(c == old, F.lit(new)))
    replaced = c if expr is None else expr.otherwise(c)
    return df.withColumn(column, replaced.cast(df.schema[column].dataType))


def grain_check(
    df: DataFrame, keys: Sequence[str], expected: int | None = None, extra: dict[str, Column] | None = None
) -> DataFrame:
    """Key groups whose row count differs from ``expected`` (or exceeds 1 when not given)."""
    aggs = [F.count(F.lit(1)).alias("row_count")] + [v.alias(k) for k, v in (extra or {}).items()]
    grouped = df.groupBy(*keys).agg(*aggs)
    bad = F.col("row_count") > 1 if expected is None else F.col("row_count") != expected
    return grouped.where(bad)


def repeated_keys(df: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Key groups with more than one row: their rows and their distinct ids.

    Copies of an id are counted first, so that a key with very many rows is spread over tasks."""
    tasks = tasks_for(df)
    copies = df.repartition(tasks, *keys, id_column).groupBy(*keys, id_column).agg(F.count(F.lit(1)).alias("_n"))
    return (
        copies.repartition(tasks, *keys)
        .groupBy(*keys)
        .agg(F.sum("_n").alias("row_count"), F.count(id_column).alias("distinct_ids"))
        .where(F.col("row_count") > 1)
    )


def duplicate_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values occurring more than once, per table; keys shown as text."""
    parts = [
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_coverage(
    fact: DataFrame, checks: dict[str, tuple[str, DataFrame, str]]
) -> DataFrame:
    """Matched, NULL and orphan rows, and distinct orphan keys, per fact-to-code-list relation.

    ``checks`` maps a relation name to (fact key column, code list, code list key). Every code
    list joins as a broadcast set of keys, and one aggregate over the fact computes all
    relations, so the fact is scanned once.
    """
    rows = fact
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, (fact_key, dim, dim_key)) in enumerate(checks.items()):
        flag = f"_known_{i}"
        keys = key_set(dim, dim_key, f"_k_{i}").withColumn(flag, F.lit(True))
        rows = rows.join(keys, rows[fact_key] == keys[f"_k_{i}"], "left").drop(f"_k_{i}")
        k = F.col(fact_key)
        orphan = k.isNotNull() & F.col(flag).isNull()
        aggs += [
            F.count_if(k.isNull()).alias(f"_null_{i}"),
            F.count_if(F.col(flag).isNotNull()).alias(f"_matched_{i}"),
            F.count_if(orphan).alias(f"_orphan_{i}"),
            F.count_distinct(F.when(orphan, k)).alias(f"_orphan_keys_{i}"),
        ]
    stats = rows.agg(*aggs)
    per_relation = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("relation"),
                    F.col(f"_null_{i}").alias("null_rows"),
                    F.col(f"_matched_{i}").alias("matched_rows"),
                    F.col(f"_orphan_{i}").alias("orphan_rows"),
                    F.col(f"_orphan_keys_{i}").alias("orphan_keys"),
                )
                for i, name in enumerate(checks)
            ]
        )
    )
    return stats.select(per_relation.alias("_r"), "_rows").select(
        F.col("_r.relation").alias("relation"),
        F.col("_rows").alias("fact_rows"),
        F.col("_r.null_rows").alias("null_rows"),
        F.col("_r.matched_rows").alias("matched_rows"),
        F.col("_r.orphan_rows").alias("orphan_rows"),
        F.col("_r.orphan_keys").alias("orphan_keys"),
    )


def reconcile_totals(
    df: DataFrame, keys: Sequence[str], level: str, value: str
) -> DataFrame:
    """Per group, the mean of the total rows (NULL ``level``) against the mean of the detail rows.

    Means ignore NULL values and are rounded to 2 places; the difference is taken on the rounded
    means. Row counts include rows with NULL values.
    """
    is_total = F.col(level).isNull()
    v = F.col(value)
    return df.groupBy(*keys).agg(
        measure_mean(F.when(is_total, v)).alias("total_mean"),
        measure_mean(F.when(~is_total, v)).alias("detail_mean"),
        F.count_if(is_total).alias("total_rows"),
        F.count_if(~is_total).alias("detail_rows"),
    ).withColumn("difference", F.col("total_mean") - F.col("detail_mean"))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, median: str) -> DataFrame:
    """The exact median of ``value`` per group; the mean of the two middle values for an even number.

    Equal values are counted first, so a group with very many rows shrinks to its different values
    before one task puts them in order and finds the middle by running sums. NULL values don't count."""
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = counted.select(
        *keys, value, F.sum("_n").over(group.orderBy(value)).alias("_up_to"), F.sum("_n").over(group).alias("_all")
    )
    lower = F.min(F.when(2 * F.col("_up_to") >= F.col("_all"), F.col(value)))
    upper = F.min(F.when(2 * F.col("_up_to") > F.col("_all"), F.col(value)))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias(median))

"""Operators on keyed time series: previous values, changes, growth, gaps and GDP response.

A series is the rows sharing ``keys`` ordered by ``period``; ``keys`` may be empty for one
national series. "Previous" always means the previous row of the series, so a missing period is
spanned. Every operator is one window over ``Window.partitionBy(*keys).orderBy(period)``: the
input is shuffled once by the series keys, sorted within each partition, and the derived columns
share that single window node. With many series the work spreads over all partitions; a keyless
series is one row per period and stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from econpanel.functions.numeric import exact, growth_gap_pct, growth_pct, mean_rounded, rr


def series_window(keys: Sequence[str], period: str | Sequence[str]):
    order = [period] if isinstance(period, str) else list(period)
    return Window.partitionBy(*keys).orderBy(*order) if keys else Window.orderBy(*order)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    period: str | Sequence[str],
    columns: dict[str, str],
    offset: int = 1,
) -> DataFrame:
    """Add, for each ``column -> name``, the value ``offset`` rows back in the series."""
    w = series_window(keys, period)
    return df.select("*", *[F.lag(c, offset).over(w).alias(n) for c, n in columns.items()])


def period_change(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    prev: str,
    diff: str,
    flag: str,
) -> DataFrame:
    """Previous value, exact difference and a strict-decline flag (1 or 0) per row.

    Rows whose previous value is NULL, series heads included, are dropped. An unchanged or NULL
    value is no decline.
    """
    changes = with_previous(df, keys, period, {value: prev}).where(F.col(prev).isNotNull())
    return changes.withColumn(diff, F.col(value) - F.col(prev)).withColumn(
        flag, F.when(F.col(value) < F.col(prev), F.lit(1)).otherwise(F.lit(0))
    )


def period_growth(
    df: DataFrame,
    keys: Sequence[str],
    period: str | Sequence[str],
    value: str,
    prev: str,
    growth: str,
) -> DataFrame:
    """Percentage change against the previous row, rounded to 2 places.

    Rows whose previous value is NULL, series heads included, are dropped; a zero base gives NULL.
    """
    rows = with_previous(df, keys, period, {value: prev}).where(F.col(prev).isNotNull())
    return rows.withColumn(growth, growth_pct(value, prev))


def decline_summary(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    count: str = "decline_years",
    first: str = "first_decline_year",
    last: str = "last_decline_year",
    min_rows: int = 2,
) -> DataFrame:
    """Per series: how many rows fell strictly below the previous row, and the first and last.

    Only series with at least ``min_rows`` rows are listed; a series with no decline gives
    ``0, NULL, NULL``.
    """
    w = series_window(keys, period)
    flagged = df.select(
        *keys,
        period,
        (F.col(value) < F.lag(value).over(w)).alias("_declined"),
    )
    declined = F.coalesce(F.col("_declined"), F.lit(False))
    return (
        flagged.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(declined).alias(count),
            F.min(F.when(declined, F.col(period))).alias(first),
            F.max(F.when(declined, F.col(period))).alias(last),
        )
        .where(F.col("_rows") >= min_rows)
        .drop("_rows")
    )


def flag_summary(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    flag: str,
    count: str,
    first: str,
    last: str,
) -> DataFrame:
    """Per group: the number of rows with ``flag`` = 1 and the smallest and largest such period."""
    hit = F.col(flag) == 1
    return df.groupBy(*keys).agg(
        F.count_if(hit).alias(count),
        F.min(F.when(hit, F.col(period))).alias(first),
        F.max(F.when(hit, F.col(period))).alias(last),
    )


def mean_growth(df: DataFrame, keys: Sequence[str], value: str, mean: str, n: str) -> DataFrame:
    """Per series, the mean of the already rounded rates, rounded again, and their count."""
    return df.groupBy(*keys).agg(
        mean_rounded(value).alias(mean), F.count(value).alias(n)
    )


def growth_gap(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    a: str,
    b: str,
    a_growth: str = "price_growth_pct",
    b_growth: str = "salary_growth_pct",
    gap: str = "diff_growth_pct",
) -> DataFrame:
    """Growth of two measures against the previous row and their gap in points.

    Rows after the first whose previous row has both measures non-NULL are kept. The rates are
    rounded to 2 places; the gap is taken from the unrounded rates and rounded once.
    """
    rows = with_previous(df, keys, period, {a: "_prev_a", b: "_prev_b"}).where(
        F.col("_prev_a").isNotNull() & F.col("_prev_b").isNotNull()
    )
    pa, pb = F.col("_prev_a"), F.col("_prev_b")
    return rows.select(
        *[c for c in df.columns],
        growth_pct(a, pa).alias(a_growth),
        growth_pct(b, pb).alias(b_growth),
        growth_gap_pct(F.col(a), pa, F.col(b), pb).alias(gap),
    )


def gdp_response(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    driver: str,
    responses: dict[str, tuple[str, str]],
) -> DataFrame:
    """Response growth per point of driver growth, same period and against the prior period.

    ``responses`` maps a measure to the names of its two ratios. For period t with previous row p:

    * same-period ratio: ``r2(r2(g_x(t)) / r2(g_driver(t)))`` on rounded rates;
    * lagged ratio: ``r2(g_x(t) / g_driver(t-1))`` on unrounded rates, where ``t-1`` is the row
      of the calendar period before t.

    A row is kept when its previous row has every measure and the driver non-NULL, and the row
    of period t-1 exists and has a previous row with a non-NULL driver. One window computes all
    previous values, so the self-join on ``t-1`` becomes a guarded second lag.
    """
    w = series_window(keys, period)
    measures = list(responses)
    lagged = df.select(
        *keys,
        period,
        driver,
        *measures,
        F.lag(period).over(w).alias("_p_period"),
        F.lag(driver).over(w).alias("_d1"),
        F.lag(driver, 2).over(w).alias("_d2"),
        *[F.lag(m).over(w).alias(f"_p_{m}") for m in measures],
    )
    keep = F.col("_d1").isNotNull() & F.col("_d2").isNotNull()
    keep = keep & (F.col("_p_period") == F.col(period) - 1)
    for m in measures:
        keep = keep & F.col(f"_p_{m}").isNotNull()
    rows = lagged.where(keep)
    d, d1, d2 = F.col(driver), F.col("_d1"), F.col("_d2")
    g_driver = growth_pct(d, d1)
    out: list[Column] = [F.col(k) for k in keys] + [F.col(period)]
    for m, (same_name, lag_name) in responses.items():
        x, px = F.col(m), F.col(f"_p_{m}")
        out.append(rr(growth_pct(x, px), g_driver).alias(same_name))
        # g_x(t) / g_driver(t-1) = (x - px)/px * d2/(d1 - d2), as one exact quotient.
        out.append(rr((x - px) * F.nullif(d2, F.lit(0)), px * (d1 - d2)).alias(lag_name))
    return rows.select(*out)


def growth_pairs(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    driver: str,
    measures: Sequence[str],
) -> DataFrame:
    """Unrounded growth rates as doubles, per row, for correlating measures with a driver.

    Adds ``g_<driver>``, ``g_<measure>`` (NULL on a zero base or without a previous row) and
    ``g_<driver>_prior``, the driver growth of the calendar period before, NULL when that period
    is missing.
    """
    w = series_window(keys, period)

    def g(c: str, offset: int = 0) -> Column:
        cur = F.col(c) if offset == 0 else F.lag(c, offset).over(w)
        prev = F.lag(c, offset + 1).over(w)
        return ((cur - prev) * F.lit(100)).cast("double") / F.nullif(prev, F.lit(0)).cast("double")

    adjacent = F.lag(period).over(w) == F.col(period) - 1
    return df.select(
        *keys,
        period,
        g(driver).alias(f"g_{driver}"),
        *[g(m).alias(f"g_{m}") for m in measures],
        F.when(adjacent, g(driver, 1)).alias(f"g_{driver}_prior"),
    )


def rank_by_value(df: DataFrame, value: str, tie: str, rank: str) -> DataFrame:
    """Number the rows from the smallest ``value`` (1), NULL last, and by ``tie`` among equal values.

    A row's rank is the number of rows with smaller values plus its place among equal ones, so the
    only ordered list of all is that of distinct values, which rounding keeps short.
    """
    smaller = Window.orderBy(F.col("_value").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    before = before.select("_value", F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(value).orderBy(tie))
    ranked = df.withColumn("_place", place).join(before, F.col(value).eqNullSafe(F.col("_value")))
    return ranked.withColumn(rank, (F.col("_before") + F.col("_place")).cast("int")).select(*df.columns, rank)

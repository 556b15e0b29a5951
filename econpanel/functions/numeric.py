"""Exact decimal arithmetic for rounded statistics.

Every published figure is rounded half away from zero, and later stages feed on the rounded
values, so a one-cent slip spreads. Spark's own decimal division keeps only six places for wide
operands and ``round(avg(x))`` rounds twice. The helpers here avoid both: raw measures enter as
decimals wide enough to hold them exactly, and each rounded quotient is a single exact integer
division, evaluated JVM-side inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale and precision at which raw double measures enter the computation. Prices and GDP carry
# two places and headcounts three, so six places hold every delivered value exactly.
ENTRY_SCALE = 6
ENTRY_PRECISION = 24

MONEY = DecimalType(18, 2)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(c: Column | str, scale: int = ENTRY_SCALE) -> Column:
    """Cast a double measure to a decimal that represents its printed value exactly."""
    return col_of(c).cast(DecimalType(ENTRY_PRECISION, scale))


def rr(n: Column | str, d: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """``n / d`` rounded half away from zero to ``scale`` places, as ``decimal(precision, scale)``.

    Computed as ``(2·|n|·10^s + |d|) div (2·|d|)`` with the sign restored, which is exact for any
    decimal or integer operands. NULL when either side is NULL or ``d`` is 0.
    """
    n, d = col_of(n), col_of(d)
    den = F.nullif(F.abs(d), F.lit(0))
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10**scale) + den, den * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    whole = signed.cast(DecimalType(precision, 0))
    if scale == 0:
        return whole
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (whole * unit).cast(DecimalType(precision, scale))


def mean_rounded(c: Column | str, scale: int = 2) -> Column:
    """Mean of the non-NULL values rounded once, exactly; NULL when there are none.

    An aggregate expression: sum and count combine map-side, so hot groups never meet in one
    task before the final merge of partial sums.
    """
    c = col_of(c)
    return rr(F.sum(c), F.count(c), scale)


def measure_mean(c: Column | str, scale: int = 2) -> Column:
    """``mean_rounded`` of a delivered double measure, which has at most three decimal places.

    Sums whole thousandths, which is exact and much cheaper per row than wide decimals."""
    c = col_of(c)
    thousandths = F.sum(F.round(c * 1000).cast("bigint")).cast("decimal(20,0)")
    return rr(thousandths, F.count(c) * 1000, scale)


def growth_pct(value: Column | str, prev: Column | str, scale: int = 2) -> Column:
    """Percentage change ``(value - prev) * 100 / prev``, rounded; NULL on a zero or NULL base."""
    value, prev = col_of(value), col_of(prev)
    return rr((value - prev) * F.lit(100), prev, scale)


def growth_gap_pct(a: Column, pa: Column, b: Column, pb: Column, scale: int = 2) -> Column:
    """Unrounded growth of ``a`` minus unrounded growth of ``b``, in points, rounded once.

    ``(a/pa - b/pb) * 100 = (a·pb - b·pa) * 100 / (pa·pb)``; NULL when either base is 0 or any
    input is NULL.
    """
    return rr((a * pb - b * pa) * F.lit(100), pa * pb, scale)

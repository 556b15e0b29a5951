"""DuckDB text for exact rounded quotients, used by the reference SQL of the queries.

DuckDB turns decimal division and decimal averages into doubles, so the reference SQL rounds the
same way the Spark expressions do: on whole numbers (HUGEINT) of millionths.
"""

from __future__ import annotations

_UNITS = {0: None, 2: "0.01", 4: "0.0001"}


def _millionths(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"


def rr_sql(n: str, d: str, scale: int = 2) -> str:
    """``n / d`` rounded half away from zero to ``scale`` places; NULL when ``d`` is 0 or NULL."""
    big_n, big_d = _millionths(n), _millionths(d)
    sign = f"(CASE WHEN (({n}) < 0) <> (({d}) < 0) THEN -1 ELSE 1 END)"
    q = f"({sign} * ((2 * abs({big_n}) * {10**scale} + abs({big_d})) // (2 * abs({big_d}))))"
    whole = f"CAST({q} AS DECIMAL(38,0))"
    unit = _UNITS[scale]
    value = whole if unit is None else f"{whole} * {unit}"
    return f"(CASE WHEN ({d}) = 0 THEN NULL ELSE CAST({value} AS DECIMAL(18,{scale})) END)"


def mean_sql(x: str, scale: int = 2) -> str:
    """Mean of the non-NULL values of ``x`` rounded once; ``x`` is cast to an exact decimal."""
    v = f"CAST(({x}) AS DECIMAL(24,6))"
    return rr_sql(f"sum({v})", f"count({v})", scale)


def growth_sql(x: str, prev: str) -> str:
    return rr_sql(f"(({x}) - ({prev})) * 100", prev)

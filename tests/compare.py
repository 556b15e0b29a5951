"""Helpers for comparing a Spark result with the rows of its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "payroll",
    "industries",
    "prices",
    "categories",
    "price_regions",
    "payroll_value_types",
    "payroll_units",
    "payroll_calculations",
    "countries",
    "economies",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with each table of ``source_dir`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral_value() else str(v.normalize()))
    if isinstance(v, int):
        return ("n", str(Decimal(v).normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str) -> str | None:
    """None when the multisets of rows and the column names agree, else a short report."""
    cols, expected = rows_of_sql(con, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    got = rows_of_spark(spark_df)
    if got == expected:
        return None
    missing = list((expected - got).elements())[:5]
    extra = list((got - expected).elements())[:5]
    return (
        f"rows differ: spark {sum(got.values())} sql {sum(expected.values())}; "
        f"only in sql {missing}; only in spark {extra}"
    )

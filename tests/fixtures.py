"""Small invented tables with known answers: a worked example of the whole study."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from econpanel.sources.tables import SCHEMAS

WAGE = (5958, 200, 200)  # value type, calculation, unit of the wage rows


def payroll_rows(rows: list[tuple]) -> list[tuple]:
    """(industry, year, value[, value_type, calculation, unit]) to full payroll rows."""
    out = []
    for i, r in enumerate(rows):
        code, year, value = r[:3]
        vt, calc, unit = r[3:] if len(r) > 3 else WAGE
        out.append((i + 1, value, vt, unit, calc, code, year, 1))
    return out


def price_rows(rows: list[tuple]) -> list[tuple]:
    """(category, year or datetime, value[, region]) to full price rows."""
    out = []
    for i, r in enumerate(rows):
        cat, when, value = r[:3]
        region = r[3] if len(r) > 3 else None
        start = when if isinstance(when, dt.datetime) else dt.datetime(when, 3, 2)
        out.append((i + 1, value, cat, start, start + dt.timedelta(days=6), region))
    return out


def frame(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def worked_example(spark: SparkSession) -> dict[str, DataFrame]:
    """Two industries, three foods, a whole-economy total and two countries, 2005 to 2009."""
    payroll = payroll_rows(
        [
            (None, 2005, 18000.0),
            (None, 2006, 19000.0),
            (None, 2006, 20000.0),
            (None, 2007, 21000.0),
            (None, 2008, 21420.0),
            (None, 2009, 21000.0),
            ("A", 2006, 15000.0),
            ("A", 2007, 14000.0),
            ("A", 2008, 16000.0),
            ("A", 2009, 15500.0),
            ("B", 2006, 20000.0),
            ("B", 2007, 21000.0),
            ("B", 2008, 21000.0),
            ("B", 2009, 22000.0),
            # Rows of other measures, which the wage never includes.
            ("A", 2006, 1.0, 316, 200, 200),
            ("A", 2006, 1.0, 5958, 100, 200),
            ("A", 2006, 1.0, 5958, 200, 80403),
        ]
    )
    prices = price_rows(
        [
            (1, 2006, 16.00),
            (1, 2006, 16.01),
            (1, 2007, 18.00),
            (1, 2008, 22.00),
            (1, 2009, 20.00),
            (2, 2006, 14.00),
            (2, 2007, 15.00),
            (2, 2008, 18.00),
            (2, 2009, 13.00),
            (3, 2008, 90.00),
            (3, 2009, 99.00),
            # A regional row and an unknown category, which national prices never include.
            (1, 2006, 50.00, "R1"),
            (9, 2006, 50.00),
        ]
    )
    gdp = {2005: 900.0, 2006: 1000.0, 2007: 1055.55, 2008: 1055.58, 2009: 1000.0}
    economies = [("Czechia", y, g, None, 10) for y, g in gdp.items()] + [
        ("Japan", 2006, 5000.0, None, 10)
    ]
    return {
        "payroll": frame(spark, "payroll", payroll),
        "industries": frame(spark, "industries", [("A", "Farming"), ("B", "Mining")]),
        "prices": frame(spark, "prices", prices),
        "categories": frame(
            spark,
            "categories",
            [(1, "Bread", 1.0, "kg"), (2, "Milk", 1.0, "l"), (3, "Wine", 0.75, "l")],
        ),
        "countries": frame(
            spark,
            "countries",
            [
                ("Czechia", "CZE", "CZ", "Europe", None, None, None),
                ("Japan", "JPN", "JP", "Asia", None, None, None),
            ],
        ),
        "economies": frame(spark, "economies", economies),
    }

"""Presentation order of the published tables and answers.

The jobs return unordered DataFrames, as Spark does; a report sorts only at the end, once the
result is small. ``report_order`` applies the order in which each table and answer is published.
Sorting is a global range-partitioned sort, so it also holds for large tables such as the panel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ASC, DESC = "asc", "desc"

# Sort keys of each published table or answer, in order of precedence. Ascending keys put NULL
# last, descending keys put it first.
ORDERS: dict[str, tuple[tuple[str, str], ...]] = {
    "wage_price_panel": (("year", ASC), ("category_code", ASC), ("industry_branch_code", ASC)),
    "macro_panel": (("country_code", ASC), ("year", DESC)),
    "wage_decline_by_industry": (("years_with_salary_decline", DESC), ("industry_branch_name", ASC)),
    "purchasing_power_endpoints": (("category_name", ASC), ("year", ASC)),
    "slowest_rising_category": (("avg_yoy_growth", ASC), ("category_code", ASC)),
    "price_wage_growth_gap": (("year", ASC),),
    "gdp_response_ratios": (("year", ASC),),
}


def _key(column: str, direction: str) -> Column:
    c = F.col(column)
    return c.asc_nulls_last() if direction == ASC else c.desc_nulls_first()


def report_order(name: str, df: DataFrame) -> DataFrame:
    """``df`` sorted in the published order of the table or answer ``name``."""
    return df.orderBy(*[_key(c, d) for c, d in ORDERS[name]])


def positions(rows: DataFrame, group: str) -> DataFrame:
    """Sorted ``rows`` with their ``position`` from 1 within each ``group``.

    Rows are counted where they lie and only the counts per partition are added up, so no task holds
    a whole group. They are written to the checkpoint folder first, which fixes their places.
    """
    placed = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).checkpoint()
    parts = placed.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(group).orderBy("_part")) - F.col("_n")
    parts = parts.select(group, "_part", "_first", before.alias("_before"))
    position = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int")
    return placed.join(parts, [group, "_part"]).withColumn("position", position).drop("_row", "_part", "_first", "_before")

"""The panel kept current year by year while facts are delivered in parts.

Next to the panel lie the annual totals that its means are made of. A delivery is reduced to totals of
its own, and only the years that it holds are written anew: their old totals plus the delivery's, and
their rows of the panel. A row in the log of deliveries then makes all of this valid at once, and tells
for every year which delivery wrote it last. The files of other years are never touched.

A delivery that stops before its row is in the log has left files that nobody reads, and can be sent
again; one that is in the log already changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from econpanel.operators.panels import panel_of_totals, price_totals, wage_totals
from econpanel.sources.schema import struct
from econpanel.sources.store import missing_path

LOG = "deliveries"
LOG_SCHEMA = struct("number bigint, delivery string, attempt string, year int")
WAGES, PRICES, PANEL = "wage_totals", "price_totals", "panel"
WAGE_TOTALS = struct("industry_branch_code string, thousandths bigint, n bigint, year int")
PRICE_TOTALS = struct("category_code bigint, thousandths bigint, n bigint, year int")


def deliveries(spark: SparkSession, table: str) -> DataFrame:
    """The log: a row for each delivery and year that it wrote, with a null year if it wrote none."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(os.path.join(table, LOG))
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _attempts(log: DataFrame) -> dict[str, list[int]]:
    """The years whose valid files each attempt wrote. There are as many rows as years."""
    latest = log.where("year is not null").groupBy("year").agg(F.max_by("attempt", "number").alias("attempt"))
    found: dict[str, list[int]] = {}
    for year, attempt in latest.collect():
        found.setdefault(attempt, []).append(year)
    return found


def _read(spark: SparkSession, table: str, part: str, schema: StructType, attempts: dict[str, list[int]]) -> DataFrame:
    """The rows of the given years from the attempts that wrote them; other folders are not opened."""
    if not attempts:
        return spark.createDataFrame([], schema)
    valid = F.lit(False)
    for attempt, years in attempts.items():
        valid |= (F.col("attempt") == attempt) & F.col("year").isin(years)
    stored = StructType([*schema.fields, StructField("attempt", StringType())])
    return spark.read.schema(stored).parquet(os.path.join(table, part)).where(valid).select(*schema.fieldNames())


def _write(rows: DataFrame, table: str, part: str, attempt: str) -> None:
    rows = rows.withColumn("attempt", F.lit(attempt)).hint("rebalance", "year")
    rows.write.mode("append").partitionBy("attempt", "year").parquet(os.path.join(table, part))


def _added(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    both = old.unionByName(new)
    return both.groupBy("year", key).agg(F.sum("thousandths").alias("thousandths"), F.sum("n").alias("n"))


def fold_in(
    delivery: str,
    payroll: DataFrame,
    prices: DataFrame,
    industries: DataFrame,
    categories: DataFrame,
    table: str,
    panel_schema: StructType,
) -> list[int]:
    """Fold one delivery of wages and prices into the panel at ``table``; return the years it renewed.

    ``delivery`` names it. Rows of any age may come in any delivery; each counts as often as it stands
    in one. Names and units are those of the code lists given with the delivery, for its years.
    """
    spark = payroll.sparkSession
    log = deliveries(spark, table)
    done = log.agg(F.coalesce(F.max("number"), F.lit(0)), F.count_if(F.col("delivery") == delivery)).first()
    if done[1]:
        return []
    attempt = f"{done[0] + 1:010d}-{uuid.uuid4().hex[:8]}"
    new_wages, new_prices = wage_totals(payroll), price_totals(prices)
    touched = new_wages.select("year").union(new_prices.select("year")).distinct()
    years = sorted(r[0] for r in touched.collect() if r[0] is not None)
    if years:
        before = {a: kept for a, ys in _attempts(log).items() if (kept := [y for y in ys if y in years])}
        for part, schema, new, key in (
            (WAGES, WAGE_TOTALS, new_wages, "industry_branch_code"),
            (PRICES, PRICE_TOTALS, new_prices, "category_code"),
        ):
            _write(_added(_read(spark, table, part, schema, before), new, key), table, part, attempt)
        wages = _read(spark, table, WAGES, WAGE_TOTALS, {attempt: years})
        totals = _read(spark, table, PRICES, PRICE_TOTALS, {attempt: years})
        panel = panel_of_totals(wages, totals, industries, categories)
        _write(panel.select(*panel_schema.fieldNames()), table, PANEL, attempt)
    rows = [(done[0] + 1, delivery, attempt, year) for year in years or [None]]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(table, LOG))
    return years


def kept_by_year(spark: SparkSession, table: str, panel_schema: StructType) -> DataFrame:
    """The panel after the last delivery in the log."""
    return _read(spark, table, PANEL, panel_schema, _attempts(deliveries(spark, table)))

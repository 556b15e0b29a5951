"""Cleaning of delivered facts: suspect prices, rejected rows with mendable codes, and a panel without dirt."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.functions.numeric import exact
from econpanel.operators.lookup import key_set
from econpanel.operators.panels import wage_price_panel
from econpanel.operators.quality import exact_median
from econpanel.plans.landing import ingest_payroll_job, ingest_prices_job, landed_table
from econpanel.plans.national import PANEL_SCHEMA, build_panel
from econpanel.sources.landing import CLEAN, PAYROLL_LANDED, PRICES_LANDED, QUARANTINE
from econpanel.sources.store import publish, read_current, store_root
from econpanel.sources.tables import SCHEMAS, Tables

#: A price this many times its category's median, or this part of it, is suspect.
FAR = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


# ---------------------------------------------------------------- suspect prices


def price_outlier_screen(prices: DataFrame, categories: DataFrame, far: int = FAR, landed: bool = False) -> DataFrame:
    """Prices that are zero, or ``far`` times above or below the median of their category and year.

    Each id counts once; the median is that of all known categories' prices, suspects included.
    ``landed`` prices hold each id once already. There are as many medians as categories and calendar
    years, so they are sent to the prices and no price is shuffled to meet its median."""
    known = key_set(categories, "code", "category_code")
    once = prices if landed else prices.dropDuplicates(["id"])
    rows = once.join(known, "category_code", "left_semi").withColumn("year", F.year("date_from"))
    usual = exact_median(rows, ["category_code", "year"], "value", "median_value")
    value, median = exact("value"), exact("median_value")
    reason = (
        F.when(value <= 0, "not_positive").when(value > median * far, "high").when(value * far < median, "low")
    )
    found = rows.join(F.broadcast(usual), ["category_code", "year"]).withColumn("reason", reason).where("reason is not null")
    return found.select("id", "category_code", "region_code", "year", "value", "median_value", "reason")


def price_outlier_screen_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return price_outlier_screen(t.prices, t.categories)


# ---------------------------------------------------------------- codes that differ in spelling only


def plain(code: Column) -> Column:
    """A code without spaces at its ends and with the letters A to Z made small."""
    return F.translate(F.trim(code), CAPITALS, SMALL)


def with_listed_code(rows: DataFrame, code: str, codes: DataFrame, repaired: str) -> DataFrame:
    """Add the listed code that ``code`` means: the equal one, or else the only one with the same plain form."""
    listed = key_set(codes, "code", "_listed")
    forms = listed.groupBy(plain(F.col("_listed")).alias("_form")).agg(F.count("*").alias("_n"), F.min("_listed").alias("_only"))
    found = rows.join(listed, F.col(code) == F.col("_listed"), "left").join(forms, plain(F.col(code)) == F.col("_form"), "left")
    only = F.when(F.col("_n") == 1, F.col("_only"))
    return found.withColumn(repaired, F.coalesce("_listed", only)).drop("_listed", "_form", "_n", "_only")


def recover(landed: DataFrame, code: str, codes: DataFrame, other_rules: Column) -> DataFrame:
    """Landed rows with ``repaired_code`` and ``recovered``, both NULL outside the quarantine.

    A row is recovered if its code is NULL or can be repaired and it keeps ``other_rules``. Those rules are
    judged on the rows themselves, since the quarantine names the first broken rule only."""
    listed = with_listed_code(landed, code, codes, "repaired_code")
    held = F.col("outcome") == QUARANTINE
    mended = (F.col(code).isNull() | F.col("repaired_code").isNotNull()) & other_rules
    return listed.select(
        *landed.columns,
        F.when(held, F.col("repaired_code")).alias("repaired_code"),
        F.when(held, F.coalesce(mended, F.lit(False))).alias("recovered"),
    )


def _flagged(rows: DataFrame, column: str, codes: DataFrame, flag: str) -> DataFrame:
    listed = key_set(codes, "code", f"_{flag}").withColumn(flag, F.lit(True))
    return rows.join(listed, F.col(column) == F.col(f"_{flag}"), "left").drop(f"_{flag}")


def _move(spark: SparkSession, judged: DataFrame, code: str, target: str, year: str) -> None:
    """Store the landed table again, its recovered rows clean and under their repaired code, in one commit."""
    back = F.coalesce("recovered", F.lit(False))
    moved = judged.withColumns(
        {
            code: F.when(back, F.col("repaired_code")).otherwise(F.col(code)),
            "reason": F.when(~back, F.col("reason")),
            "outcome": F.when(back, CLEAN).otherwise(F.col("outcome")),
        }
    )
    publish(moved.drop("repaired_code", "recovered"), target, partition_by=("outcome", year))


def recover_landed(spark: SparkSession, source_dir: str, t: Tables) -> DataFrame:
    """Move rows of the landed tables out of quarantine whose region or industry code is only spelt otherwise.

    Returns the rows that were in quarantine, each with its repaired code and whether it was recovered.
    The others stay there with their reason. Run again, it finds none to move."""
    target = landed_table(spark, source_dir, "prices")
    rows = _flagged(read_current(spark, target, PRICES_LANDED), "category_code", t.categories, "category")
    prices = recover(rows, "region_code", t.price_regions, F.col("category")).drop("category")
    report = [_report(prices, "prices", "region_code")]
    _move(spark, prices, "region_code", target, "year")

    target = landed_table(spark, source_dir, "payroll")
    rows = read_current(spark, target, PAYROLL_LANDED)
    lists = {"value_type_code": t.payroll_value_types, "unit_code": t.payroll_units, "calculation_code": t.payroll_calculations}
    rules = F.col("payroll_quarter").between(1, 4)
    for column, codes in lists.items():
        rows = _flagged(rows, column, codes, f"known_{column}")
        rules &= F.col(f"known_{column}")
    payroll = recover(rows, "industry_branch_code", t.industries, rules).drop(*(f"known_{c}" for c in lists))
    report.append(_report(payroll, "payroll", "industry_branch_code"))
    _move(spark, payroll, "industry_branch_code", target, "payroll_year")
    return report[0].union(report[1])


def _report(judged: DataFrame, table: str, code: str) -> DataFrame:
    held = judged.where("recovered is not null")
    return held.select(F.lit(table).alias("source_table"), "id", F.col(code).alias("delivered_code"), "repaired_code", "recovered")


def recover_quarantined_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land wages and prices, then recover what the landing rejected for the spelling of a code."""
    ingest_prices_job(spark, source_dir)
    ingest_payroll_job(spark, source_dir)
    return recover_landed(spark, source_dir, Tables(spark, source_dir))


# ---------------------------------------------------------------- the panel without dirt


def set_beside(cleaned: DataFrame, published: DataFrame) -> DataFrame:
    """The cleaned panel's means next to the published ones; NULL codes are equal to each other."""
    keys = ("year", "category_code", "industry_branch_code")
    other = published.select(
        *(F.col(k).alias(f"_{k}") for k in keys),
        F.col("avg_price").alias("published_avg_price"),
        F.col("avg_salary").alias("published_avg_salary"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return cleaned.join(other, same, "left").select(*keys, "avg_price", "avg_salary", "published_avg_price", "published_avg_salary")


def cleaned_wage_price_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the panel from landed facts with recovered rows and without suspect prices, and store it in a
    table of its own, next to the means of the delivered facts."""
    t = Tables(spark, source_dir)
    recover_quarantined_rows_job(spark, source_dir)
    landed = {
        name: read_current(spark, landed_table(spark, source_dir, name), schema)
        for name, schema in (("prices", PRICES_LANDED), ("payroll", PAYROLL_LANDED))
    }
    clean = {name: rows.where(F.col("outcome") == CLEAN) for name, rows in landed.items()}
    prices = clean["prices"].select(*SCHEMAS["prices"].fieldNames())
    suspects = price_outlier_screen(landed["prices"].drop("year"), t.categories, landed=True)
    usual = prices.join(suspects.select("id"), "id", "left_anti")
    target = os.path.join(store_root(spark, source_dir), "cleaned_panel")
    publish(wage_price_panel(clean["payroll"], t.industries, usual, t.categories), target, partition_by=("year",))
    return set_beside(read_current(spark, target, PANEL_SCHEMA), build_panel(t))

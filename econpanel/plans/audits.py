"""Input audits: what the delivered tables hold and where their codes and grain go wrong.

These checks explain the filters the panel build relies on: which unit codes carry wages, that
code lists have unique keys, which fact keys are orphans, where observations repeat, and whether
the delivered total rows agree with their detail.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.operators import panels as P
from econpanel.operators.quality import (
    code_pair_audit,
    duplicate_keys,
    grain_check,
    key_coverage,
    profile_table,
    reconcile_totals,
    remap_codes,
    repeated_keys,
)
from econpanel.sources.store import publish, read_current, store_root
from econpanel.sources.tables import SCHEMAS, Tables

PRICE_COLUMNS = ("id", "value", "category_code", "date_from", "date_to", "region_code")
PAYROLL_COLUMNS = (
    "id",
    "value",
    "value_type_code",
    "unit_code",
    "calculation_code",
    "industry_branch_code",
    "payroll_year",
    "payroll_quarter",
)
ECONOMY_COLUMNS = ("country", "year", "gdp", "gini", "population")

# Pairs of payroll value type and unit code that agree with the code lists: mean wage (5958) in
# CZK (80403), and number of employees (316) in thousands of persons (200).
ALLOWED_UNIT_PAIRS = ((5958, 80403), (316, 200))
# The delivered unit codes are swapped against the code lists; repairing exchanges them.
UNIT_SWAP = {200: 80403, 80403: 200}

# Price columns without a fixed set of values, whose distinct counts may be estimated.
OPEN_PRICE_COLUMNS = ("id", "value")
# Distinct counts whose estimate falls below this are recounted exactly.
EXACT_BELOW = 2000


def profile_prices(prices: DataFrame) -> DataFrame:
    return profile_table(prices, PRICE_COLUMNS, F.year("date_from"), ids=("id",))


def profile_payroll(payroll: DataFrame) -> DataFrame:
    return profile_table(payroll, PAYROLL_COLUMNS, F.col("payroll_year"), ids=("id",))


def profile_economies(economies: DataFrame) -> DataFrame:
    return profile_table(economies, ECONOMY_COLUMNS, F.col("year"))


def profile_prices_approx(prices: DataFrame) -> DataFrame:
    """Price profile with estimated distinct counts of ids and values, exact where they are few.

    One pass counts codes and dates exactly and sketches ids and values with about 0.8% relative
    standard error, so a 5% miss is a six-sigma event. An estimate below ``EXACT_BELOW`` is replaced
    by an exact count in a second pass over just that column.
    """
    sketched = profile_table(prices, PRICE_COLUMNS, F.year("date_from"), sketched=OPEN_PRICE_COLUMNS)
    # One row per profiled column: the aggregate is collected once and reused as it is.
    profile = {r["column_name"]: r.asDict() for r in sketched.collect()}
    few = [c for c in OPEN_PRICE_COLUMNS if profile[c]["distinct_count"] < EXACT_BELOW]
    if few:
        counts = prices.agg(*[F.count_distinct(F.col(c)).alias(c) for c in few]).first()
        for c in few:
            profile[c]["distinct_count"] = counts[c]
    return prices.sparkSession.createDataFrame(list(profile.values()), sketched.schema)


def payroll_code_pair_audit(payroll: DataFrame) -> DataFrame:
    return code_pair_audit(payroll, "value_type_code", "unit_code", ALLOWED_UNIT_PAIRS)


def repair_unit_codes(payroll: DataFrame) -> DataFrame:
    """Payroll with unit codes 200 and 80403 exchanged, every row kept."""
    return remap_codes(payroll, "unit_code", UNIT_SWAP)


def payroll_grain_check(payroll: DataFrame) -> DataFrame:
    """Year, quarter, industry and measure groups not holding one row per calculation (two)."""
    return grain_check(
        payroll,
        ["payroll_year", "payroll_quarter", "industry_branch_code", "value_type_code"],
        expected=2,
        extra={"calculation_count": F.count_distinct("calculation_code")},
    )


def economies_grain_check(economies: DataFrame) -> DataFrame:
    return grain_check(economies, ["country", "year"])


def price_grain_check(prices: DataFrame) -> DataFrame:
    """Measurement keys (category, region, start date) occurring more than once."""
    return repeated_keys(prices, ["category_code", "region_code", "date_from"], "id")


def dimension_key_check(t: Tables) -> DataFrame:
    """Code-list keys that occur more than once; empty when every lookup keeps row counts."""
    return duplicate_keys(
        {
            "industries": (t.industries, "code"),
            "categories": (t.categories, "code"),
            "price_regions": (t.price_regions, "code"),
            "payroll_value_types": (t.payroll_value_types, "code"),
            "payroll_units": (t.payroll_units, "code"),
            "payroll_calculations": (t.payroll_calculations, "code"),
            "countries": (t.countries, "country"),
        }
    )


def foreign_key_coverage(t: Tables) -> DataFrame:
    """Matched, NULL and orphan fact rows for every lookup the jobs make; one scan per fact."""
    prices = key_coverage(
        t.prices,
        {
            "prices.category_code": ("category_code", t.categories, "code"),
            "prices.region_code": ("region_code", t.price_regions, "code"),
        },
    )
    payroll = key_coverage(
        t.payroll,
        {
            "payroll.industry_branch_code": ("industry_branch_code", t.industries, "code"),
            "payroll.value_type_code": ("value_type_code", t.payroll_value_types, "code"),
            "payroll.unit_code": ("unit_code", t.payroll_units, "code"),
            "payroll.calculation_code": ("calculation_code", t.payroll_calculations, "code"),
        },
    )
    economies = key_coverage(
        t.economies, {"economies.country": ("country", t.countries, "country")}
    )
    return prices.unionByName(payroll).unionByName(economies)


def reconcile_price_totals(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """National price means against the regional means of the same category and year."""
    rows = P.price_rows(prices, categories, national=None)
    out = reconcile_totals(rows, ["year", "category_code"], "region_code", "value")
    return out.select(
        "year",
        "category_code",
        "total_mean",
        "detail_mean",
        F.col("difference").cast("decimal(18,2)").alias("difference"),
        "total_rows",
        "detail_rows",
    )


def reconcile_wage_totals(payroll: DataFrame) -> DataFrame:
    """Whole-economy payroll means against the mean of the industry rows of the same quarter."""
    keys = ["payroll_year", "payroll_quarter", "value_type_code", "calculation_code", "unit_code"]
    out = reconcile_totals(payroll, keys, "industry_branch_code", "value")
    return out.select(
        *keys,
        "total_mean",
        "detail_mean",
        F.col("difference").cast("decimal(18,2)").alias("difference"),
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def profile_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_prices(Tables(spark, source_dir).prices)


def profile_payroll_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_payroll(Tables(spark, source_dir).payroll)


def profile_economies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_economies(Tables(spark, source_dir).economies)


def profile_prices_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_prices_approx(Tables(spark, source_dir).prices)


def payroll_code_pair_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payroll_code_pair_audit(Tables(spark, source_dir).payroll)


def repair_unit_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired payroll as a stored table, replacing earlier contents; read it back."""
    target = os.path.join(store_root(spark, source_dir), "payroll_repaired")
    publish(repair_unit_codes(Tables(spark, source_dir).payroll), target)
    return read_current(spark, target, SCHEMAS["payroll"])


def payroll_grain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payroll_grain_check(Tables(spark, source_dir).payroll)


def economies_grain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return economies_grain_check(Tables(spark, source_dir).economies)


def price_grain_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_grain_check(Tables(spark, source_dir).prices)


def dimension_key_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimension_key_check(Tables(spark, source_dir))


def foreign_key_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return foreign_key_coverage(Tables(spark, source_dir))


def reconcile_price_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return reconcile_price_totals(t.prices, t.categories)


def reconcile_wage_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_wage_totals(Tables(spark, source_dir).payroll)

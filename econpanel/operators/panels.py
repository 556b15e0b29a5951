"""Annual panels: facts rolled up to years and aligned with one another.

The work that grows with the data is here: scanning payroll and prices, filtering them at the
scan, and aggregating them to one row per year and series. Aggregation runs partial sums and
counts map-side before the shuffle, so a hot category or region costs no more than any other
group. Names come from code lists afterwards, so the joins see one row per group, not one per
observation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from econpanel.functions.numeric import exact, mean_rounded, measure_mean, rr
from econpanel.operators.lookup import lookup

# Payroll codes of the wage measure as delivered: mean gross wage (5958), per full-time
# equivalent (200), with unit code 200.
WAGE_VALUE_TYPE = 5958
FTE_CALCULATION = 200
WAGE_UNIT_AS_DELIVERED = 200
# Payroll codes of the headcount measure as delivered: mean number of employees (316), per
# full-time equivalent (200), with unit code 80403.
HEADCOUNT_VALUE_TYPE = 316
HEADCOUNT_UNIT_AS_DELIVERED = 80403
# Label of rows whose industry is the whole economy or an industry missing from the code list.
TOTAL_LABEL = "Celkem odvětví ČR"

PANEL_COLUMNS = (
    "year",
    "category_code",
    "category_name",
    "price_value",
    "price_unit",
    "industry_branch_code",
    "industry_branch_name",
    "avg_price",
    "avg_salary",
)


def annual_measure(
    payroll: DataFrame,
    industries: DataFrame,
    value_type: int = WAGE_VALUE_TYPE,
    calculation: int = FTE_CALCULATION,
    unit: int = WAGE_UNIT_AS_DELIVERED,
    mean: str = "avg_salary",
) -> DataFrame:
    """Annual mean of one payroll measure per year and exact industry code, with the name.

    Only rows carrying all three codes count. NULL values are ignored, repeated rows count each
    time, NULL codes (the total) form one group, and NULL or unknown codes get a NULL name.
    """
    rows = payroll.where(
        (F.col("value_type_code") == value_type)
        & (F.col("calculation_code") == calculation)
        & (F.col("unit_code") == unit)
    ).select(
        F.col("payroll_year").alias("year"),
        "industry_branch_code",
        "value",
    )
    annual = rows.groupBy("year", "industry_branch_code").agg(
        measure_mean("value").alias(mean), F.count("value").alias("value_count")
    )
    named = lookup(
        annual, industries, "industry_branch_code", "code", {"name": "industry_branch_name"}
    )
    return named.select(
        "year", "industry_branch_code", "industry_branch_name", mean, "value_count"
    )


def annual_wages(payroll: DataFrame, industries: DataFrame, **codes) -> DataFrame:
    """Annual mean wage per year and industry; the total and unknown industries are kept."""
    return annual_measure(payroll, industries, mean="avg_salary", **codes)


def annual_headcount(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Annual mean number of employees (thousands) per year and industry."""
    return annual_measure(
        payroll,
        industries,
        value_type=HEADCOUNT_VALUE_TYPE,
        calculation=FTE_CALCULATION,
        unit=HEADCOUNT_UNIT_AS_DELIVERED,
        mean="avg_headcount",
    )


def price_rows(prices: DataFrame, categories: DataFrame, national: bool | None) -> DataFrame:
    """Price rows of known categories with their calendar year of ``date_from``.

    ``national=True`` keeps the national measurements (NULL region), ``False`` the regional
    ones, ``None`` both. A week starting on 31 December belongs to that earlier year.
    """
    rows = prices
    if national is True:
        rows = rows.where(F.col("region_code").isNull())
    elif national is False:
        rows = rows.where(F.col("region_code").isNotNull())
    known = categories.select(F.col("code").alias("category_code"))
    return rows.join(known, "category_code", "left_semi").withColumn("year", F.year("date_from"))


def annual_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Annual mean national price per category, with its name, quantity and unit."""
    annual = (
        price_rows(prices, categories, national=True)
        .groupBy("year", "category_code")
        .agg(measure_mean("value").alias("avg_price"), F.count(F.lit(1)).alias("value_count"))
    )
    named = lookup(
        annual,
        categories,
        "category_code",
        "code",
        {"name": "category_name", "price_value": "price_value", "price_unit": "price_unit"},
        how="inner",
    )
    return named.select(
        "year",
        "category_code",
        "category_name",
        "price_value",
        "price_unit",
        "avg_price",
        "value_count",
    )


def regional_annual_prices(
    prices: DataFrame, categories: DataFrame, regions: DataFrame
) -> DataFrame:
    """Annual mean price per exact region code, year and category, with the region's name."""
    annual = (
        price_rows(prices, categories, national=False)
        .groupBy("region_code", "year", "category_code")
        .agg(measure_mean("value").alias("avg_price"), F.count(F.lit(1)).alias("value_count"))
    )
    named = lookup(annual, regions, "region_code", "code", {"name": "region_name"})
    return named.select(
        "region_code", "region_name", "year", "category_code", "avg_price", "value_count"
    )


def wage_price_panel(
    payroll: DataFrame,
    industries: DataFrame,
    prices: DataFrame,
    categories: DataFrame,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Pair every annual category price with every annual industry wage of the same year.

    Both sides are aggregated before they meet, so the year join pairs group rows, never raw
    observations; only years present on both sides survive. The industry name falls back to
    ``total_label`` for the total and for codes missing from the code list, while the code itself
    is kept, so totals are still told apart by a NULL code.
    """
    wages = annual_wages(payroll, industries).drop("value_count")
    cats = annual_prices(prices, categories).drop("value_count")
    return paired_by_year(cats, wages, total_label)


def paired_by_year(prices: DataFrame, wages: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """The panel of named annual prices and named annual wages."""
    return prices.join(wages, "year").select(
        "year",
        "category_code",
        "category_name",
        "price_value",
        "price_unit",
        "industry_branch_code",
        F.coalesce("industry_branch_name", F.lit(total_label)).alias("industry_branch_name"),
        "avg_price",
        "avg_salary",
    )


def wage_totals(payroll: DataFrame) -> DataFrame:
    """Annual sums of wages in thousandths and their number, per industry code: what means are made of.

    Totals of parts of the table add up to those of the whole, so a mean can be kept current without
    reading its observations again."""
    rows = payroll.where(
        (F.col("value_type_code") == WAGE_VALUE_TYPE)
        & (F.col("calculation_code") == FTE_CALCULATION)
        & (F.col("unit_code") == WAGE_UNIT_AS_DELIVERED)
    )
    return _totals(rows.withColumn("year", F.col("payroll_year")), "industry_branch_code")


def price_totals(prices: DataFrame) -> DataFrame:
    """Annual sums of national prices in thousandths and their number, per category code."""
    return _totals(prices.where(F.col("region_code").isNull()).withColumn("year", F.year("date_from")), "category_code")


def _totals(rows: DataFrame, key: str) -> DataFrame:
    thousandths = F.sum(F.round(F.col("value") * 1000).cast("bigint"))
    return rows.groupBy("year", key).agg(thousandths.alias("thousandths"), F.count("value").alias("n"))


def panel_of_totals(
    wages: DataFrame, prices: DataFrame, industries: DataFrame, categories: DataFrame
) -> DataFrame:
    """The panel that `wage_price_panel` builds, from annual totals instead of observations."""
    mean = rr(F.col("thousandths").cast("decimal(20,0)"), F.col("n") * 1000)
    named_wages = lookup(wages, industries, "industry_branch_code", "code", {"name": "industry_branch_name"})
    columns = {"name": "category_name", "price_value": "price_value", "price_unit": "price_unit"}
    named_prices = lookup(prices, categories, "category_code", "code", columns, how="inner")
    return paired_by_year(
        named_prices.withColumn("avg_price", mean).drop("thousandths", "n"),
        named_wages.withColumn("avg_salary", mean).drop("thousandths", "n"),
    )


def align_periods(df: DataFrame, other: DataFrame, period: str = "year") -> DataFrame:
    """Keep the rows of ``df`` whose period occurs in ``other``.

    The period list is one value per period: bounded by the calendar, so it is broadcast.
    """
    periods = other.select(period).distinct()
    return df.join(F.broadcast(periods), period, "left_semi")


def macro_panel(
    economies: DataFrame,
    countries: DataFrame,
    panel: DataFrame,
    continent: str = "Europe",
) -> DataFrame:
    """GDP and Gini (2 places) and population of one continent's countries, in the panel's years.

    Countries match by exact name; economies rows of other countries and of aggregates drop.
    """
    members = countries.where(F.col("continent") == continent).select(
        "country", F.col("iso3").alias("country_code"), "continent"
    )
    rows = align_periods(economies, panel).join(members, "country")
    return rows.select(
        "year",
        "country",
        "country_code",
        "continent",
        rr(exact("gdp"), F.lit(1)).alias("gdp"),
        rr(exact("gini"), F.lit(1)).alias("gini"),
        "population",
    )


def totals(panel: DataFrame) -> DataFrame:
    """Panel rows of the whole-economy wage: one row per category and year."""
    return panel.where(F.col("industry_branch_code").isNull())


def national_series(panel: DataFrame) -> DataFrame:
    """One row per year: unweighted mean of category prices, the total wage, categories averaged.

    The basket changes when categories enter or leave, and units differ, so this is a mean of
    prices, not a price index.
    """
    return (
        totals(panel)
        .groupBy("year", "avg_salary")
        .agg(
            mean_rounded("avg_price").alias("avg_price"),
            F.count("avg_price").alias("category_count"),
        )
        .select("year", "avg_price", "avg_salary", "category_count")
    )


def basket_means(
    annual: DataFrame, keys: Sequence[str], period: str = "year", name: str = "regional_basket"
) -> DataFrame:
    """Unweighted mean of category prices per series and period, rounded to 2 places."""
    return annual.groupBy(*keys, period).agg(mean_rounded("avg_price").alias(name))


def endpoint_years(panel: DataFrame, period: str = "year") -> DataFrame:
    """One row holding the smallest and largest period of the whole table."""
    return panel.agg(F.min(period).alias("first_year"), F.max(period).alias("last_year"))


def endpoint_periods(df: DataFrame, panel: DataFrame, period: str = "year") -> DataFrame:
    """Keep the rows of ``df`` in the first or last period of ``panel``.

    The endpoints are a single aggregate row, so the filter is a broadcast semi-join.
    """
    ends = endpoint_years(panel, period)
    pair = ends.select(F.explode(F.array("first_year", "last_year")).alias(period))
    return df.join(F.broadcast(pair), period, "left_semi")


def purchasing_power(income: str = "avg_salary", price: str = "avg_price"):
    """Whole units of a food that the income buys: ``income / price`` rounded, NULL on 0 price."""
    return rr(income, price, 0)


def attach_gdp(series: DataFrame, macro: DataFrame, country_code: str = "CZE") -> DataFrame:
    """Add one country's GDP to an annual series; years missing on either side drop.

    The country's rows number one per year, so that side is broadcast.
    """
    gdp = macro.where(F.col("country_code") == country_code).select("year", "gdp")
    return series.join(F.broadcast(gdp), "year")

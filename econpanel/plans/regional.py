"""Regional questions: the national questions asked of every price-collection region at once.

Regional prices are the bulk of the price table. They are aggregated once to one row per region,
year and category (partial aggregation absorbs hot categories measured at many outlets), and
every question below works on that annual table with the region, or region and category, as
series key. Per-year inputs from the national side (the total wage, GDP) have one row per year
and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.operators import panels as P
from econpanel.operators.lookup import lookup
from econpanel.operators.series import decline_summary, gdp_response, growth_gap, period_growth
from econpanel.functions.numeric import mean_rounded
from econpanel.plans.national import BREAD_CODE, HOME_COUNTRY, MILK_CODE, build_macro, kept_panel
from econpanel.sources.tables import Tables

REGION = "region_code"


def total_wage_by_year(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """The whole-economy annual wage: one row per year that has a total row."""
    wages = P.annual_wages(payroll, industries)
    return wages.where(F.col("industry_branch_code").isNull()).select("year", "avg_salary")


def regional_price_growth(annual: DataFrame) -> DataFrame:
    """Year-on-year change of each category's annual price in each region."""
    rows = annual.select(REGION, "category_code", "year", "avg_price")
    return period_growth(
        rows, [REGION, "category_code"], "year", "avg_price", "prev_price", "yoy_growth"
    )


def regional_slowest_rising_category(annual: DataFrame, categories: DataFrame) -> DataFrame:
    """Per region, the category with the lowest mean year-on-year growth.

    A NULL mean ranks last and ties go to the lower code. The pick is a per-region minimum of a
    (NULL flag, mean, code) struct: one hash aggregate, no window.
    """
    means = regional_price_growth(annual).groupBy(REGION, "category_code").agg(
        mean_rounded("yoy_growth").alias("avg_yoy_growth")
    )
    best = means.groupBy(REGION).agg(
        F.min(
            F.struct(
                F.col("avg_yoy_growth").isNull().alias("_missing"),
                F.col("avg_yoy_growth").alias("avg_yoy_growth"),
                F.col("category_code").alias("category_code"),
            )
        ).alias("_best")
    )
    picked = best.select(REGION, "_best.category_code", "_best.avg_yoy_growth")
    named = lookup(picked, categories, "category_code", "code", {"name": "category_name"})
    return named.select(REGION, "category_code", "category_name", "avg_yoy_growth")


def regional_purchasing_power(annual: DataFrame, total_wage: DataFrame) -> DataFrame:
    """Units of each food the national wage buys at each region's annual price."""
    rows = annual.join(F.broadcast(total_wage), "year")
    return rows.select(
        REGION,
        "year",
        "category_code",
        "avg_price",
        "avg_salary",
        P.purchasing_power().alias("purchasable_units"),
    )


def regional_purchasing_power_endpoints(
    power: DataFrame, panel: DataFrame, codes: tuple[int, ...] = (BREAD_CODE, MILK_CODE)
) -> DataFrame:
    """Bread and milk units per region in the panel's first and last year."""
    rows = P.endpoint_periods(power.where(F.col("category_code").isin(list(codes))), panel)
    return rows.select(*power.columns)


def regional_baskets(annual: DataFrame) -> DataFrame:
    """Per region and year, the unweighted mean of its category prices."""
    return P.basket_means(annual, [REGION], "year", "regional_basket")


def regional_price_wage_gap(annual: DataFrame, total_wage: DataFrame) -> DataFrame:
    """Per region and year, growth of the regional price mean against national wage growth."""
    rows = regional_baskets(annual).join(F.broadcast(total_wage), "year")
    return growth_gap(rows, [REGION], "year", "regional_basket", "avg_salary").select(
        REGION, "year", "regional_basket", "price_growth_pct", "salary_growth_pct",
        "diff_growth_pct",
    )


def regional_price_decline_summary(annual: DataFrame) -> DataFrame:
    """Per region and category, years whose annual price fell below the previous row's."""
    rows = annual.select(REGION, "category_code", "year", "avg_price")
    return decline_summary(rows, [REGION, "category_code"], "year", "avg_price")


def regional_gdp_price_response(
    annual: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Per region, price growth per point of GDP growth, same year and against last year's."""
    rows = P.attach_gdp(regional_baskets(annual), macro, country)
    return gdp_response(
        rows,
        [REGION],
        "year",
        "gdp",
        {"regional_basket": ("price_vs_gdp_growth", "price_vs_gdp_growth_lag")},
    )


def regional_basket_coverage(prices: DataFrame, categories: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region and year, the number of known food categories with a price and of their
    measurements, to show where a regional basket differs from the national one.

    The distinct count runs as a two-stage aggregation on (region, year, category), so the hot
    category is combined per task before any shuffle.
    """
    rows = P.price_rows(prices, categories, national=False)
    counts = rows.groupBy(REGION, "year").agg(
        F.count_distinct("category_code").alias("category_count"),
        F.count(F.lit(1)).alias("row_count"),
    )
    named = lookup(counts, regions, REGION, "code", {"name": "region_name"})
    return named.select(REGION, "region_name", "year", "category_count", "row_count")


# ---------------------------------------------------------------- jobs over a folder of tables


def _annual(t: Tables) -> DataFrame:
    return P.regional_annual_prices(t.prices, t.categories, t.price_regions)


def regional_annual_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _annual(Tables(spark, source_dir))


def regional_price_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional_price_growth(_annual(Tables(spark, source_dir)))


def regional_slowest_rising_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return regional_slowest_rising_category(_annual(t), t.categories)


def regional_purchasing_power_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return regional_purchasing_power(_annual(t), total_wage_by_year(t.payroll, t.industries))


def regional_purchasing_power_endpoints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    power = regional_purchasing_power(_annual(t), total_wage_by_year(t.payroll, t.industries))
    return regional_purchasing_power_endpoints(power, kept_panel(spark, source_dir))


def regional_price_wage_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return regional_price_wage_gap(_annual(t), total_wage_by_year(t.payroll, t.industries))


def regional_price_decline_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional_price_decline_summary(_annual(Tables(spark, source_dir)))


def regional_gdp_price_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    macro = build_macro(t, kept_panel(spark, source_dir))
    return regional_gdp_price_response(_annual(t), macro)


def regional_basket_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return regional_basket_coverage(t.prices, t.categories, t.price_regions)

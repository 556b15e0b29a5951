"""Derived indicators: real wages, headcount-weighted wages and headcount growth, price
volatility, wage dispersion, and quarterly food prices and their gap to wages.

All but the quarterly ones work on the annual tables, which are already reduced to one row per
year and series, so the only shuffles are those of the annual aggregation itself. The quarterly
ones are partial aggregations of the national price rows and the total wage rows. The national series is one row per
year; its base-year window runs in one partition by design and holds a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpanel.functions.numeric import exact, growth_pct, mean_rounded, measure_mean, rr
from econpanel.operators import panels as P
from econpanel.operators.lookup import key_set, lookup
from econpanel.operators.series import growth_gap, with_previous
from econpanel.plans.national import build_panel, category_price_growth, kept_panel
from econpanel.sources.tables import Tables

CODE = "industry_branch_code"


def steady_basket(panel: DataFrame) -> DataFrame:
    """Panel rows of the categories priced in every panel year, so that no food's entry or exit
    moves their mean."""
    years = panel.agg(F.count_distinct("year").alias("_years"))
    priced = panel.groupBy("category_code").agg(F.count_distinct("year").alias("_years"))
    return panel.join(priced.join(F.broadcast(years), "_years"), "category_code", "left_semi")


def real_wage_index(panel: DataFrame) -> DataFrame:
    """Per panel year: how many average food baskets the whole-economy wage buys, and that as an
    index with the first panel year at 100.

    ``wage_in_baskets`` is the wage over the unweighted mean of national prices of the categories
    priced in every panel year;
    ``real_wage_index`` is ``100 * (wage_t / price_t) / (wage_0 / price_0)``, computed as one exact
    quotient and rounded once. NULL when a price or the base is NULL or zero.
    """
    series = P.national_series(steady_basket(panel)).select("year", "avg_salary", "avg_price")
    from_start = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    based = series.select(
        "*",
        F.first("avg_salary").over(from_start).alias("_salary0"),
        F.first("avg_price").over(from_start).alias("_price0"),
    )
    return based.select(
        "year",
        "avg_salary",
        "avg_price",
        rr("avg_salary", "avg_price").alias("wage_in_baskets"),
        rr(
            F.col("avg_salary") * F.col("_price0") * F.lit(100),
            F.col("_salary0") * F.col("avg_price"),
        ).alias("real_wage_index"),
    )


def sections(industries: DataFrame) -> DataFrame:
    """Codes of the industry sections, single letters. Divisions lie within them, so figures over
    both levels would count people twice."""
    return key_set(industries, "code", CODE).where(F.length(CODE) == 1)


def wages_and_heads(payroll: DataFrame) -> DataFrame:
    """Annual mean wage and headcount per industry code, in one pass, with the rows behind each."""
    wage = (F.col("value_type_code") == P.WAGE_VALUE_TYPE) & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
    heads = (F.col("value_type_code") == P.HEADCOUNT_VALUE_TYPE) & (
        F.col("unit_code") == P.HEADCOUNT_UNIT_AS_DELIVERED
    )
    rows = payroll.where((F.col("calculation_code") == P.FTE_CALCULATION) & (wage | heads))
    return rows.groupBy(F.col("payroll_year").alias("year"), CODE).agg(
        measure_mean(F.when(wage, F.col("value"))).alias("avg_salary"),
        measure_mean(F.when(heads, F.col("value"))).alias("avg_headcount"),
        F.count_if(wage).alias("wage_rows"),
        F.count_if(heads).alias("headcount_rows"),
    )


def headcount_weighted_wage(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Per year, the industry sections' annual wages weighted by their annual headcount, against the
    delivered whole-economy total.

    Sections count when they are in the code list and have both a wage and a headcount in the
    year. ``difference`` is the weighted wage minus the total; NULL without a total row.
    """
    known = sections(industries).select(F.col(CODE).alias("_section"))
    rows = wages_and_heads(payroll).join(known, F.col(CODE) == F.col("_section"), "left")
    counts = F.col("_section").isNotNull() & F.col("avg_salary").isNotNull() & F.col("avg_headcount").isNotNull()
    wage_sum = F.sum(F.when(counts, F.col("avg_salary") * F.col("avg_headcount")))
    years = rows.groupBy("year").agg(
        F.count_if(counts).alias("industry_count"),
        rr(wage_sum, F.sum(F.when(counts, F.col("avg_headcount")))).alias("weighted_salary"),
        F.max(F.when(F.col(CODE).isNull(), F.col("avg_salary"))).alias("total_salary"),
    )
    return years.where("industry_count > 0").withColumn(
        "difference", F.col("weighted_salary") - F.col("total_salary")
    )


def category_price_volatility(panel: DataFrame) -> DataFrame:
    """Per food category: the number of year-on-year growth rates, their mean and their sample
    standard deviation, to set how fast each price rose against how steadily.

    The standard deviation is NULL with fewer than two rates.
    """
    growth = category_price_growth(panel)
    return growth.groupBy("category_code", "category_name").agg(
        F.count("yoy_growth").alias("rate_count"),
        mean_rounded("yoy_growth").alias("avg_yoy_growth"),
        F.stddev_samp(F.col("yoy_growth").cast("double")).alias("growth_stddev"),
    )


def industry_wage_dispersion(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Per year, the spread of annual mean wages across the known industry sections: lowest, highest,
    their ratio (2 places) and the coefficient of variation (population standard deviation over
    the mean)."""
    wages = P.annual_wages(payroll, industries).where(F.col("avg_salary").isNotNull())
    wages = wages.join(sections(industries), CODE, "left_semi")
    salary = F.col("avg_salary").cast("double")
    return wages.groupBy("year").agg(
        F.count(F.lit(1)).alias("industry_count"),
        F.min("avg_salary").alias("min_salary"),
        F.max("avg_salary").alias("max_salary"),
        rr(F.max("avg_salary"), F.min("avg_salary")).alias("max_to_min_ratio"),
        (F.stddev_pop(salary) / F.avg(salary)).alias("coefficient_of_variation"),
    )


def industry_headcount_growth(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry and year, growth of the annual mean headcount next to growth of the annual
    mean wage, to see whether wages rose where employment fell.

    The series of an industry holds the years with both a wage and a headcount row; each growth is
    against the previous year of that series, rounded to 2 places, NULL on a zero or NULL base.
    The total (NULL code) and unknown codes are series of their own.
    """
    both = wages_and_heads(payroll).where("wage_rows > 0 and headcount_rows > 0")
    both = lookup(both, industries, CODE, "code", {"name": "industry_branch_name"})
    prev = with_previous(
        both,
        [CODE],
        "year",
        {"year": "_prev_year", "avg_headcount": "_prev_headcount", "avg_salary": "_prev_salary"},
    )
    return prev.where(F.col("_prev_year").isNotNull()).select(
        CODE,
        "industry_branch_name",
        "year",
        "avg_headcount",
        growth_pct("avg_headcount", "_prev_headcount").alias("headcount_growth"),
        "avg_salary",
        growth_pct("avg_salary", "_prev_salary").alias("salary_growth"),
    )


def quarterly_food_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per food category and calendar quarter of the week's start, the national mean price, so
    prices line up with the quarterly wage observations without annual averaging."""
    rows = P.price_rows(prices, categories, national=True).withColumn(
        "quarter", F.quarter("date_from")
    )
    means = rows.groupBy("category_code", "year", "quarter").agg(
        measure_mean("value").alias("avg_price"), F.count(F.lit(1)).alias("value_count")
    )
    named = lookup(means, categories, "category_code", "code", {"name": "category_name"}, how="inner")
    return named.select("category_code", "category_name", "year", "quarter", "avg_price", "value_count")


def quarterly_price_wage_gap(
    payroll: DataFrame, prices: DataFrame, categories: DataFrame
) -> DataFrame:
    """Per quarter, growth of the national food-price mean against growth of the whole-economy
    wage, and the gap in points: the quarterly counterpart of the annual price-wage gap.

    The price mean is the unweighted mean of the categories' quarterly national prices; the wage
    is the quarter's mean of the total (NULL industry) wage rows. Quarters with both form one
    series in calendar order, and each growth is against its previous quarter in that series.
    """
    price_means = quarterly_food_prices(prices, categories).groupBy("year", "quarter").agg(
        mean_rounded("avg_price").alias("avg_price"),
        F.count("avg_price").alias("category_count"),
    )
    wage_rows = payroll.where(
        (F.col("value_type_code") == P.WAGE_VALUE_TYPE)
        & (F.col("calculation_code") == P.FTE_CALCULATION)
        & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
        & F.col(CODE).isNull()
    )
    wage_means = wage_rows.groupBy(
        F.col("payroll_year").alias("year"), F.col("payroll_quarter").alias("quarter")
    ).agg(measure_mean("value").alias("avg_salary"))
    series = price_means.join(wage_means, ["year", "quarter"])
    return growth_gap(series, [], ["year", "quarter"], "avg_price", "avg_salary").select(
        "year",
        "quarter",
        "avg_price",
        "avg_salary",
        "price_growth_pct",
        "salary_growth_pct",
        "diff_growth_pct",
    )


def real_wage_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return real_wage_index(kept_panel(spark, source_dir))


def headcount_weighted_wage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return headcount_weighted_wage(t.payroll, t.industries)


def category_price_volatility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_price_volatility(build_panel(Tables(spark, source_dir)))


def industry_wage_dispersion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_wage_dispersion(t.payroll, t.industries)


def industry_headcount_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_headcount_growth(t.payroll, t.industries)


def quarterly_food_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quarterly_food_prices(t.prices, t.categories)


def quarterly_price_wage_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return quarterly_price_wage_gap(t.payroll, t.prices, t.categories)

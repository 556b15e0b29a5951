"""Questions about thin data: where gaps and a changing basket mislead, and how far gaps can be filled."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from econpanel.functions.numeric import rr
from econpanel.operators import panels as P
from econpanel.operators.series import with_previous
from econpanel.plans.national import CONTINENT, kept_panel
from econpanel.sources.schema import struct
from econpanel.sources.store import publish, read_current, store_root
from econpanel.sources.tables import Tables

CODE = "industry_branch_code"
#: The columns of the economies table that are filled between known years.
FILLED = ("gdp", "gini", "population")
FILLED_SCHEMA = struct(
    "year int, country string, country_code string, gdp double, gdp_filled boolean, gini double, gini_filled boolean, "
    "population double, population_filled boolean"
)


def misjudged_wage_declines(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Industry years whose annual means show a wage decline that the quarters of both years do not, or hide one.

    Annual means go wrong where a year lacks quarters or repeats rows. The matched means take each
    observation once and only quarters that the year shares with the series' previous year."""
    wages = P.annual_wages(payroll, industries).select(CODE, "year", "avg_salary")
    years = with_previous(wages, [CODE], "year", {"avg_salary": "prev_salary", "year": "_before"}).where("prev_salary is not null")
    observed = payroll.where(
        (F.col("value_type_code") == P.WAGE_VALUE_TYPE)
        & (F.col("calculation_code") == P.FTE_CALCULATION)
        & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
    ).dropDuplicates(["id"])
    thousandths = F.sum(F.round(F.col("value") * 1000).cast("bigint"))
    quarters = observed.groupBy(F.col(CODE).alias("_code"), "payroll_quarter", F.col("payroll_year").alias("_year")).agg(
        (thousandths / (F.count("value") * 1000)).alias("_wage")
    )
    # A quarter's last year is never later than the series' previous year, so comparing the two is enough.
    lagged = with_previous(
        quarters.where("_wage is not null"), ["_code", "payroll_quarter"], "_year", {"_wage": "_prev_wage", "_year": "_prev_year"}
    )
    same = F.col(CODE).eqNullSafe(F.col("_code")) & (F.col("year") == F.col("_year")) & (F.col("_before") == F.col("_prev_year"))

    def matched(wage: str) -> Column:
        return rr(F.avg(wage).cast("decimal(24,6)"), F.lit(1))

    compared = years.join(lagged, same).groupBy(CODE, "year", "avg_salary", "prev_salary").agg(
        F.count("*").alias("shared_quarters"),
        matched("_wage").alias("matched_salary"),
        matched("_prev_wage").alias("matched_prev_salary"),
    )
    shown, real = F.col("avg_salary") < F.col("prev_salary"), F.col("matched_salary") < F.col("matched_prev_salary")
    verdict = F.when(shown & ~real, "false_decline").when(~shown & real, "hidden_decline")
    return compared.withColumn("verdict", verdict).where("verdict is not null")


def filled_macro_panel(economies: DataFrame, countries: DataFrame, panel: DataFrame, continent: str = CONTINENT) -> DataFrame:
    """The macro table of one continent with missing values filled on the straight line between known years.

    Known years outside the panel count too. Values stay NULL before the first and after the last known
    year. Each filled value is marked."""
    by_country = Window.partitionBy("country").orderBy("year")
    earlier = by_country.rangeBetween(Window.unboundedPreceding, -1)
    later = by_country.rangeBetween(1, Window.unboundedFollowing)
    members = countries.where(F.col("continent") == continent).select("country", F.col("iso3").alias("country_code"))
    known = economies.join(members, "country").select("year", "country", "country_code", *(F.col(c).cast("double") for c in FILLED))
    for c in FILLED:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col("year").alias("y"), F.col(c).alias("v")))
        known = known.withColumn(f"_{c}0", F.last(point, True).over(earlier)).withColumn(f"_{c}1", F.first(point, True).over(later))
    columns: list[Column | str] = ["year", "country", "country_code"]
    for c in FILLED:
        a, b = F.col(f"_{c}0"), F.col(f"_{c}1")
        line = a["v"] + (b["v"] - a["v"]) * (F.col("year") - a["y"]) / (b["y"] - a["y"])
        columns += [F.coalesce(c, line).alias(c), (F.col(c).isNull() & line.isNotNull()).alias(f"{c}_filled")]
    return P.align_periods(known.select(*columns), panel)


def regional_series_gaps(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per region and food, the span of its measured days and the longest time without one.

    Only distinct days are sorted, so a series is as long as the calendar at most."""
    rows = P.price_rows(prices, categories, national=False)
    days = rows.select("region_code", "category_code", F.to_date("date_from").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("region_code", "category_code").orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff(following, "day"))
    # Of equal gaps the earliest wins.
    longest = F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.unix_date("day")).alias("start"))))
    return gaps.groupBy("region_code", "category_code").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("day").alias("measured_dates"), longest.alias("_gap")
    ).select(
        "region_code", "category_code", "first_date", "last_date", "measured_dates",
        F.col("_gap.gap").alias("longest_gap_days"), F.date_from_unix_date(-F.col("_gap.start")).alias("gap_start"),
    )


def price_growth_contributions(panel: DataFrame) -> DataFrame:
    """Each food's part in the yearly growth of the national price mean, and the part of the changing basket.

    The basket's row has no category. All parts are fractions of whole cents, rounded once."""
    prices = P.totals(panel).where("avg_price is not null").select(
        "year", "category_code", "category_name", (F.col("avg_price") * 100).cast("decimal(14,0)").alias("p")
    )
    count, cents = F.count("*").cast("decimal(5,0)"), "decimal(14,0)"
    years = prices.groupBy("year").agg(F.sum("p").cast(cents).alias("s"), count.alias("m"))
    years = with_previous(years, [], "year", {"year": "_before", "s": "s0", "m": "m0"}).where("_before is not null")
    lagged = with_previous(prices, ["category_code"], "year", {"p": "p0", "year": "_prev"})
    shared = lagged.join(years, "year").where("_prev = _before").withColumn("d", (F.col("p") - F.col("p0")).cast(cents))
    moved = shared.groupBy("year").agg(F.sum("d").cast(cents).alias("d_all"), count.alias("n"))
    foods = shared.join(moved, "year").select(
        "year", "category_code", "category_name", rr(F.col("d") * F.col("m0") * 100, F.col("n") * F.col("s0")).alias("contribution")
    )
    n = F.coalesce("n", F.lit(1).cast("decimal(5,0)"))
    mean_moved = (F.col("s") * F.col("m0") - F.col("s0") * F.col("m")).cast("decimal(20,0)") * n
    by_foods = F.coalesce("d_all", F.lit(0).cast(cents)) * F.col("m") * F.col("m0")
    basket = years.join(moved, "year", "left").select(
        "year", F.lit(None).cast("bigint").alias("category_code"), F.lit(None).cast("string").alias("category_name"),
        rr((mean_moved - by_foods) * 100, F.col("m") * n * F.col("s0")).alias("contribution"),
    )
    return foods.union(basket)


def misjudged_wage_declines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return misjudged_wage_declines(t.payroll, t.industries)


def filled_macro_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the filled macro table, apart from the macro table itself, and return the stored rows."""
    t = Tables(spark, source_dir)
    target = os.path.join(store_root(spark, source_dir), "filled_macro")
    publish(filled_macro_panel(t.economies, t.countries, kept_panel(spark, source_dir)), target)
    return read_current(spark, target, FILLED_SCHEMA)


def regional_series_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return regional_series_gaps(t.prices, t.categories)


def price_growth_contributions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_growth_contributions(kept_panel(spark, source_dir))

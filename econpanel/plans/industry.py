"""Per-industry questions: wage changes, growth, rankings and response to prices and GDP.

These are the national questions run with the industry code as the series key, so every
industry is one partition group of a single window and all of them are answered in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.functions.numeric import growth_pct, measure_mean, rr
from econpanel.operators import panels as P
from econpanel.operators.lookup import lookup
from econpanel.operators.series import (
    flag_summary,
    gdp_response,
    growth_gap,
    mean_growth,
    period_change,
    period_growth,
    rank_by_value,
)
from econpanel.plans.national import HOME_COUNTRY, build_macro, kept_panel
from econpanel.sources.tables import Tables

CODE = "industry_branch_code"
# Payroll calculation code of values per physical person.
PHYSICAL_CALCULATION = 100


def industry_wage_changes(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry code and year: previous annual wage, the change and a strict-decline flag."""
    wages = P.annual_wages(payroll, industries).select(CODE, "year", "avg_salary")
    changes = period_change(
        wages, [CODE], "year", "avg_salary", "prev_salary", "salary_diff", "decline_flag"
    )
    return changes.select(
        CODE,
        "year",
        "avg_salary",
        "prev_salary",
        F.col("salary_diff").cast("decimal(18,2)").alias("salary_diff"),
        "decline_flag",
    )


def industry_wage_growth(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Year-on-year growth of each industry's annual wage, the total included."""
    wages = P.annual_wages(payroll, industries).select(CODE, "year", "avg_salary")
    return period_growth(wages, [CODE], "year", "avg_salary", "prev_salary", "wage_growth_pct")


def industry_wage_growth_ranking(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Each industry's mean wage growth, ranked from slowest (1) to fastest; total excluded."""
    growth = industry_wage_growth(payroll, industries).where(F.col(CODE).isNotNull())
    means = mean_growth(growth, [CODE], "wage_growth_pct", "avg_wage_growth", "rate_count")
    return rank_by_value(means, "avg_wage_growth", CODE, "growth_rank")


def industry_decline_by_code(payroll: DataFrame, industries: DataFrame) -> DataFrame:
    """Per industry code, the years its annual wage fell, over all payroll years."""
    changes = industry_wage_changes(payroll, industries).where(F.col(CODE).isNotNull())
    summary = flag_summary(
        changes, [CODE], "year", "decline_flag", "decline_years", "first_decline_year",
        "last_decline_year",
    )
    named = lookup(summary, industries, CODE, "code", {"name": "industry_branch_name"})
    return named.select(
        CODE, "industry_branch_name", "decline_years", "first_decline_year", "last_decline_year"
    )


def quarterly_wage_growth(payroll: DataFrame) -> DataFrame:
    """Quarter-on-quarter growth of each industry's mean wage."""
    rows = payroll.where(
        (F.col("value_type_code") == P.WAGE_VALUE_TYPE)
        & (F.col("calculation_code") == P.FTE_CALCULATION)
        & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
    )
    quarters = rows.groupBy(CODE, "payroll_year", "payroll_quarter").agg(
        measure_mean("value").alias("avg_salary")
    )
    return period_growth(
        quarters,
        [CODE],
        ["payroll_year", "payroll_quarter"],
        "avg_salary",
        "prev_salary",
        "growth_pct",
    )


def fte_vs_physical_wages(payroll: DataFrame) -> DataFrame:
    """Mean wage per full-time equivalent against per physical person, per industry and year."""
    calc = F.col("calculation_code")
    rows = payroll.where(
        (F.col("value_type_code") == P.WAGE_VALUE_TYPE)
        & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
        & calc.isin(P.FTE_CALCULATION, PHYSICAL_CALCULATION)
    ).select(F.col("payroll_year").alias("year"), CODE, calc, "value")
    means = rows.groupBy("year", CODE).agg(
        measure_mean(F.when(calc == P.FTE_CALCULATION, F.col("value"))).alias("fte_wage"),
        measure_mean(F.when(calc == PHYSICAL_CALCULATION, F.col("value"))).alias("physical_wage"),
    )
    return means.withColumn("fte_to_physical", rr("fte_wage", "physical_wage", 4))


def industry_years(panel: DataFrame) -> DataFrame:
    """One row per industry code and panel year with its wage; the total excluded."""
    detail = panel.where(F.col(CODE).isNotNull())
    return detail.select(CODE, "year", "avg_salary").distinct()


def industry_price_wage_gap(panel: DataFrame) -> DataFrame:
    """Per industry and year, national food-price growth against the industry's wage growth."""
    national = P.national_series(panel).select("year", "avg_price")
    rows = industry_years(panel).join(F.broadcast(national), "year", "left")
    return growth_gap(rows, [CODE], "year", "avg_price", "avg_salary").select(
        CODE, "year", "price_growth_pct", "salary_growth_pct", "diff_growth_pct"
    )


def industry_gdp_response(
    panel: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Per industry, wage growth per point of GDP growth, same year and against last year's."""
    rows = P.attach_gdp(industry_years(panel), macro, country)
    return gdp_response(
        rows,
        [CODE],
        "year",
        "gdp",
        {"avg_salary": ("salary_vs_gdp_growth", "salary_vs_gdp_growth_lag")},
    )


# ---------------------------------------------------------------- jobs over a folder of tables


def industry_wage_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_wage_changes(t.payroll, t.industries)


def industry_wage_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_wage_growth(t.payroll, t.industries)


def industry_wage_growth_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_wage_growth_ranking(t.payroll, t.industries)


def industry_decline_by_code_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return industry_decline_by_code(t.payroll, t.industries)


def quarterly_wage_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_wage_growth(Tables(spark, source_dir).payroll)


def fte_vs_physical_wages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fte_vs_physical_wages(Tables(spark, source_dir).payroll)


def industry_price_wage_gap_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_price_wage_gap(kept_panel(spark, source_dir))


def industry_gdp_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    panel = kept_panel(spark, source_dir)
    return industry_gdp_response(panel, build_macro(Tables(spark, source_dir), panel))


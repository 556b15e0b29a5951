"""The annual panel, the macro table and the national research questions.

Each question is a function of DataFrames (the panel, the macro table) so it can run on a stored
panel or on one built in the same plan. The ``*_job`` functions read a folder of delivered tables
and answer one question end to end.

Everything after the panel build works on one row per year and series, so the plans below are
short: a window shuffle by series key, a few aggregates, and broadcast joins of per-year tables
whose size is bounded by the number of years.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.functions.bands import BANDS, response_band
from econpanel.functions.numeric import exact, rr
from econpanel.operators import panels as P
from econpanel.operators.series import (
    decline_summary,
    gdp_response,
    growth_gap,
    growth_pairs,
    mean_growth,
    period_growth,
    series_window,
)
from econpanel.plans.report import positions, report_order
from econpanel.sources.store import publish, read_current, shared_dir, store_root
from econpanel.sources.tables import Tables
from econpanel.sources.schema import struct

# Names of the two foods whose purchasing power the questions follow: wheat-rye bread and
# semi-skimmed long-life milk, with their category codes.
BREAD_NAME = "Chléb pšenično-žitný, balený"
MILK_NAME = "Mléko polotučné trvanlivé"
BREAD_CODE = 211101
MILK_CODE = 214201
HOME_COUNTRY = "CZE"
CONTINENT = "Europe"

PANEL_SCHEMA = struct(
    "year int, category_code bigint, category_name string, price_value double, "
    "price_unit string, industry_branch_code string, industry_branch_name string, "
    "avg_price decimal(18,2), avg_salary decimal(18,2)"
)
MACRO_SCHEMA = struct(
    "year int, country string, country_code string, continent string, gdp decimal(18,2), "
    "gini decimal(18,2), population bigint"
)
RATIO_COLUMNS = (
    "salary_vs_gdp_growth",
    "price_vs_gdp_growth",
    "salary_vs_gdp_growth_lag",
    "price_vs_gdp_growth_lag",
)


# ---------------------------------------------------------------- building and storing tables


def build_panel(t: Tables) -> DataFrame:
    return P.wage_price_panel(t.payroll, t.industries, t.prices, t.categories)


def build_macro(t: Tables, panel: DataFrame) -> DataFrame:
    return P.macro_panel(t.economies, t.countries, panel, CONTINENT)


def panel_table(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(store_root(spark, source_dir), "panel")


def macro_table(spark: SparkSession, source_dir: str) -> str:
    return os.path.join(store_root(spark, source_dir), "macro")


def store_panel(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build the panel, publish it as the table's new contents and read it back.

    The table is partitioned by year so that endpoint questions read two years only.
    """
    target = target or panel_table(spark, source_dir)
    publish(build_panel(Tables(spark, source_dir)), target, partition_by=("year",))
    return read_current(spark, target, PANEL_SCHEMA)


def store_macro(spark: SparkSession, source_dir: str, panel: DataFrame) -> DataFrame:
    """Build the macro table for the stored panel's years, publish it and read it back."""
    target = macro_table(spark, source_dir)
    publish(build_macro(Tables(spark, source_dir), panel), target)
    return read_current(spark, target, MACRO_SCHEMA)


def kept_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel for questions that read it more than once: written to the checkpoint folder, so that the
    facts are read once, and not published."""
    shared_dir(spark)
    return build_panel(Tables(spark, source_dir)).checkpoint()


def wage_price_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the year x category x industry panel; return the stored rows."""
    return store_panel(spark, source_dir)


def panel_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel twice as a full refresh and read it back: the second build replaces the first."""
    target = os.path.join(store_root(spark, source_dir), "panel_roundtrip")
    store_panel(spark, source_dir, target)
    return store_panel(spark, source_dir, target)


def macro_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the panel, then store the European macro table for its years."""
    return store_macro(spark, source_dir, kept_panel(spark, source_dir))


def annual_wages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return P.annual_wages(t.payroll, t.industries)


def annual_headcount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return P.annual_headcount(t.payroll, t.industries)


def annual_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return P.annual_prices(t.prices, t.categories)


# ---------------------------------------------------------------- question 1: falling wages


def wage_decline_by_industry(panel: DataFrame) -> DataFrame:
    """Per industry name, years in which the wage fell below the previous panel year's.

    The panel repeats each industry-year once per category, so it is first collapsed to one row
    per code and year with the number of copies. A name is listed when one of its codes has a
    wage with a successor year or with several copies; codes sharing a name add their counts.
    """
    detail = panel.where(F.col("industry_branch_code").isNotNull())
    per_year = detail.groupBy(
        "industry_branch_code", "industry_branch_name", "year", "avg_salary"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    w = series_window(["industry_branch_code"], "year")
    prev = F.lag("avg_salary").over(w)
    marked = per_year.select(
        "industry_branch_name",
        "year",
        (F.col("avg_salary") < prev).alias("_declined"),
        (prev.isNotNull() | ((F.col("_copies") > 1) & F.col("avg_salary").isNotNull())).alias(
            "_compared"
        ),
    )
    declined = F.coalesce(F.col("_declined"), F.lit(False))
    return (
        marked.groupBy("industry_branch_name")
        .agg(
            F.count_if(declined).alias("years_with_salary_decline"),
            F.min(F.when(declined, F.col("year"))).alias("first_decline_year"),
            F.max(F.when(declined, F.col("year"))).alias("last_decline_year"),
            F.max("_compared").alias("_listed"),
        )
        .where(F.col("_listed"))
        .drop("_listed")
    )


def decline_tally(summary: DataFrame) -> DataFrame:
    """Industries with at least one year of falling wages, and those with none."""
    n = F.col("years_with_salary_decline")
    return summary.agg(
        F.count_if(n > 0).alias("industries_with_decline"),
        F.count_if(n == 0).alias("industries_without_decline"),
    )


# ---------------------------------------------------------------- question 2: purchasing power


def purchasing_power_endpoints(
    panel: DataFrame, foods: tuple[str, ...] = (BREAD_NAME, MILK_NAME)
) -> DataFrame:
    """Units of each food the national wage buys in the panel's first and last year."""
    rows = P.totals(panel).where(F.col("category_name").isin(list(foods)))
    rows = P.endpoint_periods(rows, panel)
    return rows.select(
        "year",
        "category_name",
        "price_value",
        "price_unit",
        "avg_price",
        rr("avg_salary", F.lit(1), 0).alias("avg_salary"),
        P.purchasing_power().alias("purchasable_units"),
    )


def panel_purchasing_power(panel: DataFrame) -> DataFrame:
    """For every panel row, whole units of the food that the industry's wage buys."""
    return panel.select(
        "year",
        "category_code",
        "industry_branch_code",
        "avg_price",
        "avg_salary",
        P.purchasing_power().alias("purchasable_units"),
    )


def industry_purchasing_power_endpoints(
    panel: DataFrame, codes: tuple[int, ...] = (BREAD_CODE, MILK_CODE)
) -> DataFrame:
    """Units of bread and milk each industry's wage buys in the panel's first and last year."""
    rows = P.endpoint_periods(panel.where(F.col("category_code").isin(list(codes))), panel)
    return rows.select(
        "year",
        "category_code",
        "industry_branch_code",
        "industry_branch_name",
        P.purchasing_power().alias("purchasable_units"),
    )


def purchasing_power_change(panel: DataFrame) -> DataFrame:
    """Change in units of each food the national wage buys between the first and last year."""
    ends = P.endpoint_years(panel)
    # The two endpoint years, each carrying both endpoints: at most two rows, joined by year.
    marks = ends.select(
        F.explode(
            F.array(
                F.struct(F.col("first_year").alias("year"), "first_year", "last_year"),
                F.struct(F.col("last_year").alias("year"), "first_year", "last_year"),
            )
        ).alias("_e")
    ).select("_e.*").distinct()
    rows = P.totals(panel).join(F.broadcast(marks), "year")
    units = P.purchasing_power()
    at_first = F.col("year") == F.col("first_year")
    at_last = F.col("year") == F.col("last_year")
    out = (
        rows.groupBy("category_code", "category_name", "first_year", "last_year")
        .agg(
            F.max(F.when(at_first, units)).alias("first_units"),
            F.max(F.when(at_last, units)).alias("last_units"),
            F.count_if(at_first).alias("_n_first"),
            F.count_if(at_last).alias("_n_last"),
        )
        .where((F.col("_n_first") > 0) & (F.col("_n_last") > 0))
    )
    return out.select(
        "category_code",
        "category_name",
        "first_year",
        "last_year",
        "first_units",
        "last_units",
        (F.col("last_units") - F.col("first_units")).cast("decimal(18,0)").alias("unit_change"),
    )


# ---------------------------------------------------------------- question 3: slowest prices


def category_price_growth(panel: DataFrame) -> DataFrame:
    """Year-on-year percentage change of each category's national annual price."""
    prices = P.totals(panel).select("category_code", "category_name", "year", "avg_price")
    return period_growth(prices, ["category_code"], "year", "avg_price", "prev_price", "yoy_growth")


def category_growth_ranking(panel: DataFrame) -> DataFrame:
    """Every category's mean year-on-year growth, ranked from slowest (1) to fastest.

    One row per category, so the ranking window holds as many rows as there are categories.
    """
    means = mean_growth(
        category_price_growth(panel),
        ["category_code", "category_name"],
        "yoy_growth",
        "avg_yoy_growth",
        "rate_count",
    )
    order = [F.col("avg_yoy_growth").asc_nulls_last(), F.col("category_code").asc()]
    return means.withColumn("growth_rank", F.row_number().over(series_window([], order)))


def slowest_rising_category(panel: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` categories whose price rose slowest by mean year-on-year growth.

    A NULL mean ranks last and ties go to the lower code. Planned as a distributed top-k.
    """
    means = mean_growth(
        category_price_growth(panel),
        ["category_code", "category_name"],
        "yoy_growth",
        "avg_yoy_growth",
        "rate_count",
    )
    return (
        means.orderBy(F.col("avg_yoy_growth").asc_nulls_last(), F.col("category_code").asc())
        .limit(k)
        .select("category_code", "category_name", "avg_yoy_growth")
    )


def category_price_decline_summary(panel: DataFrame) -> DataFrame:
    """Per category, years whose national price fell below the previous panel year's."""
    prices = P.totals(panel).select("category_code", "category_name", "year", "avg_price")
    return decline_summary(prices, ["category_code", "category_name"], "year", "avg_price")


def basket_coverage(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Per year, the number of categories with a national price and of their measurements."""
    rows = P.price_rows(prices, categories, national=True)
    return rows.groupBy("year").agg(
        F.count_distinct("category_code").alias("category_count"),
        F.count(F.lit(1)).alias("row_count"),
    )


# ---------------------------------------------------------------- question 4: prices vs wages


def national_price_wage_series(panel: DataFrame) -> DataFrame:
    return P.national_series(panel)


def price_wage_growth_series(panel: DataFrame) -> DataFrame:
    """Growth of the national price mean and of the total wage, and their gap, per year."""
    series = P.national_series(panel).select("year", "avg_price", "avg_salary")
    return growth_gap(series, [], "year", "avg_price", "avg_salary").select(
        "year", "price_growth_pct", "salary_growth_pct", "diff_growth_pct"
    )


def price_wage_growth_gap(panel: DataFrame, min_gap: float = 0) -> DataFrame:
    """Years in which food-price growth beat wage growth by more than ``min_gap`` points."""
    return price_wage_growth_series(panel).where(F.col("diff_growth_pct") > F.lit(min_gap))


def gap_threshold_report(series: DataFrame, threshold: float = 10) -> DataFrame:
    """Years above the threshold, years compared, and the peak gap with its earliest year."""
    gap = F.col("diff_growth_pct")
    order = F.when(gap.isNotNull(), F.struct(gap, -F.col("year")))
    return series.agg(
        F.count_if(gap > F.lit(threshold)).alias("years_above"),
        F.count(gap).alias("years_compared"),
        F.max(gap).alias("peak_gap"),
        F.max_by("year", order).alias("peak_year"),
    )


# ---------------------------------------------------------------- question 5: response to GDP


def national_with_gdp(panel: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    series = P.national_series(panel).select("year", "avg_price", "avg_salary")
    return P.attach_gdp(series, macro, country)


def gdp_response_ratios(
    panel: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Wage and price growth per point of GDP growth, same year and against last year's GDP."""
    ratios = gdp_response(
        national_with_gdp(panel, macro, country),
        [],
        "year",
        "gdp",
        {
            "avg_salary": ("salary_vs_gdp_growth", "salary_vs_gdp_growth_lag"),
            "avg_price": ("price_vs_gdp_growth", "price_vs_gdp_growth_lag"),
        },
    )
    return ratios.select("year", *RATIO_COLUMNS)


def classify_gdp_response(ratios: DataFrame) -> DataFrame:
    """Label each ratio opposite, slower, equal or faster than GDP."""
    labels = {
        "salary_vs_gdp_growth": "salary_class",
        "price_vs_gdp_growth": "price_class",
        "salary_vs_gdp_growth_lag": "salary_lag_class",
        "price_vs_gdp_growth_lag": "price_lag_class",
    }
    cols: list[Column] = [F.col("year")]
    for ratio, label in labels.items():
        cols += [F.col(ratio), response_band(ratio).alias(label)]
    return ratios.select(*cols)


def comovement_summary(ratios: DataFrame) -> DataFrame:
    """Per ratio, the number of years in each response band and without a ratio.

    One global aggregate, then one row per ratio, so all four rows appear even with no years.
    """
    aggs: list[Column] = []
    for i, ratio in enumerate(RATIO_COLUMNS):
        band = response_band(ratio)
        for b in BANDS:
            aggs.append(F.count_if(band == b).alias(f"_{i}_{b}"))
        aggs.append(F.count_if(F.col(ratio).isNull()).alias(f"_{i}_missing"))
    counts = ratios.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(ratio).alias("ratio"),
                    *[F.col(f"_{i}_{b}").alias(b) for b in (*BANDS, "missing")],
                )
                for i, ratio in enumerate(RATIO_COLUMNS)
            ]
        )
    )
    return counts.select(rows.alias("_r")).select("_r.*")


def growth_gdp_correlation(
    panel: DataFrame, macro: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Pearson correlation of wage and price growth with GDP growth, same year and a year later.

    NULL with fewer than two pairs or when either side is constant.
    """
    g = growth_pairs(
        national_with_gdp(panel, macro, country), [], "year", "gdp", ["avg_salary", "avg_price"]
    )
    specs = [
        ("salary", 0, "g_avg_salary", "g_gdp"),
        ("salary", 1, "g_avg_salary", "g_gdp_prior"),
        ("price", 0, "g_avg_price", "g_gdp"),
        ("price", 1, "g_avg_price", "g_gdp_prior"),
    ]
    aggs: list[Column] = []
    for i, (_, _, x, y) in enumerate(specs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [
            F.count_if(both).alias(f"_n{i}"),
            F.corr(xs, ys).alias(f"_r{i}"),
            F.var_pop(xs).alias(f"_vx{i}"),
            F.var_pop(ys).alias(f"_vy{i}"),
        ]
    stats = g.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.lit(lag).alias("lag"),
                    F.col(f"_n{i}").alias("pairs"),
                    F.when(
                        (F.col(f"_n{i}") >= 2) & (F.col(f"_vx{i}") > 0) & (F.col(f"_vy{i}") > 0),
                        F.col(f"_r{i}"),
                    ).alias("correlation"),
                )
                for i, (m, lag, _, _) in enumerate(specs)
            ]
        )
    )
    return stats.select(rows.alias("_r")).select("_r.*")


def country_gdp_growth(economies: DataFrame) -> DataFrame:
    """Year-on-year GDP growth of every country and aggregate, against its previous row."""
    rows = economies.select("country", "year", exact("gdp").cast("decimal(20,2)").alias("gdp"))
    return period_growth(rows, ["country"], "year", "gdp", "prev_gdp", "gdp_growth_pct")


# ---------------------------------------------------------------- jobs over a folder of tables


def _panel_job(question):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return question(build_panel(Tables(spark, source_dir)))

    job.__name__ = f"{question.__name__}_job"
    job.__doc__ = f"Build the panel from ``source_dir`` and run ``{question.__name__}``."
    return job


def _kept_panel_job(question):
    """For questions that read the panel more than once."""

    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return question(kept_panel(spark, source_dir))

    job.__name__ = f"{question.__name__}_job"
    job.__doc__ = f"Build the panel once, then run ``{question.__name__}`` on it."
    return job


def _macro_job(question):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        panel = kept_panel(spark, source_dir)
        return question(panel, build_macro(Tables(spark, source_dir), panel))

    job.__name__ = f"{question.__name__}_job"
    job.__doc__ = f"Build the panel and macro table from ``source_dir`` and run ``{question.__name__}``."
    return job


wage_decline_by_industry_job = _panel_job(wage_decline_by_industry)
purchasing_power_endpoints_job = _kept_panel_job(purchasing_power_endpoints)
panel_purchasing_power_job = _panel_job(panel_purchasing_power)
industry_purchasing_power_endpoints_job = _kept_panel_job(industry_purchasing_power_endpoints)
purchasing_power_change_job = _kept_panel_job(purchasing_power_change)
category_price_growth_job = _panel_job(category_price_growth)
category_growth_ranking_job = _panel_job(category_growth_ranking)
slowest_rising_category_job = _panel_job(slowest_rising_category)
category_price_decline_summary_job = _panel_job(category_price_decline_summary)
national_price_wage_series_job = _panel_job(national_price_wage_series)
price_wage_growth_series_job = _panel_job(price_wage_growth_series)
price_wage_growth_gap_job = _panel_job(price_wage_growth_gap)
gdp_response_ratios_job = _macro_job(gdp_response_ratios)
growth_gdp_correlation_job = _macro_job(growth_gdp_correlation)


def decline_tally_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return decline_tally(wage_decline_by_industry_job(spark, source_dir))


def gap_threshold_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gap_threshold_report(price_wage_growth_series_job(spark, source_dir))


def classify_gdp_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_gdp_response(gdp_response_ratios_job(spark, source_dir))


def comovement_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return comovement_summary(gdp_response_ratios_job(spark, source_dir))


def basket_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return basket_coverage(t.prices, t.categories)


def country_gdp_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_gdp_growth(Tables(spark, source_dir).economies)


# ---------------------------------------------------------------- the whole study


QUESTIONS = (
    (1, "In which industries did wages fall?", wage_decline_by_industry),
    (2, "How much bread and milk did a wage buy in the first and last year?", purchasing_power_endpoints),
    (3, "Which food category rose slowest in price?", slowest_rising_category),
    (4, "In which years did food prices outgrow wages?", price_wage_growth_gap),
    (5, "Do wages and food prices follow GDP in the same or the next year?", gdp_response_ratios),
)


def research_question_suite(panel: DataFrame, macro: DataFrame) -> DataFrame:
    """The five answers in order, one output row per answer row, each row as JSON text.

    Each answer keeps its published order, since neither the projection nor the union moves rows.
    """
    parts = []
    for number, text, question in QUESTIONS:
        answer = question(panel, macro) if number == 5 else question(panel)
        parts.append(
            report_order(question.__name__, answer).select(
                F.lit(number).alias("question"),
                F.lit(text).alias("question_text"),
                F.to_json(F.struct(*answer.columns), {"ignoreNullFields": "false"}).alias("answer"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def research_question_suite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the panel and macro table, then answer the five questions from them."""
    panel = store_panel(spark, source_dir)
    macro = store_macro(spark, source_dir, panel)
    return research_question_suite(panel, macro)


# What each answer is about, and the figures it gives: subject, year, measures.
ANSWER_COLUMNS = {
    1: ("industry_branch_name", None, ("years_with_salary_decline", "first_decline_year", "last_decline_year")),
    2: ("category_name", "year", ("avg_price", "avg_salary", "purchasable_units")),
    3: ("category_name", None, ("avg_yoy_growth",)),
    4: (None, "year", ("price_growth_pct", "salary_growth_pct", "diff_growth_pct")),
    5: (None, "year", RATIO_COLUMNS),
}


def research_answer_report(panel: DataFrame, macro: DataFrame) -> DataFrame:
    """The five answers as one long table: a row per answer row and measure, sorted by question and position.

    ``position`` numbers an answer's rows in their published order. Figures that are NULL keep their row.
    """

    def column(name: str | None, kind: str) -> Column:
        return (F.col(name) if name else F.lit(None)).cast(kind)

    parts = []
    for number, _, question in QUESTIONS:
        answer = question(panel, macro) if number == 5 else question(panel)
        subject, year, measures = ANSWER_COLUMNS[number]
        figures = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(18,2)").alias("value")) for m in measures]
        parts.append(
            report_order(question.__name__, answer).select(
                F.lit(number).alias("question"),
                column(subject, "string").alias("subject"),
                column(year, "int").alias("year"),
                F.array(*figures).alias("figures"),
            )
        )
    rows = positions(reduce(DataFrame.unionByName, parts), "question")
    return rows.select("question", "position", "subject", "year", F.inline("figures")).orderBy("question", "position")


def research_answer_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the panel and macro table once, answer every question from them and store the sorted report."""
    panel = store_panel(spark, source_dir)
    macro = store_macro(spark, source_dir, panel)
    target = os.path.join(store_root(spark, source_dir), "answers")
    report = research_answer_report(panel, macro)
    publish(report, target)
    return read_current(spark, target, report.schema).orderBy("question", "position")

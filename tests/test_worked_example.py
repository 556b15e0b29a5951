"""The whole study on a small invented example whose answers were worked out by hand."""

from __future__ import annotations

import json
from decimal import Decimal as D

import pytest

from econpanel.operators import panels as P
from econpanel.plans import national as N
from fixtures import worked_example


@pytest.fixture(scope="module")
def example(spark):
    t = worked_example(spark)
    panel = P.wage_price_panel(t["payroll"], t["industries"], t["prices"], t["categories"])
    macro = P.macro_panel(t["economies"], t["countries"], panel, "Europe")
    return t, panel, macro


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_panel_pairs_every_food_with_every_wage_of_the_year(example):
    _, panel, _ = example
    got = panel.collect()
    assert len(got) == 30
    assert {r["year"] for r in got} == {2006, 2007, 2008, 2009}
    bread_2006 = [r for r in got if r["year"] == 2006 and r["category_code"] == 1]
    assert {r["avg_price"] for r in bread_2006} == {D("16.01")}
    total = [r for r in bread_2006 if r["industry_branch_code"] is None][0]
    assert total["avg_salary"] == D("19500.00")
    assert total["industry_branch_name"] == P.TOTAL_LABEL


def test_macro_table_keeps_european_countries_in_panel_years(example):
    _, _, macro = example
    assert rows(macro, "country", "year") == [("Czechia", y) for y in (2006, 2007, 2008, 2009)]


def test_wage_decline_by_industry(example):
    _, panel, _ = example
    got = rows(
        N.wage_decline_by_industry(panel),
        "industry_branch_name",
        "years_with_salary_decline",
        "first_decline_year",
        "last_decline_year",
    )
    assert got == [("Farming", 2, 2007, 2009), ("Mining", 0, None, None)]
    tally = N.decline_tally(N.wage_decline_by_industry(panel)).first()
    assert (tally["industries_with_decline"], tally["industries_without_decline"]) == (1, 1)


def test_purchasing_power_endpoints(example):
    _, panel, _ = example
    got = rows(
        N.purchasing_power_endpoints(panel, foods=("Bread", "Milk")),
        "category_name",
        "year",
        "purchasable_units",
    )
    assert got == [
        ("Bread", 2006, D("1218")),
        ("Bread", 2009, D("1050")),
        ("Milk", 2006, D("1393")),
        ("Milk", 2009, D("1615")),
    ]


def test_category_growth_and_slowest_category(example):
    _, panel, _ = example
    growth = rows(N.category_price_growth(panel), "category_code", "year", "yoy_growth")
    assert [g for c, _, g in growth if c == 1] == [D("12.43"), D("22.22"), D("-9.09")]
    assert [g for c, _, g in growth if c == 2] == [D("7.14"), D("20.00"), D("-27.78")]
    assert [g for c, _, g in growth if c == 3] == [D("10.00")]
    ranking = rows(N.category_growth_ranking(panel), "growth_rank", "category_code", "avg_yoy_growth")
    assert ranking == [(1, 2, D("-0.21")), (2, 1, D("8.52")), (3, 3, D("10.00"))]
    assert rows(N.slowest_rising_category(panel), "category_code", "category_name", "avg_yoy_growth") == [
        (2, "Milk", D("-0.21"))
    ]


def test_national_series_and_growth_gap(example):
    _, panel, _ = example
    series = rows(N.national_price_wage_series(panel), "year", "avg_price")
    assert [p for _, p in series] == [D("15.01"), D("16.50"), D("43.33"), D("44.00")]
    gap = rows(
        N.price_wage_growth_gap(panel),
        "year",
        "price_growth_pct",
        "salary_growth_pct",
        "diff_growth_pct",
    )
    assert gap == [
        (2007, D("9.93"), D("7.69"), D("2.23")),
        (2008, D("162.61"), D("2.00"), D("160.61")),
        (2009, D("1.55"), D("-1.96"), D("3.51")),
    ]
    report = N.gap_threshold_report(N.price_wage_growth_series(panel)).first()
    assert (report["years_above"], report["peak_gap"], report["peak_year"]) == (1, D("160.61"), 2008)


def test_gdp_response_ratios(example):
    _, panel, macro = example
    got = rows(N.gdp_response_ratios(panel, macro), "year", *N.RATIO_COLUMNS)
    assert got == [
        (2008, None, None, D("0.36"), D("29.27")),
        (2009, D("0.37"), D("-0.29"), D("-689.90"), D("544.06")),
    ]
    classes = {
        r["year"]: (r["salary_class"], r["price_class"], r["salary_lag_class"], r["price_lag_class"])
        for r in N.classify_gdp_response(N.gdp_response_ratios(panel, macro)).collect()
    }
    assert classes == {
        2008: (None, None, "slower", "faster"),
        2009: ("slower", "opposite", "opposite", "faster"),
    }
    summary = {r["ratio"]: tuple(r)[1:] for r in N.comovement_summary(N.gdp_response_ratios(panel, macro)).collect()}
    assert summary == {
        "salary_vs_gdp_growth": (0, 1, 0, 0, 1),
        "price_vs_gdp_growth": (1, 0, 0, 0, 1),
        "salary_vs_gdp_growth_lag": (1, 1, 0, 0, 0),
        "price_vs_gdp_growth_lag": (0, 0, 0, 2, 0),
    }


def test_comovement_summary_has_four_rows_without_years(example):
    _, panel, macro = example
    empty = N.gdp_response_ratios(panel, macro).where("year < 0")
    got = N.comovement_summary(empty).collect()
    assert len(got) == 4
    assert all(tuple(r)[1:] == (0, 0, 0, 0, 0) for r in got)


def test_question_suite_gives_all_five_answers_in_published_order(example):
    _, panel, macro = example
    named = panel.replace({"Bread": N.BREAD_NAME, "Milk": N.MILK_NAME}, subset=["category_name"])
    answers = {}
    for r in N.research_question_suite(named.repartition(4), macro).collect():
        answers.setdefault(r["question"], []).append(json.loads(r["answer"]))
    assert list(answers) == [1, 2, 3, 4, 5]
    declines = ("industry_branch_name", "years_with_salary_decline", "first_decline_year", "last_decline_year")
    assert [tuple(a[c] for c in declines) for a in answers[1]] == [("Farming", 2, 2007, 2009), ("Mining", 0, None, None)]
    assert [(a["category_name"], a["year"], a["purchasable_units"]) for a in answers[2]] == [
        (N.BREAD_NAME, 2006, 1218), (N.BREAD_NAME, 2009, 1050), (N.MILK_NAME, 2006, 1393), (N.MILK_NAME, 2009, 1615),
    ]
    assert [(a["category_code"], a["avg_yoy_growth"]) for a in answers[3]] == [(2, -0.21)]
    assert [(a["year"], a["diff_growth_pct"]) for a in answers[4]] == [(2007, 2.23), (2008, 160.61), (2009, 3.51)]
    assert [tuple(a[c] for c in ("year", *N.RATIO_COLUMNS)) for a in answers[5]] == [
        (2008, None, None, 0.36, 29.27), (2009, 0.37, -0.29, -689.9, 544.06),
    ]


def test_answer_report_lists_every_figure_in_published_order(example):
    _, panel, macro = example
    named = panel.replace({"Bread": N.BREAD_NAME, "Milk": N.MILK_NAME}, subset=["category_name"])
    got = [tuple(r) for r in N.research_answer_report(named.repartition(4), macro).collect()]
    assert [r[:2] for r in got] == sorted(r[:2] for r in got)
    figures = {(q, k, m): (subject, year, value) for q, k, subject, year, m, value in got}
    assert len(figures) == len(got) == 2 * 3 + 4 * 3 + 1 + 3 * 3 + 2 * 4
    assert figures[1, 1, "years_with_salary_decline"] == ("Farming", None, D("2.00"))
    assert figures[1, 2, "first_decline_year"] == ("Mining", None, None)
    assert figures[2, 3, "purchasable_units"] == (N.MILK_NAME, 2006, D("1393.00"))
    assert figures[3, 1, "avg_yoy_growth"][1:] == (None, D("-0.21"))
    assert [figures[4, k, "diff_growth_pct"] for k in (1, 2, 3)] == [
        (None, 2007, D("2.23")), (None, 2008, D("160.61")), (None, 2009, D("3.51")),
    ]
    assert [figures[5, 2, m][2] for m in N.RATIO_COLUMNS] == [D("0.37"), D("-0.29"), D("-689.90"), D("544.06")]

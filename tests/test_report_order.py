"""Published tables and answers come out in their report order."""

from __future__ import annotations

import pytest

from econpanel.operators import panels as P
from econpanel.plans import national as N
from econpanel.plans.report import report_order
from fixtures import worked_example


@pytest.fixture(scope="module")
def example(spark):
    t = worked_example(spark)
    panel = P.wage_price_panel(t["payroll"], t["industries"], t["prices"], t["categories"])
    macro = P.macro_panel(t["economies"], t["countries"], panel, "Europe")
    return panel.repartition(5), macro.repartition(3)


def keys(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_panel_sorts_by_year_category_then_industry_with_the_total_last(example):
    panel, _ = example
    got = keys(report_order("wage_price_panel", panel), "year", "category_code", "industry_branch_code")
    big = "￿"
    assert got == sorted(got, key=lambda k: (k[0], k[1], k[2] is None, k[2] or big))
    assert got[0][2] is not None and any(k[2] is None for k in got)


def test_macro_table_sorts_by_country_then_latest_year_first(example):
    _, macro = example
    got = keys(report_order("macro_panel", macro), "country_code", "year")
    assert got == sorted(got, key=lambda k: (k[0], -k[1]))


def test_declines_sort_by_count_descending_then_name(example):
    panel, _ = example
    got = keys(report_order("wage_decline_by_industry", N.wage_decline_by_industry(panel)),
               "years_with_salary_decline", "industry_branch_name")
    assert got == sorted(got, key=lambda k: (-k[0], k[1]))


def test_endpoints_sort_by_food_then_year(example):
    panel, _ = example
    got = keys(report_order("purchasing_power_endpoints", N.purchasing_power_endpoints(panel, foods=("Milk", "Bread"))),
               "category_name", "year")
    assert got == sorted(got)
    assert got[0] == ("Bread", 2006) and got[-1] == ("Milk", 2009)

"""Correlation and approximate profiling checked against brute force over the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from econpanel.plans import audits
from econpanel.plans.national import (
    build_macro,
    build_panel,
    growth_gdp_correlation,
    national_with_gdp,
    research_question_suite,
)
from econpanel.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def growth(rows: list[dict], col: str) -> dict[int, float | None]:
    out, prev = {}, None
    for r in rows:
        cur = r[col]
        if prev is None or cur is None or prev[col] is None or prev[col] == 0:
            out[r["year"]] = None
        else:
            out[r["year"]] = float((cur - prev[col]) * 100) / float(prev[col])
        prev = r
    return out


def pearson(pairs: list[tuple[float, float]]) -> float | None:
    if len(pairs) < 2:
        return None
    x, y = np.array(pairs).T
    if x.var() == 0 or y.var() == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def test_growth_gdp_correlation_equals_pearson_over_paired_years(spark, folder):
    t = Tables(spark, folder)
    panel = build_panel(t)
    macro = build_macro(t, panel)
    series = sorted((r.asDict() for r in national_with_gdp(panel, macro).collect()), key=lambda r: r["year"])
    g_gdp = growth(series, "gdp")
    want = {}
    for measure, col in (("salary", "avg_salary"), ("price", "avg_price")):
        g_x = growth(series, col)
        for lag in (0, 1):
            pairs = [
                (gx, g_gdp.get(year - lag))
                for year, gx in g_x.items()
                if gx is not None and g_gdp.get(year - lag) is not None
            ]
            want[(measure, lag)] = (len(pairs), pearson(pairs))

    got = {(r["measure"], r["lag"]): (r["pairs"], r["correlation"]) for r in growth_gdp_correlation(panel, macro).collect()}
    assert set(got) == set(want)
    for key, (n, r) in want.items():
        assert got[key][0] == n, key
        if r is None:
            assert got[key][1] is None, key
        else:
            assert math.isclose(got[key][1], r, rel_tol=1e-9, abs_tol=1e-12), key


def test_approximate_price_profile_stays_within_five_percent(spark, folder):
    prices = Tables(spark, folder).prices
    exact = {r["column_name"]: r for r in audits.profile_prices(prices).collect()}
    approx = {r["column_name"]: r for r in audits.profile_prices_approx(prices).collect()}
    assert set(exact) == set(approx)
    for name, e in exact.items():
        a = approx[name]
        for col in ("row_count", "null_count", "first_year", "last_year"):
            assert a[col] == e[col], (name, col)
        if e["distinct_count"] < 1000:
            assert a["distinct_count"] == e["distinct_count"], name
        else:
            assert abs(a["distinct_count"] - e["distinct_count"]) <= 0.05 * e["distinct_count"], name


def test_research_question_suite_answers_the_five_questions_in_order(spark, folder):
    t = Tables(spark, folder)
    panel = build_panel(t)
    rows = research_question_suite(panel, build_macro(t, panel)).collect()
    numbers = [r["question"] for r in rows]
    assert numbers == sorted(numbers)
    assert {1, 2, 3, 4} <= set(numbers)
    assert all(r["answer"].startswith("{") for r in rows)

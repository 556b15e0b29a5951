"""Thin data on small invented rows: missing quarters, gaps between years and days, and a changing basket."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from econpanel.operators.panels import wage_price_panel
from econpanel.plans.thin_data import (
    filled_macro_panel,
    misjudged_wage_declines,
    price_growth_contributions,
    regional_series_gaps,
)
from fixtures import WAGE, frame, payroll_rows, price_rows


def test_declines_that_only_missing_quarters_show_or_hide(spark):
    value_type, calculation, unit = WAGE
    wages = {
        # The dear fourth quarter is missing in 2006: a decline in the mean alone.
        "A": {(2005, 1): 100.0, (2005, 4): 200.0, (2006, 1): 110.0},
        # The cheap first quarter is missing in 2008, two years later: the mean hides a decline.
        None: {(2005, 1): 100.0, (2005, 4): 200.0, (2008, 4): 190.0},
        "B": {(2005, 1): 100.0, (2006, 1): 90.0},
        "C": {(2005, 1): 100.0, (2006, 2): 90.0},
    }
    rows = [
        (k, v, value_type, unit, calculation, code, year, quarter)
        for k, (code, year, quarter, v) in enumerate((c, y, q, v) for c, w in wages.items() for (y, q), v in w.items())
    ]
    found = misjudged_wage_declines(frame(spark, "payroll", rows), frame(spark, "industries", [("A", "Farming")])).collect()
    assert {(r.industry_branch_code, r.year, r.shared_quarters, r.matched_salary, r.matched_prev_salary, r.verdict) for r in found} == {
        ("A", 2006, 1, 110, 100, "false_decline"), (None, 2008, 1, 190, 200, "hidden_decline"),
    }


def test_missing_macro_values_lie_on_the_line_between_known_years(spark):
    economies = frame(
        spark, "economies",
        [("X", 2000, 10.0, None, 5), ("X", 2004, None, 30.0, None), ("X", 2005, 20.0, None, None), ("Y", 2004, None, 1.0, None), ("Y", 2009, 7.0, None, 3)],
    )
    countries = frame(spark, "countries", [(c, c * 3, c, "Europe", None, None, None) for c in "XY"])
    years = spark.createDataFrame([(2004,), (2005,)], "year int")
    found = {(r.country, r.year): r for r in filled_macro_panel(economies, countries, years).collect()}
    assert set(found) == {("X", 2004), ("X", 2005), ("Y", 2004)}
    filled = found["X", 2004]
    assert (filled.gdp, filled.gdp_filled, filled.gini, filled.gini_filled, filled.population) == (18.0, True, 30.0, False, None)
    assert found["X", 2005].gdp == 20.0 and not found["X", 2005].gdp_filled and found["X", 2005].gini is None
    assert found["Y", 2004].gdp is None and not found["Y", 2004].gdp_filled


def test_the_first_of_the_longest_gaps_is_reported(spark):
    days = [dt.datetime(2010, 1, d, h) for d, h in ((1, 0), (1, 9), (4, 0), (7, 0), (8, 0))]
    prices = frame(spark, "prices", price_rows([(1, d, 5.0, "R") for d in days] + [(1, days[0], 5.0, "S"), (1, days[0], 5.0), (9, days[0], 5.0, "R")]))
    found = {r.region_code: tuple(r)[2:] for r in regional_series_gaps(prices, frame(spark, "categories", [(1, "Bread", 1.0, "kg")])).collect()}
    first = dt.date(2010, 1, 1)
    assert found == {"R": (first, dt.date(2010, 1, 8), 4, 3, first), "S": (first, first, 1, None, None)}


def test_parts_of_foods_and_basket_add_up_to_the_growth_of_the_mean(spark):
    payroll = frame(spark, "payroll", payroll_rows([(None, y, 100.0) for y in (2005, 2006, 2008, 2009)]))
    prices = price_rows([(1, 2005, 10.0), (2, 2005, 30.0), (1, 2006, 12.0), (2, 2006, 30.0), (1, 2008, 15.0), (3, 2008, 45.0), (2, 2009, 60.0)])
    categories = frame(spark, "categories", [(k, f"food {k}", 1.0, "kg") for k in (1, 2, 3)])
    panel = wage_price_panel(payroll, frame(spark, "industries", [("A", "Farming")]), frame(spark, "prices", prices), categories)
    found = {(r.year, r.category_code): r.contribution for r in price_growth_contributions(panel).collect()}
    assert found == {
        (2006, 1): 5, (2006, 2): 0, (2006, None): 0,
        (2008, 1): Decimal("14.29"), (2008, None): Decimal("28.57"),
        (2009, None): 100,
    }

"""Rounding, gaps, ties, year boundaries and bands on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from econpanel.functions.bands import response_band
from econpanel.functions.numeric import exact, mean_rounded, rr
from econpanel.operators import panels as P
from econpanel.operators.quality import code_pair_audit, grain_check, remap_codes
from econpanel.operators.series import period_change, period_growth
from econpanel.plans.audits import ALLOWED_UNIT_PAIRS, UNIT_SWAP
from econpanel.plans.national import PANEL_SCHEMA, slowest_rising_category
from fixtures import frame, payroll_rows, price_rows


def mean_of(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    return df.agg(mean_rounded(exact("v")).alias("m")).first()["m"]


def test_means_round_half_away_from_zero_exactly(spark):
    assert mean_of(spark, [1.00, 1.01]) == D("1.01")
    assert mean_of(spark, [-1.00, -1.01]) == D("-1.01")
    assert mean_of(spark, [0.01] * 5000 + [0.0] * 5001) == D("0.00")
    assert mean_of(spark, [0.01] * 5001 + [0.0] * 5000) == D("0.01")


def test_quotients_of_large_values_do_not_overflow(spark):
    df = spark.createDataFrame([(2.5e11, 2.4e11)], "a double, b double")
    got = df.select(rr((exact("a") - exact("b")) * 100, exact("b")).alias("g")).first()["g"]
    assert got == D("4.17")


def test_zero_divisor_gives_null_not_an_error(spark):
    df = spark.createDataFrame([(D("5.00"), D("0.00"))], "n decimal(10,2), d decimal(10,2)")
    assert df.select(rr("n", "d").alias("q")).first()["q"] is None


def series(spark, rows):
    return spark.createDataFrame(rows, "k string, year int, v decimal(18,2)")


def test_growth_compares_with_the_previous_row_across_a_missing_year(spark):
    df = series(spark, [("a", 2006, D("10")), ("a", 2007, D("11")), ("a", 2009, D("0")), ("a", 2010, D("5"))])
    got = {r["year"]: r["g"] for r in period_growth(df, ["k"], "year", "v", "p", "g").collect()}
    assert got == {2007: D("10.00"), 2009: D("-100.00"), 2010: None}


def test_unchanged_or_null_value_is_no_decline(spark):
    df = series(spark, [("a", 2006, D("10")), ("a", 2007, D("10")), ("a", 2008, None), ("a", 2009, D("9"))])
    got = {r["year"]: r["fell"] for r in period_change(df, ["k"], "year", "v", "p", "d", "fell").collect()}
    assert got == {2007: 0, 2008: 0}


def test_week_across_new_year_counts_in_the_year_it_starts(spark):
    prices = frame(spark, "prices", price_rows([(1, dt.datetime(2006, 12, 31), 10.0), (1, 2007, 20.0)]))
    cats = spark.createDataFrame([(1, "Bread", 1.0, "kg")], "code bigint, name string, price_value double, price_unit string")
    got = {r["year"]: r["avg_price"] for r in P.annual_prices(prices, cats).collect()}
    assert got == {2006: D("10.00"), 2007: D("20.00")}


def test_slowest_category_tie_goes_to_the_lower_code_and_all_null_sorts_last(spark):
    rows = []
    for code, prices in ((2, [10, 11]), (1, [20, 22]), (3, [0, 5])):
        for year, price in zip((2006, 2007), prices):
            rows.append((year, code, f"c{code}", 1.0, "kg", None, "total", D(price), D(100)))
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    got = slowest_rising_category(panel, k=3).collect()
    assert [r["category_code"] for r in got] == [1, 2, 3]
    assert got[0]["avg_yoy_growth"] == D("10.00") and got[2]["avg_yoy_growth"] is None


def test_response_bands(spark):
    df = spark.createDataFrame([(v,) for v in (-0.5, 0.0, 1.0, 1.5, None)], "r double")
    got = [r["b"] for r in df.select(response_band("r").alias("b")).collect()]
    assert got == ["opposite", "slower", "equal", "faster", None]


def test_swapped_units_are_flagged_and_repaired_twice_restores(spark):
    rows = payroll_rows([("A", 2006, 100.0, 5958, 200, 200), ("A", 2006, 1.5, 316, 200, 80403)])
    payroll = frame(spark, "payroll", rows)
    audit = {(r["value_type_code"], r["unit_code"]): r["allowed"] for r in code_pair_audit(
        payroll, "value_type_code", "unit_code", ALLOWED_UNIT_PAIRS).collect()}
    assert audit == {(5958, 200): False, (316, 80403): False}
    repaired = remap_codes(payroll, "unit_code", UNIT_SWAP)
    assert sorted(r["unit_code"] for r in repaired.collect()) == [200, 80403]
    assert {(r["value_type_code"], r["unit_code"]) for r in repaired.collect()} == {(5958, 80403), (316, 200)}
    twice = remap_codes(repaired, "unit_code", UNIT_SWAP)
    assert sorted(twice.collect()) == sorted(payroll.collect())


def test_country_listed_twice_is_reported(spark):
    df = spark.createDataFrame([("X", 2000), ("X", 2000), ("Y", 2000)], "country string, year int")
    got = [(r["country"], r["row_count"]) for r in grain_check(df, ["country", "year"]).collect()]
    assert got == [("X", 2)]


def test_unknown_industry_keeps_its_code_without_a_name(spark):
    payroll = frame(spark, "payroll", payroll_rows([("zz", 2006, 100.0), (None, 2006, 50.0)]))
    industries = spark.createDataFrame([("A", "Agriculture")], "code string, name string")
    got = {r["industry_branch_code"]: r["industry_branch_name"] for r in P.annual_wages(payroll, industries).collect()}
    assert got == {"zz": None, None: None}

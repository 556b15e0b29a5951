"""Input audits on small invented rows whose results were counted by hand."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from econpanel.operators.quality import key_coverage, profile_table, reconcile_totals
from econpanel.plans.audits import profile_prices_approx
from fixtures import frame, price_rows


def test_profile_counts_nulls_and_distinct_values(spark):
    rows = [(2010, "a", 1.0), (2012, "a", None), (2011, "b", 2.5), (2011, None, 2.5), (None, None, None)]
    df = spark.createDataFrame(rows, "year int, code string, value double")
    got = {r.column_name: tuple(r)[1:] for r in profile_table(df, ["code", "value"], F.col("year")).collect()}
    assert got == {"code": (5, 2, 2, 2010, 2012), "value": (5, 2, 2, 2010, 2012)}
    empty = profile_table(df.limit(0), ["code"], F.col("year")).collect()
    assert [tuple(r) for r in empty] == [("code", 0, 0, 0, None, None)]


def test_approximate_profile_is_exact_for_codes_and_for_few_values(spark):
    rows = price_rows([(i % 1500, 2006, float(i % 999), f"R{i % 1200}") for i in range(6000)])
    got = {r.column_name: r.distinct_count for r in profile_prices_approx(frame(spark, "prices", rows)).collect()}
    assert (got["value"], got["category_code"], got["region_code"], got["date_from"]) == (999, 1500, 1200, 1)
    assert abs(got["id"] - 6000) <= 300


def test_totals_are_set_against_their_detail(spark):
    rows = [
        (2010, None, 10.0), (2010, None, 11.01), (2010, "a", 10.0), (2010, "b", 12.0), (2010, "c", None),
        (2011, "a", 5.0), (2012, None, 7.0),
    ]
    df = spark.createDataFrame(rows, "year int, region string, value double")
    got = {r.year: tuple(r)[1:] for r in reconcile_totals(df, ["year"], "region", "value").collect()}
    assert got == {
        2010: (D("10.51"), D("11.00"), 2, 3, D("-0.49")),
        2011: (None, D("5.00"), 0, 1, None),
        2012: (D("7.00"), None, 1, 0, None),
    }


def test_key_coverage_counts_orphans_once_per_row_and_once_per_key(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("x", 2), ("x", None), ("y", 9), (None, 9)], "code string, unit long")
    codes = spark.createDataFrame([("a",), ("b",), (None,)], "code string")
    units = spark.createDataFrame([(1,), (2,)], "code long")
    got = key_coverage(fact, {"code": ("code", codes, "code"), "unit": ("unit", units, "code")})
    assert sorted(map(tuple, got.collect())) == [("code", 6, 1, 2, 3, 2), ("unit", 6, 1, 3, 2, 1)]

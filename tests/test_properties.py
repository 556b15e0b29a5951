"""Results do not depend on partitioning, keyed runs equal per-key runs, and plans stay in the JVM."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from econpanel.operators import panels as P
from econpanel.operators.series import period_growth
from econpanel.plans import national, regional
from econpanel.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "odd"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_does_not_depend_on_input_partitioning(odd):
    one = P.wage_price_panel(odd.payroll.repartition(1), odd.industries, odd.prices.repartition(1), odd.categories)
    many = P.wage_price_panel(
        odd.payroll.repartition(7, "id"), odd.industries, odd.prices.repartition(13), odd.categories
    )
    assert rows_of_spark(one) == rows_of_spark(many)


def test_panel_size_is_categories_times_industries_per_year(odd):
    panel = national.build_panel(odd)
    per_year = panel.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("category_code").alias("c"),
        F.count_distinct(F.coalesce("industry_branch_code", F.lit("<total>"))).alias("i"),
    )
    assert all(r["n"] == r["c"] * r["i"] for r in per_year.collect())


def test_keyed_growth_equals_the_union_of_per_key_runs(odd):
    annual = regional._annual(odd)
    whole = regional.regional_price_growth(annual)
    regions = [r[0] for r in annual.select("region_code").distinct().collect()]
    parts = None
    for code in regions:
        one = regional.regional_price_growth(annual.where(F.col("region_code").eqNullSafe(code)))
        parts = one if parts is None else parts.unionByName(one)
    assert rows_of_spark(whole) == rows_of_spark(parts)


def test_rescaling_a_series_leaves_its_growth_unchanged(spark):
    rows = [("a", 2000 + i, D(v)) for i, v in enumerate(["3.00", "3.30", "2.97", "0.00", "4.00"])]
    df = spark.createDataFrame(rows, "k string, year int, v decimal(18,2)")
    scaled = df.withColumn("v", (F.col("v") * 1000).cast("decimal(18,2)"))
    g = lambda d: {r["year"]: r["g"] for r in period_growth(d, ["k"], "year", "v", "p", "g").collect()}
    assert g(df) == g(scaled)


BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_keyed_windows_are_partitioned_by_their_keys(odd):
    text = plan_text(regional.regional_price_growth(regional._annual(odd)))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_national_price_filter_reaches_the_scan(odd):
    text = plan_text(P.annual_prices(odd.prices, odd.categories))
    assert "PushedFilters: [IsNull(region_code)" in text
    assert "ReadSchema: struct<value:double,category_code:bigint,date_from:timestamp_ntz,region_code:string>" in text

"""Stored tables, stream compaction, rankings and indicators on small rows worked out by hand."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pytest

from econpanel.operators.series import rank_by_value
from econpanel.plans import national
from econpanel.plans.indicators import headcount_weighted_wage, industry_wage_dispersion, real_wage_index
from econpanel.plans.national import (
    classify_gdp_response,
    comovement_summary,
    decline_tally,
    gdp_response_ratios,
    wage_decline_by_industry,
)
from econpanel.sources import store
from econpanel.sources.schema import struct
from econpanel.streaming.annual import WAGES_RESULT, compact_annual_wages, current_annual_wages

PANEL = (
    "year int, category_code bigint, category_name string, industry_branch_code string, "
    "industry_branch_name string, avg_price decimal(18,2), avg_salary decimal(18,2)"
)


def test_a_later_build_replaces_one_with_a_name_from_a_fast_clock(spark, tmp_path):
    table = str(tmp_path / "t")
    for value in (1, 2, 3):
        store.publish(spark.createDataFrame([(value,)], "v int"), table)
    assert [r.v for r in store.read_current(spark, table, struct("v int")).collect()] == [3]
    numbers = sorted(int(name.split("-")[0]) for name in os.listdir(tmp_path / "t" / "snapshots"))
    assert numbers == [1, 2, 3]


def test_expiry_keeps_the_newest_versions_and_what_others_wrote(spark, tmp_path):
    table = str(tmp_path / "t")
    for value in range(5):
        store.publish(spark.createDataFrame([(value,)], "v int"), table)
    names = store.readable_versions(spark, table)
    assert store.expire(spark, table, 5) == []
    store._written.discard(store.snapshot_path(table, names[0]))  # as if another run had stored the first one
    assert store.expire(spark, table, 2) == names[1:3]
    assert store.readable_versions(spark, table) == [names[0], *names[3:]]
    assert sorted(os.listdir(tmp_path / "t" / "snapshots")) == [names[0], *names[3:]]
    assert store.expire(spark, table, 2) == []
    assert [r.v for r in store.read_current(spark, table, struct("v int")).collect()] == [4]
    with pytest.raises(ValueError):
        store.expire(spark, table, 0)


def test_questions_leave_the_published_panel_alone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    national.wage_price_panel_job(spark, folder)
    before = store.current_version(spark, national.panel_table(spark, folder))
    national.gdp_response_ratios_job(spark, folder).collect()
    national.purchasing_power_endpoints_job(spark, folder).collect()
    assert store.current_version(spark, national.panel_table(spark, folder)) == before


def test_a_path_with_a_scheme_names_one_folder_from_anywhere(spark, tmp_path, monkeypatch):
    here = store.store_root(spark, "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert store.store_root(spark, "s3a://bucket/tables/") == here


def test_compaction_during_a_batch_loses_no_group(spark, tmp_path):
    result = str(tmp_path)

    def write(code):
        row = spark.createDataFrame([(2010, code, code, D("5.00"), 1, 0)], struct(
            "year int, industry_branch_code string, industry_branch_name string, "
            "avg_salary decimal(18,2), value_count bigint, batch_id bigint"
        ))
        row.write.mode("append").partitionBy("batch_id").parquet(f"{result}/changes")

    write("A")
    compact_annual_wages(spark, result)
    write("B")  # the rest of the batch becomes visible only now
    rows = current_annual_wages(spark, result)
    assert rows.columns == WAGES_RESULT.fieldNames()
    assert {r.industry_branch_code for r in rows.collect()} == {"A", "B"}


def test_ranks_run_on_over_equal_values_and_end_with_null(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), ("c", None), ("d", 1.0), ("e", None)], "k string, v double")
    ranks = {r.k: r.r for r in rank_by_value(df, "v", "k", "r").collect()}
    assert ranks == {"d": 1, "a": 2, "b": 3, "c": 4, "e": 5}


def payroll(spark, rows):
    """Wage and headcount rows of one quarter from (code, wage, heads)."""
    out = []
    for code, wage, heads in rows:
        out += [(float(wage), 5958, 200, 200, code, 2010, 1), (float(heads), 316, 80403, 200, code, 2010, 1)]
    return spark.createDataFrame(
        out,
        "value double, value_type_code bigint, unit_code bigint, calculation_code bigint, "
        "industry_branch_code string, payroll_year int, payroll_quarter int",
    )


@pytest.mark.parametrize("divisions", [[], [("A01", 90, 50)]])
def test_divisions_do_not_count_beside_their_section(spark, divisions):
    industries = spark.createDataFrame([("A", "a"), ("B", "b"), ("A01", "a one")], "code string, name string")
    rows = payroll(spark, [("A", 10, 3), ("B", 20, 1), (None, 13, 4), *divisions])
    got = headcount_weighted_wage(rows, industries).collect()
    assert [tuple(r) for r in got] == [(2010, 2, D("12.50"), D("13.00"), D("-0.50"))]
    assert industry_wage_dispersion(rows, industries).first().max_salary == D("20.00")


def test_a_food_that_enters_late_does_not_move_the_real_wage(spark):
    rows = [(y, 1, "bread", None, "total", D("10.00"), D("100.00")) for y in (2010, 2011)]
    late = (2011, 2, "wine", None, "total", D("90.00"), D("100.00"))
    index = real_wage_index(spark.createDataFrame([*rows, late], PANEL)).orderBy("year").collect()
    assert [r.real_wage_index for r in index] == [D("100.00"), D("100.00")]


def test_declines_count_by_industry(spark):
    wages = {"A": [10, 9, 9, 8], "B": [5, 6, 7, 8], None: [4, 3, 2, 1]}
    rows = [
        (2010 + i, 1, "bread", code, f"name {code}", D("1.00"), D(w)) for code, ws in wages.items() for i, w in enumerate(ws)
    ]
    declines = wage_decline_by_industry(spark.createDataFrame(rows, PANEL))
    assert sorted(map(tuple, declines.collect())) == [("name A", 2, 2011, 2013), ("name B", 0, None, None)]
    assert sorted(decline_tally(declines).first()) == [1, 1]


def test_response_to_gdp_in_the_same_and_the_next_year(spark):
    # GDP grows by 10 % every year, wages by 10, 20 and 5 %, and prices by 10 and 10 % before they fall by 10 %.
    series = [
        (2009, "100", "100", "100"), (2010, "110", "110", "110"),
        (2011, "121", "132", "121"), (2012, "133.1", "138.6", "108.9"),
    ]
    panel = [(y, 1, "bread", None, "total", D(p), D(w)) for y, _, w, p in series]
    macro = spark.createDataFrame([(y, "CZE", D(g)) for y, g, _, _ in series], "year int, country_code string, gdp decimal(18,2)")
    ratios = gdp_response_ratios(spark.createDataFrame(panel, PANEL), macro)
    by_year = {r.year: r.asDict() for r in ratios.collect()}
    assert by_year[2011]["salary_vs_gdp_growth"] == 2 and by_year[2011]["price_vs_gdp_growth"] == 1
    assert by_year[2012]["salary_vs_gdp_growth"] == D("0.5") and by_year[2012]["price_vs_gdp_growth"] == -1
    assert by_year[2012]["salary_vs_gdp_growth_lag"] == D("0.5") and by_year[2012]["price_vs_gdp_growth_lag"] == -1
    labels = {r.year: (r.salary_class, r.price_class) for r in classify_gdp_response(ratios).collect()}
    assert labels[2011][0] == "faster" and labels[2011][1] == "equal"
    assert labels[2012] == ("slower", "opposite")
    counts = {r.ratio: r.asDict() for r in comovement_summary(ratios).collect()}
    assert counts["salary_vs_gdp_growth"]["faster"] == counts["salary_vs_gdp_growth"]["slower"] == 1

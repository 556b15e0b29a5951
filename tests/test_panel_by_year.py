"""The panel that deliveries keep current year by year, on small invented tables."""

from __future__ import annotations

import os

import pytest

from compare import rows_of_spark
from econpanel.operators.panels import wage_price_panel
from econpanel.plans.national import PANEL_SCHEMA
from econpanel.sources import years
from fixtures import worked_example


def files(folder) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names}


@pytest.fixture
def tables(spark):
    return worked_example(spark)


def send(tables, table, name, payroll, prices):
    return years.fold_in(name, payroll, prices, tables["industries"], tables["categories"], table, PANEL_SCHEMA)


def test_any_split_ends_as_a_build_from_all_rows(spark, tables, tmp_path):
    wages, prices = (tables[k].unionByName(tables[k].limit(3)) for k in ("payroll", "prices"))
    table = str(tmp_path / "t")
    for k in (2, 0, 1):
        send(tables, table, f"part {k}", wages.where(f"id % 3 = {k}"), prices.where(f"(id + 1) % 3 = {k}"))
    want = wage_price_panel(wages, tables["industries"], prices, tables["categories"])
    assert rows_of_spark(years.kept_by_year(spark, table, PANEL_SCHEMA)) == rows_of_spark(want)


def test_a_delivery_renews_its_own_years_and_counts_once(spark, tables, tmp_path):
    table = str(tmp_path / "t")
    wages, prices = tables["payroll"], tables["prices"]
    late = "payroll_year = 2007"
    send(tables, table, "most", wages.where(f"not {late}"), prices)
    before = files(tmp_path)
    assert {r.year for r in years.kept_by_year(spark, table, PANEL_SCHEMA).collect()} == {2006, 2008, 2009}
    assert send(tables, table, "late", wages.where(late), prices.limit(0)) == [2007]
    after = files(tmp_path)
    assert {path: after.get(path) for path in before if "_SUCCESS" not in path} == {p: t for p, t in before.items() if "_SUCCESS" not in p}
    assert all("year=2007" in path for path in set(after) - set(before) if "year=" in path)
    full = rows_of_spark(wage_price_panel(wages, tables["industries"], prices, tables["categories"]))
    assert rows_of_spark(years.kept_by_year(spark, table, PANEL_SCHEMA)) == full
    assert send(tables, table, "late", wages.where(late), prices.limit(0)) == []
    assert files(tmp_path) == after


def test_a_stopped_delivery_leaves_nothing_to_see_and_can_be_sent_again(spark, tables, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    wages, prices = tables["payroll"], tables["prices"]
    assert years.kept_by_year(spark, table, PANEL_SCHEMA).collect() == []
    send(tables, table, "first", wages.where("id % 2 = 0"), prices)
    seen = rows_of_spark(years.kept_by_year(spark, table, PANEL_SCHEMA))
    with monkeypatch.context() as stopped:
        stopped.setattr(years, "panel_of_totals", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            send(tables, table, "second", wages.where("id % 2 = 1"), prices.limit(0))
    assert rows_of_spark(years.kept_by_year(spark, table, PANEL_SCHEMA)) == seen
    send(tables, table, "second", wages.where("id % 2 = 1"), prices.limit(0))
    full = wage_price_panel(wages, tables["industries"], prices, tables["categories"])
    assert rows_of_spark(years.kept_by_year(spark, table, PANEL_SCHEMA)) == rows_of_spark(full)

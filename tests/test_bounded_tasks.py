"""Queries over many prices: more rows make more tasks, not larger ones, and are not shuffled without need."""

from __future__ import annotations

import re

import pytest

from econpanel.operators import quality
from econpanel.plans.audits import price_grain_check, profile_prices
from econpanel.plans.cleaning import price_outlier_screen
from fixtures import frame, price_rows


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(quality, "ROWS_A_TASK", 100)


def plan_of(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_profile_takes_ids_apart_in_as_many_tasks_as_they_need(spark, small_tasks, capsys):
    prices = frame(spark, "prices", price_rows([(i % 7, 2006 + i % 3, float(i % 40), "R") for i in range(900)]))
    found = profile_prices(prices.union(prices.limit(50)))
    assert re.search(r"hashpartitioning\(id#\d+L?, 10\)", plan_of(found, capsys))
    assert {r.column_name: tuple(r)[1:] for r in found.collect()} == {
        "id": (950, 0, 900, 2006, 2008),
        "value": (950, 0, 40, 2006, 2008),
        "category_code": (950, 0, 7, 2006, 2008),
        "date_from": (950, 0, 3, 2006, 2008),
        "date_to": (950, 0, 3, 2006, 2008),
        "region_code": (950, 0, 1, 2006, 2008),
    }


def test_grain_check_spreads_repeated_keys_over_tasks(spark, small_tasks):
    rows = price_rows([(1, 2006, 1.0)] * 600 + [(2, 2006, 1.0, f"R{i}") for i in range(400)] + [(3, 2006, 1.0, "R")])
    prices = frame(spark, "prices", [*rows, rows[0], rows[-1], (None, *rows[-1][1:])])
    found = price_grain_check(prices)
    assert found.rdd.getNumPartitions() == 11
    assert sorted((r.category_code, r.region_code, r.row_count, r.distinct_ids) for r in found.collect()) == [
        (1, None, 601, 600), (3, "R", 3, 1),
    ]


def test_landed_prices_are_screened_where_they_lie(spark, capsys):
    prices = frame(spark, "prices", price_rows([(1, 2010, v) for v in (10.0, 10.0, 12.0, 0.0, 1000.0)]))
    categories = frame(spark, "categories", [(1, "Bread", 1.0, "kg")])
    found = price_outlier_screen(prices, categories, landed=True)
    assert "hashpartitioning(id#" not in plan_of(found, capsys)
    assert sorted(found.collect()) == sorted(price_outlier_screen(prices, categories).collect())
    assert found.count() == 2

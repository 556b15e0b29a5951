"""Cleaning on small invented rows: medians of crowded groups, codes spelt otherwise, and the quarantine."""

from __future__ import annotations

import os
import random
import statistics

from econpanel.operators.quality import exact_median
from econpanel.plans.cleaning import price_outlier_screen, recover_landed, with_listed_code
from econpanel.plans.landing import ingest_payroll_job, ingest_prices_job, landed_table
from econpanel.sources.landing import PRICES_LANDED
from econpanel.sources.store import read_current
from econpanel.sources.tables import Tables
from fixtures import frame, price_rows


def test_medians_where_one_group_holds_most_rows(spark):
    rng = random.Random(2)
    groups = {1: [rng.randint(1, 50) / 4 for _ in range(9000)], 2: [3.0], 3: [1.0, 4.0], 4: [2.0, 2.0, 9.0, None]}
    rows = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k int, v double")
    found = {r.k: r.m for r in exact_median(rows, ["k"], "v", "m").collect()}
    assert found == {k: statistics.median(v for v in vs if v is not None) for k, vs in groups.items()}


def test_suspect_prices(spark):
    values = [(1, 2010, v) for v in (10.0, 10.0, 12.0, 0.0, 1000.0, 0.9, 100.0, 1.0)] + [(9, 2010, 0.0)]
    prices = frame(spark, "prices", price_rows(values))
    categories = frame(spark, "categories", [(1, "Bread", 1.0, "kg")])
    found = price_outlier_screen(prices.union(prices), categories).collect()
    assert sorted((r.value, r.median_value, r.reason) for r in found) == [
        (0.0, 10.0, "not_positive"), (0.9, 10.0, "low"), (1000.0, 10.0, "high"),
    ]
    scaled = prices.withColumn("value", prices.value * 7)
    assert {r.id for r in price_outlier_screen(scaled, categories).collect()} == {r.id for r in found}


def test_a_code_is_repaired_only_if_one_listed_code_fits(spark):
    codes = spark.createDataFrame([("CZ01",), ("ab",), ("AB",), ("É",)], "code string")
    given = ["CZ01", " cz01 ", "ab", "Ab", "\tCZ01", "é", None, "x"]
    rows = with_listed_code(spark.createDataFrame([(g,) for g in given], "c string"), "c", codes, "r")
    assert {r.c: r.r for r in rows.collect()} == {
        "CZ01": "CZ01", " cz01 ": "CZ01", "ab": "ab", "Ab": None, "\tCZ01": None, "é": None, None: None, "x": None,
    }


def test_recovered_rows_move_once(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    ingest_prices_job(spark, folder)
    ingest_payroll_job(spark, folder)
    tables = Tables(spark, folder)

    def landed():
        rows = read_current(spark, landed_table(spark, folder, "prices"), PRICES_LANDED)
        return {r.id: (r.region_code, r.outcome, r.reason) for r in rows.collect()}

    before = landed()
    moved = {r.id: r.repaired_code for r in recover_landed(spark, folder, tables).where("recovered and source_table = 'prices'").collect()}
    after = landed()
    assert moved and set(after) == set(before)
    assert {i: row for i, row in after.items() if row != before[i]} == {i: (code, "clean", None) for i, code in moved.items()}
    assert recover_landed(spark, folder, tables).where("recovered").count() == 0
    assert landed() == after

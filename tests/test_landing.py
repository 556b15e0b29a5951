"""Landing raw files and merging batches by id, checked against brute force over the same files."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from econpanel.sources import landing as L
from econpanel.sources.tables import SCHEMAS, Tables, read_table, table_path


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def frame(folder: str, name: str) -> pd.DataFrame:
    return pq.read_table(table_path(folder, name)).to_pandas()


def ids(df) -> list[int]:
    return sorted(r["id"] for r in df.select("id").collect())


def test_ingest_prices_keeps_known_codes_once_and_quarantines_the_rest(spark, odd, tmp_path):
    t = Tables(spark, odd)
    target = str(tmp_path / "prices")
    clean = L.ingest_prices(spark, table_path(odd, "prices"), t.categories, t.price_regions, target)

    raw = frame(odd, "prices").drop_duplicates("id")
    known_cat = raw["category_code"].isin(set(frame(odd, "categories")["code"]))
    known_reg = raw["region_code"].isna() | raw["region_code"].isin(set(frame(odd, "price_regions")["code"]))
    want = raw[known_cat & known_reg]

    got = clean.toPandas()
    assert sorted(got["id"]) == sorted(want["id"])
    assert got["id"].is_unique
    assert list(clean.columns) == SCHEMAS["prices"].fieldNames() + ["year"]
    merged = got.merge(want, on="id", suffixes=("", "_raw"))
    assert (merged["value"] == merged["value_raw"]).all()
    assert (merged["year"] == pd.to_datetime(merged["date_from_raw"]).dt.year).all()

    rejected = L.quarantined(spark, target, L.PRICES_LANDED)
    bad = rejected.select("id", "reason").toPandas()
    assert bad["id"].is_unique and bad["reason"].notna().all()
    assert sorted(bad["id"]) == sorted(raw[~(known_cat & known_reg)]["id"])
    assert set(bad["id"]) | set(got["id"]) == set(frame(odd, "prices")["id"])

    again = L.ingest_prices(spark, table_path(odd, "prices"), t.categories, t.price_regions, target)
    assert ids(again) == sorted(got["id"])
    assert ids(L.quarantined(spark, target, L.PRICES_LANDED)) == sorted(bad["id"])


def test_ingest_payroll_checks_every_code_list_and_the_quarter(spark, odd, tmp_path):
    t = Tables(spark, odd)
    target = str(tmp_path / "payroll")
    clean = L.ingest_payroll(
        spark,
        table_path(odd, "payroll"),
        t.industries,
        t.payroll_value_types,
        t.payroll_units,
        t.payroll_calculations,
        target,
    )
    raw = frame(odd, "payroll").drop_duplicates("id")
    ok = (
        raw["value_type_code"].isin(set(frame(odd, "payroll_value_types")["code"]))
        & raw["unit_code"].isin(set(frame(odd, "payroll_units")["code"]))
        & raw["calculation_code"].isin(set(frame(odd, "payroll_calculations")["code"]))
        & (raw["industry_branch_code"].isna() | raw["industry_branch_code"].isin(set(frame(odd, "industries")["code"])))
        & raw["payroll_quarter"].between(1, 4)
    )
    assert ids(clean) == sorted(raw[ok]["id"])
    assert list(clean.columns) == SCHEMAS["payroll"].fieldNames()
    bad = L.quarantined(spark, target, L.PAYROLL_LANDED)
    assert ids(bad) == sorted(raw[~ok]["id"])


def batches(df, n: int):
    """The table cut into ``n`` batches by id."""
    return [df.where(df["id"] % n == i) for i in range(n)]


def stored(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["prices", "payroll"])
def test_merge_gives_one_row_per_id_for_any_order_and_repeats(spark, odd, tmp_path, name):
    merge, read = {
        "prices": (L.merge_price_batch, L.merged_prices),
        "payroll": (L.merge_payroll_batch, L.merged_payroll),
    }[name]
    rows = read_table(spark, odd, name)
    want = stored(rows.dropDuplicates(["id"]))

    forward, backward = str(tmp_path / "forward"), str(tmp_path / "backward")
    parts = batches(rows, 3)
    for part in parts:
        merge(spark, part, forward)
    assert stored(read(spark, forward)) == want

    for part in [parts[2], rows.limit(50), parts[0], parts[1], parts[2]]:
        merge(spark, part, backward)
    assert stored(read(spark, backward)) == want

    merge(spark, rows, backward)
    assert stored(read(spark, backward)) == want

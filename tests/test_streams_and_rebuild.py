"""Streaming annual means end equal to their batch queries; a rebuild replaces stale contents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from econpanel.operators import panels as P
from econpanel.plans.national import PANEL_SCHEMA, build_panel, store_panel
from econpanel.sources.store import new_version, publish, read_current, write_snapshot
from econpanel.sources.tables import Tables
from econpanel.streaming import annual as S


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def deliver(df, landing: str, pieces: int, start: int) -> None:
    """Write rows whose id falls in the given pieces as separate arrival files, newest year first."""
    for i in range(start, start + pieces):
        part = df.where(F.pmod(F.col("id"), F.lit(4)) == i).orderBy(F.col("id").desc())
        part.coalesce(1).write.mode("append").parquet(landing)


def test_stream_of_wages_equals_annual_wages_after_a_restart(spark, odd, tmp_path):
    t = Tables(spark, odd)
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    deliver(t.payroll, landing, 2, 0)
    S.start_annual_wages(spark, landing, t.industries, result, checkpoint, files_per_batch=1).awaitTermination()
    first = S.current_annual_wages(spark, result).count()
    assert first > 0
    S.compact_annual_wages(spark, result)
    deliver(t.payroll, landing, 2, 2)
    # the second run resumes from the checkpoint and reads only the new files
    S.start_annual_wages(spark, landing, t.industries, result, checkpoint, files_per_batch=1).awaitTermination()
    want = rows_of_spark(P.annual_wages(t.payroll, t.industries))
    got = S.current_annual_wages(spark, result)
    assert got.columns == S.WAGES_RESULT.fieldNames()
    assert rows_of_spark(got) == want
    S.compact_annual_wages(spark, result)
    assert rows_of_spark(S.current_annual_wages(spark, result)) == want


def test_stream_of_prices_equals_regional_annual_prices(spark, odd, tmp_path):
    t = Tables(spark, odd)
    landing, result, checkpoint = (str(tmp_path / n) for n in ("landing", "result", "checkpoint"))
    deliver(t.prices, landing, 3, 0)
    args = (t.categories, t.price_regions, result, checkpoint)
    S.start_regional_annual_prices(spark, landing, *args, files_per_batch=2).awaitTermination()
    deliver(t.prices, landing, 1, 3)
    S.start_regional_annual_prices(spark, landing, *args, files_per_batch=2).awaitTermination()
    got = S.current_regional_annual_prices(spark, result)
    want = P.regional_annual_prices(t.prices, t.categories, t.price_regions)
    assert rows_of_spark(got) == rows_of_spark(want.select(*S.REGIONAL_RESULT.fieldNames()))


def test_rebuild_replaces_an_older_and_a_half_written_panel(spark, odd, tmp_path):
    target = str(tmp_path / "panel")
    panel = build_panel(Tables(spark, odd))
    older = panel.unionByName(panel.withColumn("year", F.col("year") - F.lit(40)))
    publish(older, target, partition_by=("year",))
    write_snapshot(panel.where(F.col("year") % 2 == 0), target, new_version(spark, target), ("year",))

    want = rows_of_spark(panel.select(*PANEL_SCHEMA.fieldNames()))
    first = store_panel(spark, odd, target)
    assert rows_of_spark(first) == want
    second = store_panel(spark, odd, target)
    assert rows_of_spark(second) == want
    assert rows_of_spark(read_current(spark, target, PANEL_SCHEMA)) == want

"""Landing jobs: ingest the delivered payroll and price files into clean stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from econpanel.sources.landing import ingest_payroll, ingest_prices
from econpanel.sources.store import store_root
from econpanel.sources.tables import Tables, table_path


def landed_table(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where the landed rows of one delivered table are stored."""
    return os.path.join(store_root(spark, source_dir), f"landed_{name}")


def ingest_prices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screen, deduplicate and land the price files; return the clean stored rows."""
    t = Tables(spark, source_dir)
    target = landed_table(spark, source_dir, "prices")
    return ingest_prices(
        spark, table_path(source_dir, "prices"), t.categories, t.price_regions, target
    )


def ingest_payroll_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Screen, deduplicate and land the payroll files; return the clean stored rows."""
    t = Tables(spark, source_dir)
    return ingest_payroll(
        spark,
        table_path(source_dir, "payroll"),
        t.industries,
        t.payroll_value_types,
        t.payroll_units,
        t.payroll_calculations,
        landed_table(spark, source_dir, "payroll"),
    )

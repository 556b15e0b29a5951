"""Declared schemas of the delivered tables and readers for them.

Tables are read with their declared schema, never inferred, so a file with a drifted type fails
loudly at the scan instead of silently changing a join key. Reads are lazy: filters and column
selections made later by the operators reach the Parquet scan as pushed filters and a pruned
read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from econpanel.sources.schema import struct

SCHEMAS: dict[str, StructType] = {
    # Quarterly wage and headcount observations. A NULL industry code marks the whole-economy total.
    "payroll": struct(
        "id bigint, value double, value_type_code bigint, unit_code bigint, "
        "calculation_code bigint, industry_branch_code string, payroll_year int, "
        "payroll_quarter int"
    ),
    "industries": struct("code string, name string"),
    # Weekly food-price measurements. A NULL region code marks the national measurement.
    "prices": struct(
        "id bigint, value double, category_code bigint, date_from timestamp_ntz, "
        "date_to timestamp_ntz, region_code string"
    ),
    "categories": struct(
        "code bigint, name string, price_value double, price_unit string"
    ),
    "price_regions": struct("code string, name string"),
    "payroll_value_types": struct("code bigint, name string"),
    "payroll_units": struct("code bigint, name string"),
    "payroll_calculations": struct("code bigint, name string"),
    "countries": struct(
        "country string, iso3 string, iso2 string, continent string, "
        "region_in_world string, capital_city string, surface_area double"
    ),
    "economies": struct(
        "country string, year int, gdp double, gini double, population bigint"
    ),
}


def table_path(source_dir: str, name: str) -> str:
    """Location of one delivered table: a Parquet file or folder named after the table."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one delivered table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class Tables:
    """Lazy access to the delivered tables of one folder, each read at most once per job."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

"""Landing raw deliveries: screen, deduplicate, quarantine, and merge batches by id.

Ingest reads raw files with the declared schema, keeps each id once (repeated ids are copies of
one observation), and splits the rows into accepted and quarantined by checking every code
against its code list. Both outcomes are written by one job into one stored table partitioned by
``outcome``, so the raw files are scanned once; the clean table and the quarantine are its two
partitions and read back with partition pruning.

Merge folds batches that arrive in any order, with re-sent copies and late rows, into a stored
table keyed by id. Because a re-sent row is identical to the stored one, replacing it changes
nothing, so a merge only has to append the ids not yet stored: an anti-join of the batch against
the stored keys. The stored table is partitioned by year. Spark does not prune partitions
dynamically for anti-joins, so the merge first takes the batch's distinct years (a list bounded by
the calendar, not by the data) and reads the stored keys of those years only, through a static
partition filter.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from econpanel.operators.lookup import key_set
from econpanel.operators.quality import tasks_for
from econpanel.sources.store import missing_path, publish, read_current
from econpanel.sources.tables import SCHEMAS

CLEAN = "clean"
QUARANTINE = "quarantine"


def _known(rows: DataFrame, column: str, dim: DataFrame, dim_key: str, flag: str) -> DataFrame:
    keys = key_set(dim, dim_key, f"_{flag}_key").withColumn(flag, F.lit(True))
    return rows.join(keys, rows[column] == keys[f"_{flag}_key"], "left").drop(f"_{flag}_key")


def screen(
    rows: DataFrame,
    checks: list[tuple[str, DataFrame, str, bool]],
    extra: list[tuple[Column, str]] = (),
) -> DataFrame:
    """Deduplicate by id and add ``reason``: NULL for an accepted row, else the first failed check.

    ``checks`` holds (column, code list, code list key, NULL allowed). ``extra`` holds further
    (condition that rejects, reason) pairs.
    """
    # Ids hardly repeat. Dealt out as they come, rows stay near their neighbours and shuffle in fewer bytes.
    out = rows.repartition(tasks_for(rows), "id").dropDuplicates(["id"])
    reason = None
    for i, (column, dim, dim_key, null_ok) in enumerate(checks):
        flag = f"_ok{i}"
        out = _known(out, column, dim, dim_key, flag)
        bad = F.col(flag).isNull() & (F.col(column).isNotNull() if null_ok else F.lit(True))
        text = F.lit(f"unknown {column}")
        reason = F.when(bad, text) if reason is None else reason.when(bad, text)
    for bad, text in extra:
        reason = F.when(bad, F.lit(text)) if reason is None else reason.when(bad, F.lit(text))
    flags = [c for c in out.columns if c.startswith("_ok")]
    return out.withColumn("reason", reason).drop(*flags)


def _landed_schema(name: str, extra: list[StructField]) -> StructType:
    return StructType(
        list(SCHEMAS[name].fields)
        + extra
        + [StructField("reason", StringType()), StructField("outcome", StringType())]
    )


PRICES_LANDED = _landed_schema("prices", [StructField("year", IntegerType())])
PAYROLL_LANDED = _landed_schema("payroll", [])


def land(screened: DataFrame, target: str, year: str) -> str:
    """Write accepted and quarantined rows in one job, as the partitions of one stored table."""
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    return publish(screened.withColumn("outcome", outcome), target, partition_by=("outcome", year))


def landed(spark: SparkSession, target: str, schema: StructType, outcome: str) -> DataFrame:
    """One outcome of a landed table: the clean rows or the quarantine."""
    rows = read_current(spark, target, schema).where(F.col("outcome") == outcome)
    return rows.drop("outcome")


def ingest_prices(
    spark: SparkSession, raw_path: str, categories: DataFrame, regions: DataFrame, target: str
) -> DataFrame:
    """Land raw price files; return the clean table (every column as delivered, plus ``year``).

    Rejected: unknown category, or a region that is neither NULL nor a known code. Values are not
    corrected. Rerunning over the same files publishes the same contents again.
    """
    raw = spark.read.schema(SCHEMAS["prices"]).parquet(raw_path)
    screened = screen(
        raw,
        [("category_code", categories, "code", False), ("region_code", regions, "code", True)],
    ).withColumn("year", F.year("date_from"))
    land(screened, target, "year")
    clean = landed(spark, target, PRICES_LANDED, CLEAN)
    return clean.select(*SCHEMAS["prices"].fieldNames(), "year")


def ingest_payroll(
    spark: SparkSession,
    raw_path: str,
    industries: DataFrame,
    value_types: DataFrame,
    units: DataFrame,
    calculations: DataFrame,
    target: str,
) -> DataFrame:
    """Land raw payroll files; return the clean table with every column as delivered.

    Rejected: a value type, unit or calculation missing from its code list, an industry that is
    neither NULL nor a known code, or a quarter outside 1 to 4. Unit codes are not repaired here.
    """
    raw = spark.read.schema(SCHEMAS["payroll"]).parquet(raw_path)
    quarter = F.col("payroll_quarter")
    screened = screen(
        raw,
        [
            ("value_type_code", value_types, "code", False),
            ("unit_code", units, "code", False),
            ("calculation_code", calculations, "code", False),
            ("industry_branch_code", industries, "code", True),
        ],
        extra=[(quarter.isNull() | (quarter < 1) | (quarter > 4), "payroll_quarter outside 1-4")],
    )
    land(screened, target, "payroll_year")
    return landed(spark, target, PAYROLL_LANDED, CLEAN).select(*SCHEMAS["payroll"].fieldNames())


def quarantined(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The quarantined rows of a landed table, each with its reason."""
    return landed(spark, target, schema, QUARANTINE)


# ---------------------------------------------------------------- merging batches by id


def _with_part(schema: StructType, part_name: str) -> StructType:
    if part_name in schema.fieldNames():
        return schema
    return StructType(list(schema.fields) + [StructField(part_name, IntegerType())])


def merge_by_id(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    schema: StructType,
    part_name: str,
    part_of: Callable[[], Column] | None = None,
) -> None:
    """Merge one batch into the stored table at ``target``.

    The stored table is partitioned by the year column ``part_name``, taken from the row or
    derived by ``part_of``. Rows whose id is stored already are identical copies and are skipped,
    so re-merging a batch adds nothing and every batch order and split ends with one row per
    distinct id.
    """
    stored_schema = _with_part(schema, part_name)
    delivered = batch.select(*schema.fieldNames())
    if part_of is not None:
        delivered = delivered.withColumn(part_name, part_of())
    rows = delivered.dropDuplicates(["id"])
    path = os.path.join(target, "rows")
    try:
        stored = spark.read.schema(stored_schema).parquet(path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        stored = None
    if stored is not None:
        # Years come from the delivered rows: the same set, read without deduplicating first.
        years = [r[0] for r in delivered.select(part_name).distinct().collect()]
        known = stored.where(F.col(part_name).isin(years)).select("id")
        # An id always carries the same year, so joining on the id alone keeps the batch in the
        # hash partitioning of its deduplication and shuffles only the stored keys.
        rows = rows.join(known, ["id"], "left_anti")
    rows.hint("rebalance", part_name).write.mode("append").partitionBy(part_name).parquet(path)


def merged(spark: SparkSession, target: str, schema: StructType, part_name: str) -> DataFrame:
    """The stored table of merged batches, with the columns of ``schema``."""
    path = os.path.join(target, "rows")
    return spark.read.schema(_with_part(schema, part_name)).parquet(path).select(
        *schema.fieldNames()
    )


def merge_price_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch of price measurements; the stored table is partitioned by measurement year."""
    merge_by_id(spark, batch, target, SCHEMAS["prices"], "year", lambda: F.year("date_from"))


def merged_prices(spark: SparkSession, target: str) -> DataFrame:
    return merged(spark, target, SCHEMAS["prices"], "year")


def merge_payroll_batch(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Merge a batch of payroll observations; the stored table is partitioned by payroll year."""
    merge_by_id(spark, batch, target, SCHEMAS["payroll"], "payroll_year")


def merged_payroll(spark: SparkSession, target: str) -> DataFrame:
    return merged(spark, target, SCHEMAS["payroll"], "payroll_year")

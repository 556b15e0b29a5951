"""Annual means kept current while observations arrive as a stream.

The stream is a folder where new Parquet files land, read with the declared schema. A streaming
aggregation keeps an exact decimal sum and a count per group in its state store; there is no
watermark, because a late quarter or week of any age must still change its year's mean, and the
state stays small: one entry per year and series, not per observation.

Every micro-batch emits the groups it changed (update mode) and ``foreachBatch`` appends them,
rounded and named, to a change log tagged with the batch id. The current result is the latest
row of each group in that log. Progress is tracked in a checkpoint folder: after a stop, the
query resumes at the first unfinished batch, and a batch replayed after a failure writes the
same rows under the same batch id, so no row is lost or counted twice.

The change log is partitioned by batch id. ``compact_*`` publishes the current result as a
snapshot; later reads take that snapshot and only the batches from its newest on, so the log's growth does
not slow them down.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from econpanel.functions.numeric import exact, rr
from econpanel.operators import panels as P
from econpanel.operators.lookup import lookup
from econpanel.sources.schema import struct
from econpanel.sources.store import current_version, publish, read_current
from econpanel.sources.tables import SCHEMAS

WAGE_KEYS = ("year", "industry_branch_code")
REGIONAL_KEYS = ("region_code", "year", "category_code")
WAGES_RESULT = struct(
    "year int, industry_branch_code string, industry_branch_name string, "
    "avg_salary decimal(18,2), value_count bigint"
)
REGIONAL_RESULT = struct(
    "region_code string, region_name string, year int, category_code bigint, "
    "avg_price decimal(18,2), value_count bigint"
)


def read_arrivals(spark: SparkSession, landing_dir: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _changelog_writer(path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).partitionBy("batch_id").parquet(path)

    return write


def _start(
    state: DataFrame, finish, result_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(os.path.join(result_dir, "changes"), finish))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_annual_wages(
    spark: SparkSession,
    landing_dir: str,
    industries: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping annual mean wages per industry current from payroll files in ``landing_dir``."""
    rows = read_arrivals(spark, landing_dir, "payroll", files_per_batch).where(
        (F.col("value_type_code") == P.WAGE_VALUE_TYPE)
        & (F.col("calculation_code") == P.FTE_CALCULATION)
        & (F.col("unit_code") == P.WAGE_UNIT_AS_DELIVERED)
    )
    state = rows.groupBy(F.col("payroll_year").alias("year"), "industry_branch_code").agg(
        F.sum(exact("value")).alias("value_sum"), F.count("value").alias("value_count")
    )

    def finish(batch: DataFrame) -> DataFrame:
        means = batch.withColumn("avg_salary", rr("value_sum", "value_count"))
        named = lookup(means, industries, "industry_branch_code", "code", {"name": "industry_branch_name"})
        return named.select(*WAGES_RESULT.fieldNames())

    return _start(state, finish, result_dir, checkpoint_dir, available_now)


def start_regional_annual_prices(
    spark: SparkSession,
    landing_dir: str,
    categories: DataFrame,
    regions: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping regional annual mean prices current from price files in ``landing_dir``.

    Known categories are checked against a broadcast key set joined to the stream (a
    stream-static join), before aggregation.
    """
    rows = read_arrivals(spark, landing_dir, "prices", files_per_batch)
    rows = P.price_rows(rows, categories, national=False)
    state = rows.groupBy("region_code", "year", "category_code").agg(
        F.sum(exact("value")).alias("value_sum"), F.count(F.lit(1)).alias("value_count")
    )

    def finish(batch: DataFrame) -> DataFrame:
        means = batch.withColumn("avg_price", rr("value_sum", "value_count"))
        named = lookup(means, regions, "region_code", "code", {"name": "region_name"})
        return named.select(*REGIONAL_RESULT.fieldNames())

    return _start(state, finish, result_dir, checkpoint_dir, available_now)


def _logged(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])


def current_result(
    spark: SparkSession, result_dir: str, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    """The latest row of every group: the last compacted snapshot, if any, updated by the changes
    of later batches.

    The change log is partitioned by batch id, so after a compaction only its newest batch and later ones
    are read.
    """
    logged = _logged(schema)
    changes = spark.read.schema(logged).parquet(os.path.join(result_dir, "changes"))
    compacted_table = os.path.join(result_dir, "compacted")
    if current_version(spark, compacted_table) is not None:
        compacted = read_current(spark, compacted_table, logged)
        upto = compacted.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            changes = compacted.unionByName(changes.where(F.col("batch_id") >= F.lit(upto)))
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, "_v.*").select(*logged.fieldNames())


def compact_result(
    spark: SparkSession, result_dir: str, schema: StructType, keys: Sequence[str]
) -> None:
    """Publish the current result, with the batch id of each row, as the new compacted snapshot.

    Safe while the stream runs: the newest batch of the snapshot may have been only partly visible,
    so it is read again from the change log, with all later ones. Rows read twice are identical.
    """
    publish(current_result(spark, result_dir, schema, keys), os.path.join(result_dir, "compacted"))


def current_annual_wages(spark: SparkSession, result_dir: str) -> DataFrame:
    return current_result(spark, result_dir, WAGES_RESULT, WAGE_KEYS).drop("batch_id")


def current_regional_annual_prices(spark: SparkSession, result_dir: str) -> DataFrame:
    return current_result(spark, result_dir, REGIONAL_RESULT, REGIONAL_KEYS).drop("batch_id")


def compact_annual_wages(spark: SparkSession, result_dir: str) -> None:
    compact_result(spark, result_dir, WAGES_RESULT, WAGE_KEYS)


def compact_regional_annual_prices(spark: SparkSession, result_dir: str) -> None:
    compact_result(spark, result_dir, REGIONAL_RESULT, REGIONAL_KEYS)

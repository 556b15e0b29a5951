"""Turn a folder of raw documents into a training corpus, stage by stage.

Each stage takes what the one before it kept and returns documents with the same columns; the last
adds their training position, by which the corpus is sorted. Every stage is written before the next one starts, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.llm.decontamination import find_leaks
from econpanel.llm.jobs import read
from econpanel.llm.mixing import count_words, plan_mixture, training_order
from econpanel.llm.near_duplicates import group_near_duplicates
from econpanel.llm.secrets import mask_secrets, scan_secrets
from econpanel.llm.toxicity import score_toxicity
from econpanel.sources.store import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the toxicity classifier rejects."""
    scored = score_toxicity(docs, read(spark, source_dir, "labels"))
    return scored.where("not rejected").drop("toxicity", "rejected")


def row_code() -> Column:
    """What tells rows apart: a hash of id and text, since ids can be null or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whatever their ids, and one of repeated rows."""
    coded = docs.withColumn("_row", row_code())
    grouped = group_near_duplicates(docs.select(row_code().alias("doc_id"), "text"))
    others = grouped.where("not kept").select(F.col("doc_id").alias("_row"))
    kept = coded.join(others, "_row", "left_anti")
    if not coded.groupBy("_row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row"])
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items; others that share their ids stay."""
    coded = docs.select(row_code().alias("doc_id"), "text")
    leaks = find_leaks(coded, read(spark, source_dir, "benchmark")).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", row_code()).join(leaks, "_row", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials and random strings; the documents stay."""
    masked = mask_secrets(scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights, in training order.

    `training_position` keeps the order, which files do not."""
    sized = docs.withColumn("size", count_words(F.col("text")))
    return training_order(plan_mixture(sized)).select(*docs.drop("training_position").columns, "training_position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("source_mixture", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is kept in the shared checkpoint folder.

    Returns the documents sorted by `training_position`, from 0 to 1."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs.orderBy("training_position", "doc_id")

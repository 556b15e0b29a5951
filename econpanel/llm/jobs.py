"""Jobs over a folder of tables, each a function of (spark, source_dir) that returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from econpanel.llm.decontamination import find_leaks
from econpanel.llm.licenses import scan_licenses
from econpanel.llm.mixing import mixture_by_document
from econpanel.llm.near_duplicates import group_near_duplicates
from econpanel.llm.quality import score_quality
from econpanel.llm.repeats import repeat_digests
from econpanel.llm.secrets import secret_spans
from econpanel.llm.similarity_join import group_similar
from econpanel.llm.surrogates import replace_personal
from econpanel.llm.toxicity import score_toxicity

#: Documents with at least this score are predicted toxic, whatever their language.
TOXIC_SCORE = 0.7
#: The session setting with the secret key of surrogates.
KEY_SETTING = "spark.econpanel.surrogateKey"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Junk counts, probability of good quality and verdict of every document."""
    return score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def benchmark_leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold, also with other parameters."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def secret_spans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds credentials or random strings."""
    return secret_spans(read(spark, source_dir, "documents"))


def toxicity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a classifier that never saw a third of the labels.

    held_out marks documents of that third, on which the scores can be judged."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    seen = read(spark, source_dir, "labels").where(~held_out)
    return score_toxicity(read(spark, source_dir, "documents"), seen).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "rejected",
    )


def source_mixture_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document, and when training sees it."""
    return mixture_by_document(read(spark, source_dir, "documents"))


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps when passages that occurred before are removed."""
    return repeat_digests(read(spark, source_dir, "documents"))


def license_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(read(spark, source_dir, "documents"))


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return group_near_duplicates(read(spark, source_dir, "documents"), shingle_words=2)


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word runs, with every link between them."""
    return group_similar(read(spark, source_dir, "documents"))


def surrogates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with personal data replaced, and what was replaced.

    The key comes from the session setting KEY_SETTING. Without it each run draws a key of its own,
    so surrogates agree within the run and cannot be traced afterwards."""
    setting = spark.conf.get(KEY_SETTING, None)
    key = setting.encode() if setting else os.urandom(32)
    return replace_personal(read(spark, source_dir, "documents").select("doc_id", "text"), key)

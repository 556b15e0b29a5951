"""Stored tables: versioned snapshots published through a commit log.

A stored table is a folder holding ``snapshots/<version>/`` (the Parquet data of each build) and
``commits/`` (one small row per completed build). A build writes a new snapshot and only then
appends its commit row, so a build that stops midway leaves an uncommitted snapshot that no
reader sees, and readers always get exactly one complete build: the latest committed one. Older
contents, stale years included, are never mixed in. Builds delete nothing; ``expire`` removes old
versions, and only those that the same process wrote.

Tables live in the cluster's shared folder, the one Spark names in ``spark.checkpoint.dir``, so
every executor and a rerun after a lost driver see the same files. A local session without that
setting (tests, a laptop) gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from econpanel.sources.schema import struct

_STORE_SUBDIR = "econpanel-store"
_COMMITS = "commits"
_SNAPSHOTS = "snapshots"
_EXPIRED = "expired"
_COMMIT_SCHEMA = struct("version string, committed_at timestamp_ntz")
_EXPIRED_SCHEMA = struct("version string")
#: Snapshots written by this process, the only ones it may remove.
_written: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set to a new local folder only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="econpanel-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def store_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the stored tables built from one source folder.

    Results from different inputs never share a folder, so building one never replaces another's
    tables while a reader still plans against them.
    """
    # A path with a scheme, such as s3a://, names one folder from any working directory.
    place = source_dir.rstrip("/") if re.match(r"[A-Za-z][\w+.-]*:/", source_dir) else os.path.abspath(source_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), _STORE_SUBDIR, digest)


def new_version(spark: SparkSession, table: str) -> str:
    """A version name that sorts after every committed one, whatever any clock says."""
    latest = current_version(spark, table)
    number = int(latest.split("-")[0]) + 1 if latest else 1
    return f"{number:020d}-{uuid.uuid4().hex[:8]}"


def snapshot_path(table: str, version: str) -> str:
    return os.path.join(table, _SNAPSHOTS, version)


def write_snapshot(
    df: DataFrame, table: str, version: str, partition_by: tuple[str, ...] = ()
) -> str:
    """Write one build of the table as a new snapshot, not yet visible to readers.

    With partition columns, the rows are rebalanced by them first: adaptive execution clusters
    each partition value into few files and splits a value that holds too many rows over several
    tasks, so one large year never lands on a single writer.
    """
    path = snapshot_path(table, version)
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _written.add(path)
    return path


def commit(spark: SparkSession, table: str, version: str) -> None:
    """Make a written snapshot the table's current contents."""
    row = spark.createDataFrame([(version,)], "version string").select(
        "version", F.localtimestamp().alias("committed_at")
    )
    row.coalesce(1).write.mode("append").parquet(os.path.join(table, _COMMITS))


def publish(
    df: DataFrame, table: str, partition_by: tuple[str, ...] = ()
) -> str:
    """Replace the table's contents wholly with ``df``: write a snapshot, then commit it."""
    spark = df.sparkSession
    version = new_version(spark, table)
    write_snapshot(df, table, version, partition_by)
    commit(spark, table, version)
    return version


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was ever written there."""
    return error.getCondition() == "PATH_NOT_FOUND"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Latest committed version of a table, or None when nothing was ever committed."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(os.path.join(table, _COMMITS))
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return None
    row = commits.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def readable_versions(spark: SparkSession, table: str) -> list[str]:
    """The committed versions that have not expired, oldest first; one short row per build."""

    def names(log: str, schema: StructType) -> set[str]:
        try:
            return {r[0] for r in spark.read.schema(schema).parquet(os.path.join(table, log)).select("version").collect()}
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return set()

    return sorted(names(_COMMITS, _COMMIT_SCHEMA) - names(_EXPIRED, _EXPIRED_SCHEMA))


def read_version(spark: SparkSession, table: str, version: str, schema: StructType) -> DataFrame:
    """One stored version of a table, with its declared schema and column order."""
    return spark.read.schema(schema).parquet(snapshot_path(table, version)).select(*schema.fieldNames())


def expire(spark: SparkSession, table: str, keep: int) -> list[str]:
    """Remove all but the newest ``keep`` versions of a table; return the names of those that went.

    Versions count in the order in which they were stored. Only versions that this process wrote can go,
    so a long-running job tidies up after itself, and a wrong path or a table of somebody else's loses
    nothing; versions of earlier runs stay readable. They are struck off the list of readable versions
    first and deleted then, so no reader is sent to half a version.
    """
    if keep < 1:
        raise ValueError("the newest version always stays: keep must be 1 or more")
    old = [v for v in readable_versions(spark, table)[:-keep] if snapshot_path(table, v) in _written]
    if old:
        struck = spark.createDataFrame([(v,) for v in old], _EXPIRED_SCHEMA)
        struck.coalesce(1).write.mode("append").parquet(os.path.join(table, _EXPIRED))
    for version in old:
        path = spark._jvm.org.apache.hadoop.fs.Path(snapshot_path(table, version))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _written.discard(snapshot_path(table, version))
    return old


def read_current(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table's latest committed snapshot, with its declared schema and column order."""
    version = current_version(spark, table)
    if version is None:
        raise FileNotFoundError(f"no committed snapshot in {table}")
    return read_version(spark, table, version, schema)

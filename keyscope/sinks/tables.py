"""Stored tables on plain Parquet: full-replacement publishing.

Parquet folders cannot be changed in place, so a stored table is a folder of
snapshots plus a commit log. Publishing writes a complete new snapshot and
only then appends its commit row; readers always open the newest committed
snapshot, so the previous one stays readable until the new one is complete
and a failed run leaves it current. Commit rows are appended files, which
every Hadoop-compatible file system writes atomically.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = logging.getLogger(__name__)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def new_version() -> str:
    return _now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet data at ``path``, or None if nothing has been written there. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    return read_written(spark, table_path + "/_commits", COMMIT_SCHEMA)


def current_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest committed snapshot, or None for a new table."""
    commits = _commits(spark, table_path)
    if commits is None:
        return None
    row = commits.agg(F.max_by("path", F.struct("committed_at", "version", "path")).alias("p")).collect()
    return row[0]["p"] if row else None


def is_committed(spark: SparkSession, table_path: str, version: str) -> bool:
    """Whether the table's commit log has this version."""
    commits = _commits(spark, table_path)
    return commits is not None and not commits.filter(F.col("version") == version).isEmpty()


def publish(df: DataFrame, table_path: str, rows: int | None = None, version: str | None = None) -> str:
    """Write ``df`` as the table's new full snapshot and commit it.

    A caller-chosen ``version`` (such as a streaming batch id) lets a replay
    recognise a snapshot that is already committed.
    """
    spark = df.sparkSession
    version = version or new_version()
    snap = f"{table_path}/snapshots/v={version}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(snap)
    commit_version(spark, table_path, snap, version, rows)
    return snap


def publish_after(df: DataFrame, table_path: str, before: str | None) -> str | None:
    """Publish ``df`` if ``before`` is still the table's current snapshot once it is written; else return None."""
    spark, version = df.sparkSession, new_version()
    snap = f"{table_path}/snapshots/v={version}"
    df.write.mode("errorifexists").parquet(snap)
    if current_snapshot(spark, table_path) != before:
        LOG.warning("%s was published by another run, merging again", table_path)
        return None
    commit_version(spark, table_path, snap, version)
    return snap


def commit_version(spark: SparkSession, table_path: str, data_path: str, version: str | None = None, rows: int | None = None) -> None:
    """Append the commit row that makes ``data_path`` the table's current data."""
    commit = spark.createDataFrame([(version or new_version(), data_path, _now(), rows)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(table_path + "/_commits")


def read_current(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table's newest committed snapshot; None when nothing is committed."""
    snap = current_snapshot(spark, table_path)
    if snap is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(snap)


def ensure_table(spark: SparkSession, table_path: str, schema: T.StructType, seed: DataFrame | None = None) -> DataFrame:
    """Create the table if absent (empty, or from ``seed``); return its rows."""
    df = read_current(spark, table_path, schema)
    if df is not None:
        return df
    initial = seed if seed is not None else spark.createDataFrame([], schema)
    publish(initial.select(*schema.fieldNames()), table_path)
    return read_current(spark, table_path, schema)


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that Spark writes ``path`` with, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def drop_own_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder this process wrote in the current run, through the
    Hadoop file system that Spark writes with. Callers pass only folders they
    created themselves; returns False, with a warning, when that fails."""
    try:
        fs, hpath = hadoop_path(spark, path)
        return bool(fs.delete(hpath, True))
    except Exception as error:
        LOG.warning("%s could not be dropped: %s", path, error)
        return False


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write a new dataset once and read it back (cuts the lineage)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def add_missing_columns(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Append each missing field as a NULL column; present columns are kept."""
    have = {c.lower() for c in df.columns}
    extra = {f.name: F.lit(None).cast(f.dataType) for f in fields if f.name.lower() not in have}
    return df.withColumns(extra) if extra else df


def extend_table(spark: SparkSession, table_path: str, fields: list[T.StructField]) -> DataFrame:
    """Persist an extended schema: publish a snapshot with the added columns."""
    current = read_current(spark, table_path)
    if current is None:
        raise ValueError(f"no table at {table_path}")
    extended = add_missing_columns(current, fields)
    if extended.columns != current.columns:
        publish(extended, table_path)
    return read_current(spark, table_path)

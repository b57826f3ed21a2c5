"""Text and JSON-lines outputs.

Text lines go to a folder in exactly the requested number of files: the rows
are dealt round-robin into that many partitions, which spreads them evenly and
funnels them through one task only when one file is asked for; where there are
fewer rows than files, the rest are empty. Writing again
to the same folder name replaces its lines: every write lands in a fresh
version folder and is then committed, and readers take the newest committed
version, so nothing is deleted and a failed write leaves the old lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.sinks.tables import commit_version, current_snapshot, drop_own_folder, hadoop_path, new_version


def write_text_lines(lines: DataFrame, path: str, shards: int = 1) -> DataFrame:
    """Write one line per row of the single string column into ``shards`` files
    under the folder name ``path``, replacing earlier lines written there.

    Returns the lines read back.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    col = lines.columns[0]
    data = lines.select(F.col(col).cast("string").alias("value"))
    if shards == 1:
        data = data.coalesce(1)
    else:
        # each task deals its rows in turn, starting one file later than the task before it
        turn = F.monotonically_increasing_id() + F.spark_partition_id()
        data = data.withColumn("file", F.pmod(turn, F.lit(shards)).cast("int"))
        data = data.repartitionById(shards, "file").select("value")
    folder = f"{path}/v={new_version()}"
    data.write.mode("errorifexists").text(folder)
    _fill_up(lines.sparkSession, folder, shards)
    commit_version(lines.sparkSession, path, folder)
    return read_text_lines(lines.sparkSession, path)


def _part_files(spark: SparkSession, folder: str) -> list:
    fs, hpath = hadoop_path(spark, folder)
    return [f.getPath() for f in fs.listStatus(hpath) if f.getPath().getName().startswith("part-")]


def _fill_up(spark: SparkSession, folder: str, files: int) -> None:
    """Add empty files for the partitions without rows, which Spark writes no file for."""
    fs, _ = hadoop_path(spark, folder)
    for k in range(len(_part_files(spark, folder)), files):
        fs.create(hadoop_path(spark, f"{folder}/part-empty-{k:05d}.txt")[1]).close()


def text_folder(spark, path: str) -> str | None:
    """The folder holding the newest committed lines written under ``path``."""
    return current_snapshot(spark, path)


def read_text_lines(spark, path: str) -> DataFrame:
    """The newest committed lines written under ``path``."""
    folder = text_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], "line string")
    return spark.read.text(folder).withColumnRenamed("value", "line")


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write rows as JSON objects, one per line, into the file ``path``; read them back."""
    spark = df.sparkSession
    written = f"{path}.{uuid.uuid4().hex}"
    df.coalesce(1).write.mode("errorifexists").json(written)
    fs, target = hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(_part_files(spark, written)[0], target):
        raise FileExistsError(f"{path} exists or cannot be written")
    drop_own_folder(spark, written)
    return spark.read.schema(df.schema).json(path)

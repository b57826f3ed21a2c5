"""New key values per month, kept so that each month of a table is read only once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyscope.operators.profile import key_columns_of, quoted
from keyscope.operators.quality import utc_date
from keyscope.sinks.tables import new_version, read_written

MONTHS = "month date, rows bigint, path string"
VALUES = "column_name string, value string, month date"


def key_growth(df: DataFrame, table_name: str, time_column: str, store: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key column and month: new and total rows and distinct values.

    ``time_column`` says which month (UTC) a row belongs to. A value is new in
    the first month that has it. Every month but the latest is finished: its
    row count, and the values it adds, are stored under ``store``. A later run
    reads the rows after the last finished month only, and never changes what
    is stored. Rows without a time belong to no month.
    """
    spark = df.sparkSession
    columns = key_columns_of(df) if columns is None else columns
    months, values = _stored(spark, store)
    last = months.agg(F.max("month")).first()[0]
    if last is not None:
        start = dt.datetime(last.year + last.month // 12, last.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        df = df.where(quoted(time_column) >= F.lit(start))
    month = F.trunc(utc_date(quoted(time_column)), "month").alias("month")
    rows = df.where(quoted(time_column).isNotNull())

    counts = rows.groupBy(month).agg(F.count(F.lit(1)).alias("rows"))
    run = f"{store}/values/v={new_version()}"
    cells = [F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in columns]
    if cells:
        first = rows.select(month, F.inline(F.array(*cells))).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.min("month").alias("month"))
        first.join(values, ["column_name", "value"], "left_anti").select("column_name", "value", "month").write.partitionBy("month").parquet(run)
    counts = spark.createDataFrame([tuple(r) for r in counts.collect()], "month date, rows bigint")  # one row per month
    added = read_written(spark, run, VALUES)
    added = spark.createDataFrame([], VALUES) if added is None else added
    # the months are written last: until then, readers don't see the values
    newest = counts.agg(F.max("month")).first()[0]
    finished = counts.where(F.col("month") < F.lit(newest)).withColumn("path", F.lit(run))
    if not finished.isEmpty():
        finished.coalesce(1).write.mode("append").parquet(store + "/months")

    new_values = values.unionByName(added).groupBy("column_name", "month").agg(F.count(F.lit(1)).alias("new_values"))
    every = months.select("month", "rows").union(counts)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    to_date = Window.partitionBy("column_name").orderBy("month")  # one row per month
    return (
        every.join(F.broadcast(names))
        .join(new_values, ["column_name", "month"], "left")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "month",
            F.col("rows").alias("new_rows"),
            F.coalesce("new_values", F.lit(0)).cast("bigint").alias("new_values"),
            F.sum("rows").over(to_date).alias("total_rows"),
            F.sum(F.coalesce("new_values", F.lit(0))).over(to_date).cast("bigint").alias("distinct_values"),
        )
    )


def _stored(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """The finished months, and the values that they added."""
    months = read_written(spark, store + "/months", MONTHS)
    if months is None:
        return spark.createDataFrame([], MONTHS), spark.createDataFrame([], VALUES)
    months = spark.createDataFrame([tuple(r) for r in months.collect()], MONTHS)
    values = spark.createDataFrame([], VALUES)
    for path, last in months.groupBy("path").agg(F.max("month")).collect():
        written = read_written(spark, path, VALUES)
        if written is not None:
            values = values.unionByName(written.where(F.col("month") <= F.lit(last)))
    return months, values

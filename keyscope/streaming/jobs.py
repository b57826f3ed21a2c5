"""Structured Streaming versions of the profiling jobs.

Each job reads a folder of arriving Parquet files as a stream, keeps its
state in a checkpoint under the shared folder and writes its results through
exactly-once sinks (the file sink, or ``foreachBatch`` publishing a snapshot
tagged with the batch id, which a replayed batch skips). Restarting a job with
the same checkpoint resumes after the last committed batch, so no row is
counted twice. ``run_available`` processes whatever has arrived and stops,
which suits scheduled runs; pass another ``trigger`` to keep a job running.

Nothing is dropped for lateness: the per-day and per-column state is bounded
by the number of days and columns, and distinct values are kept in the state
store (configure the RocksDB provider for large states).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyscope.config import RegistryConfig
from keyscope.operators.profile import key_columns_of, quoted
from keyscope.operators.quality import late_flag, utc_date
from keyscope.operators.registry import worklist_rows
from keyscope.schemas import K4, PROFILE_COLUMNS, PROFILE_SCHEMA, T3, TRACKED_COUNTS, WORKLIST_SCHEMA
from keyscope.sinks.tables import is_committed, publish, read_current, read_written

# Process what has arrived, then stop; pass e.g. {"processingTime": "1 minute"}
# to keep a job running as a service.
AVAILABLE_NOW = {"availableNow": True}
# Parts of the log of profile rows; a batch reads those that its keys are in.
LOG_PARTS = 64


def read_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """The table ``name`` of ``folder`` as a stream of files.

    If ``name.parquet`` is a folder of part files, these are read. Otherwise
    files named ``name.parquet*`` (or matching ``pattern``) arrive in ``folder``.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = f"{folder}/{name}.parquet"
    if pattern is None and _is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", pattern or f"{name}.parquet*").parquet(folder)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the first file under a path lies deeper than the path itself."""
    try:
        first = spark.read.format("binaryFile").load(path).select("path").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return first is not None and not first.path.endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def run_available(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _publish_once(table_path: str):
    """foreachBatch writer: publish the batch as a snapshot, once per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = f"batch-{batch_id:012d}"
        if is_committed(batch.sparkSession, table_path, version):
            return
        publish(batch, table_path, version=version)

    return write


# -- exact key profile of a stream ------------------------------------------------


def start_key_profile(
    stream: DataFrame, table_name: str, out_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start the two queries of the streaming key profile.

    Row and NULL counts per column are a small complete-mode aggregate; the
    distinct values go through streaming deduplication into a file sink.
    """
    cols = key_columns_of(stream)
    slots = F.array(*[F.struct(F.lit(c).alias("column_name"), quoted(c).cast("string").alias("value")) for c in cols])
    long_form = stream.select(F.inline(slots))
    counts = long_form.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("value").isNull()).alias("null_rows")
    )
    q_counts = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_publish_once(out_dir + "/counts"))
        .option("checkpointLocation", checkpoint_dir + "/counts")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    # a value that most rows hold leaves each Arrow batch once, not once per row
    fewer = long_form.filter(F.col("value").isNotNull()).mapInArrow(_distinct_in_batches, "column_name string, value string")
    distinct = fewer.dropDuplicates(["column_name", "value"])
    q_distinct = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir + "/distinct")
        .option("checkpointLocation", checkpoint_dir + "/distinct")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
    return [q_counts, q_distinct]


def _distinct_in_batches(batches):
    import pyarrow as pa

    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def key_profile_result(spark: SparkSession, table_name: str, out_dir: str) -> DataFrame:
    """The profile so far: total, NULL and distinct counts per key column."""
    counts = read_current(spark, out_dir + "/counts")
    if counts is None:
        counts = spark.createDataFrame([], "column_name string, total_rows bigint, null_rows bigint")
    schema = "column_name string, value string"
    written = read_written(spark, out_dir + "/distinct", schema)
    if written is None:
        written = spark.createDataFrame([], schema)
    distinct = written.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    return counts.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("total_rows").cast("bigint"),
        F.col("null_rows").cast("bigint"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
    )


# -- late arrivals per event day -------------------------------------------------


def start_late_rows(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, late_after_seconds: int = 3600, trigger: dict | None = None
) -> StreamingQuery:
    """Per UTC event day: rows, late rows and the largest delay, kept current."""
    delay = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")).cast("double") / F.lit(1e6)
    per_day = stream.groupBy(utc_date(F.col("event_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late_flag(F.col("event_ts"), F.col("ingest_ts"), late_after_seconds)).alias("late_rows"),
        F.max(delay).alias("max_delay_seconds"),
    )
    return (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(_publish_once(out_dir + "/per_day"))
        .option("checkpointLocation", checkpoint_dir + "/per_day")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def late_rows_result(spark: SparkSession, out_dir: str) -> DataFrame:
    per_day = read_current(spark, out_dir + "/per_day")
    if per_day is None:
        per_day = spark.createDataFrame([], "day date, rows bigint, late_rows bigint, max_delay_seconds double")
    return per_day.select(
        "day", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"), "max_delay_seconds"
    )


# -- worklist from a stream of registry jobs ------------------------------------


def start_worklist(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, cfg: RegistryConfig = RegistryConfig(), trigger: dict | None = None
) -> StreamingQuery:
    """Emit every newly listed table once, as registry jobs arrive."""
    rows = worklist_rows(stream, cfg).dropDuplicates(T3)
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir + "/worklist")
        .option("checkpointLocation", checkpoint_dir + "/worklist")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def worklist_result(spark: SparkSession, out_dir: str) -> DataFrame:
    written = read_written(spark, out_dir + "/worklist", WORKLIST_SCHEMA)
    return spark.createDataFrame([], WORKLIST_SCHEMA) if written is None else written


# -- change-aware upsert of a stream of profile rows ------------------------------


def upsert_sequence(state: DataFrame, rows: DataFrame) -> DataFrame:
    """The profile after applying the rows of ``state`` and ``rows`` in load_ts order.

    For each key the final counts are those of its last row; the final
    load_ts is where the closing run of rows with those counts began (rows
    equal to the current state change nothing). Found with two grouped
    aggregates and one join, so a key with many rows is combined map-side.
    """
    seq = F.struct(F.col("load_ts"), F.col("seq"))
    all_rows = state.select(*PROFILE_COLUMNS, F.lit(0).alias("seq")).unionByName(
        rows.select(*PROFILE_COLUMNS, F.lit(1).alias("seq"))
    ).withColumn("pos", seq)
    last = all_rows.groupBy(*K4).agg(
        F.max_by(F.struct(*TRACKED_COUNTS), F.col("pos")).alias("last")
    )
    marked = all_rows.join(last, K4)
    differs = F.lit(False)
    for c in TRACKED_COUNTS:
        differs = differs | ~F.col(c).eqNullSafe(F.col("last." + c))
    breaks = marked.groupBy(*K4).agg(F.max(F.when(differs, F.col("pos"))).alias("brk"))
    starts = (
        marked.join(breaks, K4)
        .filter(F.col("brk").isNull() | (F.col("pos") > F.col("brk")))
        .groupBy(*K4)
        .agg(F.min("pos").alias("start"), F.first("last").alias("last"))
    )
    return starts.select(
        *K4, *[F.col("last." + c).alias(c) for c in TRACKED_COUNTS], F.col("start.load_ts").alias("load_ts")
    ).select(*PROFILE_COLUMNS)


def logged_rows(spark: SparkSession, log: str, parts: list[int]) -> DataFrame:
    """The rows of some parts of the log of :func:`start_profile_upsert`; no other files are read."""
    schema = T.StructType([*PROFILE_SCHEMA.fields, T.StructField("part", T.IntegerType())])
    return spark.read.schema(schema).parquet(log).where(F.col("part").isin(parts)).select(*PROFILE_COLUMNS)


def start_profile_upsert(stream: DataFrame, table_path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Apply each micro-batch of profile rows to the stored profile.

    All rows are kept in a log beside it, so that one that arrives late takes
    its place by load_ts. Only keys that the batch has are worked out again; a
    batch logged twice changes nothing. The log is parted by a hash of the key,
    and a batch reads only the parts that its own keys are in.
    """
    log = table_path + "/loads"
    part = F.pmod(F.xxhash64(*K4), F.lit(LOG_PARTS)).cast("int")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"batch-{batch_id:012d}"
        if is_committed(spark, table_path, version):
            return
        state = read_current(spark, table_path, PROFILE_SCHEMA)
        if state is None:
            state = spark.createDataFrame([], PROFILE_SCHEMA)
        parted = batch.select(*PROFILE_COLUMNS, part.alias("part"))
        own = [r.part for r in parted.select("part").distinct().collect()]
        parted.repartition("part").write.mode("append").partitionBy("part").parquet(log)
        rows = logged_rows(spark, log, own)
        keys = batch.select(*K4).distinct()
        renewed = upsert_sequence(state.join(keys, K4, "left_semi"), rows.join(keys, K4, "left_semi"))
        publish(state.join(keys, K4, "left_anti").unionByName(renewed), table_path, version=version)

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir + "/upsert")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )

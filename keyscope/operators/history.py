"""How the stored profile changes: drift against a fresh batch, version
history, and rows whose column has left the catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyscope.config import DiscoveryConfig
from keyscope.functions.scores import size_class
from keyscope.operators.score import discover_lookups
from keyscope.schemas import K4, TRACKED_COUNTS
from keyscope.session import cut_lineage
from keyscope.sinks.merge import changed
from keyscope.sinks.tables import publish, read_current


def profile_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each key of either side classed new, gone, changed or same."""
    o = old.select(*K4, *[F.col(c).alias("o_" + c) for c in TRACKED_COUNTS], F.lit(True).alias("o_in"))
    n = new.select(*K4, *[F.col(c).alias("n_" + c) for c in TRACKED_COUNTS], F.lit(True).alias("n_in"))
    j = o.join(n, K4, "full_outer")
    diff = changed({c: F.col("o_" + c) for c in TRACKED_COUNTS}, {c: F.col("n_" + c) for c in TRACKED_COUNTS}, TRACKED_COUNTS)
    status = (
        F.when(F.col("o_in").isNull(), F.lit("new"))
        .when(F.col("n_in").isNull(), F.lit("gone"))
        .when(diff, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    change = F.when(
        F.col("o_distinct_values").isNotNull()
        & F.col("n_distinct_values").isNotNull()
        & (F.col("o_distinct_values") != 0),
        (F.col("n_distinct_values") - F.col("o_distinct_values")).cast("double")
        / F.col("o_distinct_values").cast("double"),
    )
    return j.select(
        *K4,
        status.alias("status"),
        F.col("o_total_rows").alias("old_total_rows"),
        F.col("n_total_rows").alias("new_total_rows"),
        F.col("o_distinct_values").alias("old_distinct_values"),
        F.col("n_distinct_values").alias("new_distinct_values"),
        change.alias("distinct_change"),
    )


def profile_versions(rows: DataFrame) -> DataFrame:
    """Versions of each key: runs of consecutive rows (by load_ts) with equal
    counts, NULL equal to NULL, dated by their first row.

    The window runs per key over that key's loads, one row per run of the
    profiler, which stays small however large the profiled tables are.
    """
    w = Window.partitionBy(*K4).orderBy("load_ts", *TRACKED_COUNTS)
    prev = {c: F.lag(c).over(w) for c in TRACKED_COUNTS}
    first = F.lag("load_ts").over(w).isNull()
    starts = rows.withColumn(
        "starts", first | changed(prev, {c: F.col(c) for c in TRACKED_COUNTS}, TRACKED_COUNTS)
    ).filter("starts")
    wv = Window.partitionBy(*K4).orderBy("load_ts", *TRACKED_COUNTS)
    return starts.select(
        *K4,
        *TRACKED_COUNTS,
        F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(wv).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def profile_coverage(key_columns: DataFrame, latest: DataFrame) -> DataFrame:
    """Per database: catalog key columns, those with a stored profile row
    (names compared exactly), the covered share, and the oldest and newest
    load_ts among them. Databases known only to the profile are left out."""
    stored = latest.select(*K4, "load_ts", F.lit(True).alias("profiled"))
    joined = key_columns.select(*K4).distinct().join(stored, K4, "left")
    per_db = joined.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("key_columns"),
        F.count_if(F.col("profiled").isNotNull()).alias("profiled_columns"),
        F.min("load_ts").alias("oldest_load_ts"),
        F.max("load_ts").alias("newest_load_ts"),
    )
    return per_db.select(
        "database_name",
        F.col("key_columns").cast("bigint"),
        F.col("profiled_columns").cast("bigint"),
        (F.col("profiled_columns").cast("double") / F.col("key_columns").cast("double")).alias("coverage"),
        "oldest_load_ts",
        "newest_load_ts",
    )


def lookup_growth(lookup: DataFrame, loads: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Row counts of each lookup or candidate key, load by load, with the change since the load before.

    ``loads`` holds profile rows of any number of loads. Those without a row
    count are left out; of several at one time the largest count is taken.
    """
    keys = lookup.filter((F.col("is_pk") == 1) & F.col("lookup_class").isin("STRONG", "CANDIDATE"))
    counts = loads.filter(F.col("total_rows").isNotNull()).groupBy(*K4, "load_ts").agg(F.max("total_rows").alias("total_rows"))
    before = F.lag("total_rows").over(Window.partitionBy(*K4).orderBy("load_ts"))
    return keys.select(*K4, "lookup_class").join(counts, K4).withColumn("previous_rows", before).select(
        *K4,
        "lookup_class",
        F.col("load_ts").alias("loaded_at"),
        "total_rows",
        "previous_rows",
        (F.col("total_rows") - F.col("previous_rows")).alias("row_change"),
        size_class(F.col("total_rows"), cfg).alias("pk_size_class"),
    )


def stale_profile_rows(profile: DataFrame, columns: DataFrame) -> DataFrame:
    """Stored profile rows whose column the catalog no longer has (exact names)."""
    names = columns.select(*K4).distinct()
    return profile.join(names, K4, "left_anti").select(*K4, "load_ts")


HISTORY_SCHEMA = "database_name string, schema_name string, table_name string, column_name string, is_pk bigint, total_rows bigint, distinct_values bigint, valid_from timestamp, valid_to timestamp, is_current boolean"
STORED_SCHEMA = HISTORY_SCHEMA + ", generation string"


def update_history(spark: SparkSession, history_path: str, profile: DataFrame) -> DataFrame:
    """Bring the stored history up to date with the profile rows; return it.

    Closed versions are appended and never rewritten; the open (current)
    version of each key is a small published snapshot replaced on each run.
    A load that arrives late can change versions that are already closed: the
    key then starts a new generation, to which all its versions are appended,
    and the snapshot says which generation of each key counts.
    """
    closed_path = history_path + "/closed"
    current_path = history_path + "/current"
    current = read_current(spark, current_path)
    if current is None:
        current = spark.createDataFrame([], STORED_SCHEMA)
        closed = current
    else:
        closed = spark.read.schema(STORED_SCHEMA).parquet(closed_path)
    of_key = current.select(*K4, "generation")
    closed = closed.join(of_key, [*K4, "generation"], "left_semi")
    known = closed.unionByName(current).select(*K4, *TRACKED_COUNTS, F.col("valid_from").alias("load_ts"))
    versions = cut_lineage(profile_versions(known.unionByName(profile.select(*known.columns)).distinct()))

    columns = versions.columns
    outdated = closed.select(*columns).subtract(versions).select(*K4).distinct().withColumn("outdated", F.lit(True))
    kept = F.when(F.col("outdated").isNull(), F.col("generation"))
    versions = cut_lineage(
        versions.join(of_key, K4, "left")
        .join(outdated, K4, "left")
        .select(*columns, F.coalesce(kept, F.lit(uuid.uuid4().hex)).alias("generation"))
    )
    new = versions.filter(~F.col("is_current")).subtract(closed.select(*versions.columns))
    new.write.mode("append").parquet(closed_path)
    publish(versions.filter("is_current"), current_path)
    return versions.select(*columns)


def replay_lookups(rows: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """When each key's link or lookup class changed, over profile rows as they were delivered load by load.

    Loads apply in order of ``load_ts``, each to the keys it holds. Rows without
    all three counts are left out; a key with several counts in one load keeps
    those it had. The profiles after all loads are linked and scored together,
    told apart by a prefix of the database name, which linking never crosses.
    """
    if cfg.link_scope == "all":
        raise ValueError("profiles of several loads can't be linked across databases")
    rows = rows.dropna(subset=TRACKED_COUNTS).select(*K4, *TRACKED_COUNTS, "load_ts").distinct()
    loads = sorted(r.load_ts for r in rows.select("load_ts").distinct().collect())  # one per load
    number = rows.sparkSession.createDataFrame(list(enumerate(loads)), "load int, load_ts timestamp")
    per_load = rows.groupBy(*K4, "load_ts").agg(F.count(F.lit(1)).alias("n"), *[F.max(c).alias(c) for c in TRACKED_COUNTS])
    settled = per_load.where("n = 1").join(F.broadcast(number), "load_ts")
    until = F.lead("load", 1, len(loads)).over(Window.partitionBy(*K4).orderBy("load")) - 1
    states = settled.withColumn("until", until).select(*K4, *TRACKED_COUNTS, "load_ts", F.explode(F.sequence("load", "until")).alias("load"))
    prefix = F.concat(F.lpad("load", 9, "0"), F.lit("|"))
    profiles = states.withColumn("database_name", F.concat(prefix, "database_name")).drop("load")
    pointer = [c + "_pk" for c in K4]
    found = discover_lookups(profiles, cfg).select(
        F.substring("database_name", 1, 9).cast("int").alias("load"),
        F.expr("substring(database_name, 11)").alias("database_name"),
        *K4[1:],
        "lookup_class",
        F.expr("substring(database_name_pk, 11)").alias("database_name_pk"),
        *pointer[1:],
    )
    before = Window.partitionBy(*K4).orderBy("load")  # one row per load
    now = F.struct("lookup_class", *pointer)
    steps = found.select("*", F.lag("lookup_class").over(before).alias("previous_class"), F.lag(now).over(before).alias("before"))
    changes = steps.where(~now.eqNullSafe(F.col("before"))).join(F.broadcast(number), "load")
    return changes.select(*K4, F.col("load_ts").alias("loaded_at"), "lookup_class", "previous_class", *pointer)

"""From the ingestion registry to the worklist of tables to profile.

A registry row is an ingestion job; its JSON ``source_config`` names the table.
The worklist keeps enabled jobs of one source and table type, takes the three
names from the JSON (scalars only), strips surrounding Unicode white space,
drops incomplete names, applies the optional database allowlist and keeps one
row per distinct table. Case and inner text are kept as registered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.config import RegistryConfig
from keyscope.functions.names import json_scalar, strip_space
from keyscope.schemas import T3


def registry_filter(registry: DataFrame, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    """Enabled jobs of the configured source and table type (exact match)."""
    return registry.filter(
        (F.col("source_type") == cfg.source_type)
        & (F.col("table_type") == cfg.table_type)
        & F.col("enabled").eqNullSafe(True)
    )


def extract_names(registry: DataFrame) -> DataFrame:
    """Add the three stripped names from source_config (NULL when not a scalar)."""
    return registry.withColumns(
        {name: strip_space(json_scalar("source_config", name)) for name in T3}
    )


def _allowed(cfg: RegistryConfig):
    if cfg.databases is None:
        return F.lit(True)
    return F.col("database_name").isin(*cfg.databases)


def worklist_rows(registry: DataFrame, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    """One cleaned (database, schema, table) per kept registry row, repeats kept.

    Row by row, so it runs unchanged on a stream of registry jobs.
    """
    named = extract_names(registry_filter(registry, cfg).select("source_config"))
    return named.na.drop(subset=T3).filter(_allowed(cfg)).select(*T3)


def build_worklist(registry: DataFrame, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    """The clean, distinct list of (database_name, schema_name, table_name)."""
    return worklist_rows(registry, cfg).distinct()


def registry_quarantine(registry: DataFrame, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    """Registry jobs that give no worklist row, with the first rule each fails."""
    named = extract_names(registry)
    type_ok = (F.col("source_type") == cfg.source_type) & (F.col("table_type") == cfg.table_type)
    reason = (
        F.when(~F.coalesce(type_ok, F.lit(False)), F.lit("other_source"))
        .when(~F.col("enabled").eqNullSafe(True), F.lit("disabled"))
        .when(
            F.col("database_name").isNull()
            | F.col("schema_name").isNull()
            | F.col("table_name").isNull(),
            F.lit("bad_config"),
        )
        .when(~_allowed(cfg), F.lit("not_allowed"))
    )
    return (
        named.select("job_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def registry_catalog_mismatch(worklist: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Worklist tables the catalog lacks, and whether a near spelling exists."""
    exact = catalog_tables.select(*T3).distinct()
    missing = worklist.join(exact, T3, "left_anti")
    folded = catalog_tables.select(
        *[F.lower(strip_space(c)).alias("n_" + c) for c in T3]
    ).distinct().withColumn("near", F.lit(True))
    probe = missing.withColumns({"n_" + c: F.lower(strip_space(c)) for c in T3})
    return probe.join(folded, ["n_" + c for c in T3], "left").select(
        *T3, F.coalesce("near", F.lit(False)).alias("near_match")
    )


def unregistered_source_tables(
    worklist: DataFrame, catalog_tables: DataFrame, row_counts: DataFrame
) -> DataFrame:
    """Catalog tables no enabled extraction job ingests, with statistics rows."""
    tables = catalog_tables.select("database_name", "object_id", "schema_name", "table_name")
    rows = row_counts.select("database_name", "object_id", "total_rows")
    return (
        tables.join(worklist.select(*T3).distinct(), T3, "left_anti")
        .join(rows, ["database_name", "object_id"], "left")
        .select(*T3, "total_rows")
    )


def missing_lookup_jobs(
    registrations: DataFrame, registry: DataFrame, tables: DataFrame, updated_at, cfg: RegistryConfig = RegistryConfig()
) -> DataFrame:
    """New registry jobs for tables registered as lookups (decision YES) that no job ingests yet.

    Registrations name catalog tables in any letter case; the jobs take the
    catalog's spelling. Job ids follow the largest one in use, with gaps.
    """
    wanted = registrations.filter(F.upper(strip_space("decision")) == "YES").select(
        *(F.lower(c).alias("l_" + n) for n, c in zip(T3, ("database_pk", "schema_pk", "table_pk"), strict=True))
    )
    named = tables.select(*T3, *(F.lower(c).alias("l_" + c) for c in T3))
    found = named.join(wanted.distinct(), ["l_" + c for c in T3], "left_semi").select(*(strip_space(c).alias(c) for c in T3))
    missing = found.distinct().join(build_worklist(registry, cfg), T3, "left_anti")
    last = registry.agg(F.max("job_id")).first()[0] or 0
    return missing.select(
        *T3,
        (F.lit(last + 1).cast("bigint") + F.monotonically_increasing_id()).alias("job_id"),
        F.lit(cfg.source_type).alias("source_type"),
        F.lit(cfg.table_type).alias("table_type"),
        F.lit(True).alias("enabled"),
        F.to_json(F.struct(*T3)).alias("source_config"),
        F.lit(updated_at).cast("timestamp").alias("updated_at"),
    )

"""Linking key columns to the primary key they name.

A PK row (is_pk = 1) links to itself. By default any other row links to the
PK rows of its database whose column name is equal when both are lower-cased,
preferring those in its own schema, and only when exactly one remains. The
scope (table, schema, database or all) and a prefix stripped from the names
are options of ``link_pointers`` and ``DiscoveryConfig``.

No join emits all pairs of a name: PK rows are first aggregated per
(database, schema, name) and per (database, name) into a count and one
representative, so every other row meets at most one row on each side, however
many primary keys share a popular name such as ``id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyscope.schemas import K4, PK_POINTER, PROFILE_COLUMNS, T3


def latest_profile(profile: DataFrame) -> DataFrame:
    """One row per key: the latest load_ts, then the larger distinct_values.

    A grouped max over a struct, so it combines map-side and copes with a key
    repeated any number of times. NULL counts rank below any value.
    """
    rest = [c for c in PROFILE_COLUMNS if c not in K4]
    best = F.max(
        F.struct(
            F.col("load_ts").alias("o1"),
            F.col("distinct_values").alias("o2"),
            F.col("total_rows").alias("o3"),
            F.col("is_pk").alias("o4"),
            *[F.col(c) for c in rest],
        )
    ).alias("best")
    return profile.groupBy(*K4).agg(best).select(*K4, *[F.col("best." + c).alias(c) for c in rest])


# Columns that bound where a column looks for its primary key.
LINK_SCOPES = {
    "table": T3,
    "schema": ["database_name", "schema_name"],
    "database": ["database_name"],
    "all": [],
}


def normalized_name(column, prefix_pattern: str | None = None):
    """The name used for linking: lower-cased, optionally without a prefix."""
    lowered = F.lower(column)
    return F.regexp_replace(lowered, prefix_pattern, "") if prefix_pattern else lowered


def _pk_index(profile: DataFrame, scope: list[str], prefix_pattern: str | None):
    """PK rows per (database, schema, name) and per (scope, name)."""
    pks = profile.filter(F.col("is_pk") == 1).select(
        *K4, normalized_name(F.col("column_name"), prefix_pattern).alias("lname")
    )
    target = F.struct(*[F.col(c).alias(c + "_pk") for c in K4])
    per_schema = pks.groupBy("database_name", "schema_name", "lname").agg(
        F.count(F.lit(1)).alias("n_schema"), F.min(target).alias("one_schema")
    )
    per_scope = pks.groupBy(*scope, "lname").agg(
        F.count(F.lit(1)).alias("n_db"), F.min(target).alias("one_db")
    )
    return per_schema, per_scope


def link_pointers(profile: DataFrame, scope: str = "database", prefix_pattern: str | None = None) -> DataFrame:
    """Add the four pointer columns (``*_pk``) to a one-row-per-key profile.

    Candidates are the PK rows of the same ``scope`` with an equal normalized
    name; when the scope is wider than a schema, those in the column's own
    schema are preferred. A link needs exactly one remaining candidate.
    """
    outer = LINK_SCOPES[scope]
    per_schema, per_scope = _pk_index(profile, outer, prefix_pattern)
    probe = profile.withColumn("lname", normalized_name(F.col("column_name"), prefix_pattern))
    joined = probe.join(per_schema, ["database_name", "schema_name", "lname"], "left").join(
        per_scope, [*outer, "lname"], "left"
    )
    prefer_schema = scope in ("database", "all")
    n_schema = F.coalesce("n_schema", F.lit(0)) if prefer_schema else F.lit(0)
    chosen = (
        F.when(F.col("is_pk") == 1, F.struct(*[F.col(c).alias(c + "_pk") for c in K4]))
        .when(n_schema == 1, F.col("one_schema"))
        .when((n_schema == 0) & (F.col("n_db") == 1), F.col("one_db"))
    )
    return joined.withColumn("ptr", chosen).select(
        *PROFILE_COLUMNS, *[F.col("ptr." + c).alias(c) for c in PK_POINTER]
    )


def resolve_references(profile: DataFrame, scope: str = "database", prefix_pattern: str | None = None) -> DataFrame:
    """The enriched profile: each row with the eight columns of its linked PK."""
    linked = link_pointers(profile, scope, prefix_pattern)
    pk_rows = profile.filter(F.col("is_pk") == 1).select(
        *[F.col(c).alias(c + "_pk") for c in PROFILE_COLUMNS]
    )
    return linked.join(pk_rows, PK_POINTER, "left").select(
        *PROFILE_COLUMNS, *[c + "_pk" for c in PROFILE_COLUMNS]
    )


def ambiguous_pk_names(profile: DataFrame) -> DataFrame:
    """Non-PK rows left unlinked because two or more PKs tie on their name."""
    pks = profile.filter(F.col("is_pk") == 1).select(
        "database_name",
        F.col("schema_name").alias("pk_schema"),
        F.lower("column_name").alias("lname"),
        F.concat_ws(".", "schema_name", "table_name").alias("pk_table"),
    )
    per_schema = pks.groupBy("database_name", "pk_schema", "lname").agg(
        F.collect_list("pk_table").alias("in_schema")
    ).withColumnRenamed("pk_schema", "schema_name")
    per_db = pks.groupBy("database_name", "lname").agg(F.collect_list("pk_table").alias("in_db"))
    fks = profile.filter(F.col("is_pk") != 1).select(*K4, F.lower("column_name").alias("lname"))
    joined = fks.join(per_schema, ["database_name", "schema_name", "lname"], "left").join(
        per_db, ["database_name", "lname"], "left"
    )
    counted = F.when(F.size(F.coalesce("in_schema", F.array())) > 0, F.col("in_schema")).otherwise(
        F.col("in_db")
    )
    return (
        joined.withColumn("cands", counted)
        .filter(F.size(F.coalesce("cands", F.array())) >= 2)
        .select(
            *K4,
            F.size("cands").cast("bigint").alias("n_candidates"),
            F.array_sort("cands").alias("candidate_tables"),
        )
    )


def unresolved_key_columns(profile: DataFrame) -> DataFrame:
    """Non-PK rows whose name matches no PK name anywhere in their database."""
    names = profile.filter(F.col("is_pk") == 1).select(
        "database_name", F.lower("column_name").alias("lname")
    ).distinct()
    fks = profile.filter(F.col("is_pk") != 1).withColumn("lname", F.lower("column_name"))
    return fks.join(names, ["database_name", "lname"], "left_anti").select(
        *K4, "total_rows", "distinct_values"
    )


def table_node(*names: str) -> Column:
    """The three names of a table in one text that keeps them apart, whatever dots they have."""
    return F.concat_ws("\0", *names)


def table_edges(lookup: DataFrame) -> DataFrame:
    """Table-level reference edges (src -> dst) from linked non-PK rows, as :func:`table_node` names tables."""
    name = table_node(*T3)
    dst = table_node(*[c + "_pk" for c in T3])
    return (
        lookup.filter((F.col("is_pk") != 1) & F.col("table_name_pk").isNotNull())
        .select(name.alias("src"), dst.alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )

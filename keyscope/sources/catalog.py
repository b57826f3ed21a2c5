"""Catalog views: columns, declared primary keys and row-count statistics.

These are joins over the catalog, which has one row per table, column,
constraint, index column and partition: metadata, far smaller than the data it
describes. Object ids repeat across databases, so every join matches on
database_name as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.functions.names import KEY_NAME_SUFFIX, is_key_name
from keyscope.sources.warehouse import Catalog

# Index ids of the heap (0) and the clustered index (1); secondary indexes
# hold the same rows again and are not counted.
BASE_INDEX_IDS = (0, 1)


def catalog_columns(cat: Catalog) -> DataFrame:
    """Every catalog column with its table's names."""
    tables = cat.tables.select("database_name", "object_id", "schema_name", "table_name")
    cols = cat.columns.select(
        "database_name", "object_id", "column_id", "column_name", "type_name", "is_nullable"
    )
    return tables.join(cols, ["database_name", "object_id"], "inner")


def pk_members(cat: Catalog) -> DataFrame:
    """Members of each table's 'PK' constraint: (database, table object, column id)."""
    pks = cat.key_constraints.filter(F.col("type") == "PK").select(
        "database_name",
        F.col("parent_object_id").alias("object_id"),
        F.col("unique_index_id").alias("index_id"),
    )
    idx = cat.index_columns.select("database_name", "object_id", "index_id", "column_id", "key_ordinal")
    return pks.join(idx, ["database_name", "object_id", "index_id"], "inner")


def flag_primary_keys(cat: Catalog, suffix: str = KEY_NAME_SUFFIX) -> DataFrame:
    """Every key-like catalog column with is_pk 1 when it is a PK member."""
    members = pk_members(cat).select("database_name", "object_id", "column_id").distinct()
    members = members.withColumn("is_pk", F.lit(1).cast("bigint"))
    keys = catalog_columns(cat).filter(is_key_name("column_name", suffix))
    return keys.join(members, ["database_name", "object_id", "column_id"], "left").select(
        "database_name",
        "schema_name",
        "table_name",
        "column_name",
        F.coalesce("is_pk", F.lit(0).cast("bigint")).alias("is_pk"),
    )


def catalog_primary_keys(cat: Catalog) -> DataFrame:
    """Members of every declared primary key, whatever their names."""
    members = pk_members(cat)
    counts = members.groupBy("database_name", "object_id").agg(
        F.count(F.lit(1)).alias("n_members")
    )
    named = members.join(
        catalog_columns(cat).select(
            "database_name", "object_id", "column_id", "schema_name", "table_name", "column_name"
        ),
        ["database_name", "object_id", "column_id"],
        "inner",
    )
    return named.join(counts, ["database_name", "object_id"], "inner").select(
        "database_name",
        "schema_name",
        "table_name",
        "column_name",
        F.col("key_ordinal").cast("int").alias("key_ordinal"),
        F.col("n_members").cast("bigint").alias("n_members"),
    )


def composite_pk_members(cat: Catalog) -> DataFrame:
    """Tables whose primary key has two or more members, columns in key order."""
    keys = catalog_primary_keys(cat)
    ordered = keys.groupBy("database_name", "schema_name", "table_name").agg(
        F.array_sort(F.collect_list(F.struct("key_ordinal", "column_name"))).alias("members"),
        F.max("n_members").alias("n_members"),
    )
    return ordered.filter(F.col("n_members") >= 2).select(
        "database_name",
        "schema_name",
        "table_name",
        F.transform("members", lambda m: m["column_name"]).alias("pk_columns"),
        "n_members",
    )


def table_row_counts(cat: Catalog) -> DataFrame:
    """(database_name, object_id) -> statistics row count and partition count."""
    return (
        cat.partitions.filter(F.col("index_id").isin(*BASE_INDEX_IDS))
        .groupBy("database_name", "object_id")
        .agg(
            F.sum("rows").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("n_partitions"),
        )
    )


def table_row_counts_stats(cat: Catalog) -> DataFrame:
    """Row count of every catalog table from heap or clustered-index statistics."""
    tables = cat.tables.select("database_name", "object_id", "schema_name", "table_name")
    return tables.join(table_row_counts(cat), ["database_name", "object_id"], "inner").select(
        "database_name", "schema_name", "table_name", "total_rows", "n_partitions"
    )


def tables_without_pk(cat: Catalog) -> DataFrame:
    """Catalog tables that declare no primary key."""
    cons = cat.key_constraints.select(
        "database_name", F.col("parent_object_id").alias("object_id"), "type"
    )
    flags = cons.groupBy("database_name", "object_id").agg(
        F.max(F.when(F.col("type") == "PK", 1).otherwise(0)).alias("has_pk"),
        F.max(F.when(F.col("type") == "UQ", 1).otherwise(0)).alias("has_uq"),
    )
    tables = cat.tables.select("database_name", "object_id", "schema_name", "table_name")
    joined = tables.join(flags, ["database_name", "object_id"], "left").join(
        table_row_counts(cat).select("database_name", "object_id", "total_rows"),
        ["database_name", "object_id"],
        "left",
    )
    return joined.filter(F.coalesce("has_pk", F.lit(0)) == 0).select(
        "database_name",
        "schema_name",
        "table_name",
        (F.coalesce("has_uq", F.lit(0)) == 1).alias("has_unique"),
        "total_rows",
    )


def catalog_inventory(cat: Catalog) -> DataFrame:
    """Per database schema: tables, columns, key columns, PKs and statistics rows."""
    tables = cat.tables.select("database_name", "object_id", "schema_name", "table_name")
    col_counts = cat.columns.groupBy("database_name", "object_id").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(is_key_name("column_name")).alias("n_key_columns"),
    )
    pk_counts = pk_members(cat).groupBy("database_name", "object_id").agg(
        F.count(F.lit(1)).alias("n_pk_members")
    )
    per_table = (
        tables.join(col_counts, ["database_name", "object_id"], "left")
        .join(pk_counts, ["database_name", "object_id"], "left")
        .join(
            table_row_counts(cat).select("database_name", "object_id", "total_rows"),
            ["database_name", "object_id"],
            "left",
        )
    )
    has_pk = cat.key_constraints.filter(F.col("type") == "PK").select(
        "database_name", F.col("parent_object_id").alias("object_id"), F.lit(1).alias("pk_declared")
    ).distinct()
    per_table = per_table.join(has_pk, ["database_name", "object_id"], "left")
    return per_table.groupBy("database_name", "schema_name").agg(
        F.count(F.lit(1)).alias("n_tables"),
        F.coalesce(F.sum("n_columns"), F.lit(0)).cast("bigint").alias("n_columns"),
        F.coalesce(F.sum("n_key_columns"), F.lit(0)).cast("bigint").alias("n_key_columns"),
        F.count_if(F.col("pk_declared") == 1).alias("n_tables_with_pk"),
        F.count_if(F.col("n_pk_members") >= 2).alias("n_composite_pk"),
        F.sum("total_rows").cast("bigint").alias("total_rows"),
    )

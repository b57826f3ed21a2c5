"""Reading the exported warehouse: metadata tables, catalog views, source tables.

A warehouse export is a folder holding one Parquet dataset per table. The
catalog views mirror a SQL Server catalog (tables, columns, key constraints,
index columns and partition statistics); object ids are unique only within a
database, so every catalog join also matches on database_name. Rows that share
a catalog view's key are copies of one another and are collapsed on read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from keyscope.schemas import REGISTRY_SCHEMA

# Catalog table -> exported dataset holding its rows (database, schema, table).
DEFAULT_EXPORTS: dict[tuple[str, str, str], str] = {
    ("fleet_ops", "geo", "sites"): "sites",
    ("fleet_ops", "trips", "trip_history"): "trip_history",
    ("fleet_ops", "billing", "bills"): "bills",
}

# Columns that identify one row of each catalog view.
CATALOG_KEYS: dict[str, list[str]] = {
    "db_tables": ["database_name", "object_id"],
    "db_columns": ["database_name", "object_id", "column_id"],
    "db_key_constraints": ["database_name", "object_id"],
    "db_index_columns": ["database_name", "object_id", "index_id", "index_column_id"],
    "db_partitions": ["database_name", "partition_id"],
}


LOG = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Read one exported dataset; a declared schema skips inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The ingestion registry, read with its declared schema."""
    return read_table(spark, folder, "job_registry", REGISTRY_SCHEMA)


@dataclass(frozen=True)
class Catalog:
    """The five catalog views, each collapsed to one row per key."""

    tables: DataFrame
    columns: DataFrame
    key_constraints: DataFrame
    index_columns: DataFrame
    partitions: DataFrame


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    views = {
        name: read_table(spark, folder, name).dropDuplicates(keys)
        for name, keys in CATALOG_KEYS.items()
    }
    return Catalog(
        tables=views["db_tables"],
        columns=views["db_columns"],
        key_constraints=views["db_key_constraints"],
        index_columns=views["db_index_columns"],
        partitions=views["db_partitions"],
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    manifest: dict[tuple[str, str, str], str] | None = None,
) -> dict[tuple[str, str, str], DataFrame]:
    """Exported source tables keyed by the catalog table they hold.

    An export that cannot be opened is logged and left out, so that a profile
    run goes on and its columns get no distinct count.
    """
    exports = {}
    for t3, name in (DEFAULT_EXPORTS if manifest is None else manifest).items():
        try:
            exports[t3] = read_table(spark, folder, name)
        except PySparkException as error:
            LOG.warning("export %s of %s cannot be read: %s", name, ".".join(t3), error.getCondition() or error)
    return exports

"""Reading a relational source over JDBC.

A table is read in parallel when a numeric partition column and its bounds are
given; a query is pushed down to the source whole. Column names come from the
source's result set. Credentials and the driver class are the caller's options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyscope.sources.warehouse import CATALOG_KEYS, Catalog


def quote_identifier(name: str, open_quote: str = "[", close_quote: str = "]") -> str:
    """Quote an identifier for SQL text, doubling the closing quote inside it."""
    return open_quote + name.replace(close_quote, close_quote * 2) + close_quote


def scan_jdbc(
    spark: SparkSession,
    url: str,
    *,
    table: str | None = None,
    query: str | None = None,
    options: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table or a pushed-down query from a JDBC source.

    Exactly one of ``table`` and ``query`` is given. With ``partition_column``
    and bounds, Spark issues ``num_partitions`` range queries in parallel.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table and query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


# System-view queries that give the catalog views their columns (SQL Server).
CATALOG_QUERIES = {
    "db_tables": (
        "SELECT t.object_id, s.schema_id, s.name AS schema_name, t.name AS table_name, t.create_date "
        "FROM sys.tables t JOIN sys.schemas s ON s.schema_id = t.schema_id"
    ),
    "db_columns": (
        "SELECT c.object_id, c.column_id, c.name AS column_name, ty.name AS type_name, c.is_nullable "
        "FROM sys.columns c JOIN sys.tables t ON t.object_id = c.object_id "
        "JOIN sys.types ty ON ty.user_type_id = c.user_type_id"
    ),
    "db_key_constraints": "SELECT object_id, parent_object_id, name, type, unique_index_id FROM sys.key_constraints",
    "db_index_columns": "SELECT object_id, index_id, index_column_id, column_id, key_ordinal FROM sys.index_columns",
    "db_partitions": "SELECT partition_id, object_id, index_id, partition_number, rows FROM sys.partitions",
}


def read_catalog_jdbc(
    spark: SparkSession,
    urls: dict[str, str],
    options: dict[str, str] | None = None,
    reader=scan_jdbc,
) -> Catalog:
    """The catalog views of several databases read live over JDBC.

    ``urls`` maps each database name to its JDBC URL. Every view is one pushed
    query per database, tagged with ``database_name`` and unioned, so the
    result has the shape of an exported catalog and feeds the same jobs.
    """
    views = {}
    for view, query in CATALOG_QUERIES.items():
        parts = [
            reader(spark, url, query=query, options=options).withColumn("database_name", F.lit(db))
            for db, url in sorted(urls.items())
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        views[view] = out.dropDuplicates(CATALOG_KEYS[view])
    return Catalog(
        tables=views["db_tables"],
        columns=views["db_columns"],
        key_constraints=views["db_key_constraints"],
        index_columns=views["db_index_columns"],
        partitions=views["db_partitions"],
    )

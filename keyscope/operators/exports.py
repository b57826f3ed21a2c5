"""Discovery on exported tables alone, without a registry or a catalog.

``export_profile`` profiles the key columns of any tables, so that the linking
and scoring of ``keyscope.operators.score`` apply to them. ``value_references``
finds references from the values, where names say nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyscope.config import DiscoveryConfig
from keyscope.functions.names import key_name_matches
from keyscope.operators.link import resolve_references
from keyscope.operators.profile import count_table, quoted
from keyscope.operators.score import score_enriched
from keyscope.schemas import PROFILE_SCHEMA, SCORE_COLUMNS
from keyscope.session import cut_lineage, table_concurrency

KEY_SUFFIXES = ("id", "key")
# o_custkey and c_custkey name the same key: one letter stands for the table.
TABLE_PREFIX = "^[a-z]_"


def key_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if any(key_name_matches(c, s) for s in KEY_SUFFIXES)]


def export_profile(
    spark: SparkSession, tables: dict[str, DataFrame], primary_keys: dict[str, tuple[str, ...]], parallelism: int | None = None
) -> DataFrame:
    """Row and distinct counts of every key column of ``tables``, as a profile of one schema.

    Each table is counted by a job of its own; a count that fails gives NULL.
    """

    def one(name: str) -> list[tuple]:
        columns = key_columns(tables[name])
        if not columns:
            return []
        rows, distinct = count_table(tables[name], columns)
        return [("", "", name, c, int(c in primary_keys.get(name, ())), rows, distinct[c], None) for c in columns]

    with ThreadPoolExecutor(max_workers=table_concurrency(spark, parallelism)) as pool:
        found = [row for rows in pool.map(one, tables) for row in rows]
    return spark.createDataFrame(found, PROFILE_SCHEMA)


def export_lookups(profile: DataFrame, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Links, scores and classes of an :func:`export_profile`."""
    cfg = replace(cfg, name_prefix_pattern=TABLE_PREFIX)
    found = score_enriched(resolve_references(profile, cfg.link_scope, cfg.name_prefix_pattern), cfg)
    return found.select(
        "table_name", "column_name", "is_pk", "total_rows", "distinct_values", "table_name_pk", "column_name_pk",
        *(c for c in found.columns if c in SCORE_COLUMNS), "is_lookup_flag", "lookup_class",
    )


def value_references(tables: dict[str, DataFrame], min_containment: float = 0.95) -> DataFrame:
    """Pairs of integer key columns of different tables where the parent holds
    (nearly) all values of the child.

    A parent has no value twice. Every value is reduced to the list of columns
    that hold it, and equal lists are counted together, so columns are paired
    within a few distinct lists and never row by row. A list is as long as
    there are key columns, however large the tables are.
    """
    parts = []
    for name, df in tables.items():
        columns = [c for c in key_columns(df) if isinstance(df.schema[c].dataType, T.IntegralType)]
        if columns:
            cells = [F.struct(F.lit(name).alias("t"), F.lit(c).alias("c"), quoted(c).cast("bigint").alias("value")) for c in columns]
            parts.append(df.select(F.inline(F.array(*cells))).where("value IS NOT NULL"))
    if not parts:
        raise ValueError("no table has an integer key column")
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.union(p)
    per_value = cells.groupBy("value", "t", "c").agg((F.count(F.lit(1)) > 1).alias("repeats"))
    holders = per_value.groupBy("value").agg(F.array_sort(F.collect_list(F.struct("t", "c", "repeats"))).alias("holders"))
    lists = cut_lineage(holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n")))

    columns = lists.select("n", F.inline("holders")).groupBy("t", "c").agg(F.sum("n").alias("distinct"), F.max("repeats").alias("repeats"))
    pairs = lists.select("n", "holders", F.explode("holders").alias("child")).select("n", "child", F.explode("holders").alias("parent"))
    matched = (
        pairs.where("child.t <> parent.t")
        .groupBy("child.t", "child.c", F.col("parent.t").alias("parent_table"), F.col("parent.c").alias("parent_column"))
        .agg(F.sum("n").alias("matched_distinct"))
    )
    parents = columns.where("NOT repeats").select(
        F.col("t").alias("parent_table"), F.col("c").alias("parent_column"), F.col("distinct").alias("parent_distinct")
    )
    return (
        matched.join(columns.select("t", "c", F.col("distinct").alias("child_distinct")), ["t", "c"])
        .join(parents, ["parent_table", "parent_column"])
        .select(
            F.col("t").alias("child_table"),
            F.col("c").alias("child_column"),
            "parent_table",
            "parent_column",
            "child_distinct",
            "matched_distinct",
            (F.col("matched_distinct") / F.col("child_distinct")).alias("containment"),
            (F.col("matched_distinct") / F.col("parent_distinct")).alias("parent_coverage"),
        )
        .where(F.col("containment") >= min_containment)
    )

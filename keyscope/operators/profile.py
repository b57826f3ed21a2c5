"""Profiling key columns: primary-key flag, table row count, exact distinct count.

The catalog part (which columns are keys, which are PK members, how many rows
the statistics report) is a handful of joins over metadata. The data part
counts distinct values of the exported tables: one aggregate per table, so a
table is scanned once for all its key columns (Catalyst expands each row once
per counted column and combines map-side before the shuffle). Very wide tables
are split into groups of columns to bound that expansion.

A count that fails is recorded as NULL and the run goes on: each table is
counted in its own Spark job, and when a table fails its columns are retried
one by one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyscope.functions.names import KEY_NAME_SUFFIX, is_key_name, key_name_matches, strip_space
from keyscope.schemas import K4, PROFILE_COLUMNS, PROFILE_SCHEMA, T3, TRACKED_COUNTS
from keyscope.sources.catalog import catalog_columns, pk_members, table_row_counts
from keyscope.sources.warehouse import Catalog

log = logging.getLogger(__name__)

# At most this many distinct counts share one scan of a table.
MAX_COLUMNS_PER_SCAN = 16


def quoted(name: str):
    """A column reference that takes the name literally (dots, spaces)."""
    return F.col("`" + name.replace("`", "``") + "`")


def key_columns_of(df: DataFrame, suffix: str = KEY_NAME_SUFFIX) -> list[str]:
    """Names of the key-like columns of a DataFrame, in schema order."""
    return [f.name for f in df.schema.fields if key_name_matches(f.name, suffix)]


def _compared(df: DataFrame, name: str, collation: str | None):
    """The column as distinct counting compares it: binary by default, or
    under a collation for strings (e.g. UTF8_LCASE_RTRIM ignores case and
    trailing spaces)."""
    c = quoted(name)
    if collation and isinstance(df.schema[name].dataType, T.StringType):
        return F.collate(c, collation)
    return c


def _chunks(items: list[str], size: int) -> Iterable[list[str]]:
    for i in range(0, len(items), size):
        yield items[i : i + size]


def key_column_stats(
    df: DataFrame, table_name: str, columns: list[str] | None = None
) -> DataFrame:
    """Exact row, NULL and distinct counts per column, one row per column.

    Lazy: the result is part of the caller's plan. Strings compare exactly.
    """
    columns = key_columns_of(df) if columns is None else columns
    schema = "table_name string, column_name string, total_rows bigint, null_rows bigint, distinct_values bigint"
    if not columns:
        return df.sparkSession.createDataFrame([], schema)
    parts = []
    for group in _chunks(columns, MAX_COLUMNS_PER_SCAN):
        aggs = [F.count(F.lit(1)).alias("total")]
        for i, c in enumerate(group):
            aggs.append(F.count_if(quoted(c).isNull()).alias(f"n{i}"))
            aggs.append(F.count_distinct(quoted(c)).alias(f"d{i}"))
        rows = F.array(
            *[
                F.struct(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("total").cast("bigint").alias("total_rows"),
                    F.col(f"n{i}").cast("bigint").alias("null_rows"),
                    F.col(f"d{i}").cast("bigint").alias("distinct_values"),
                )
                for i, c in enumerate(group)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_distincts_isolated(
    df: DataFrame, columns: list[str], collation: str | None = None
) -> dict[str, int | None]:
    """Exact distinct counts, run now; a column whose count fails gives None."""
    result: dict[str, int | None] = {}
    try:
        for group in _chunks(columns, MAX_COLUMNS_PER_SCAN):
            row = df.agg(
                *[F.count_distinct(_compared(df, c, collation)).alias(f"d{i}") for i, c in enumerate(group)]
            ).collect()[0]
            result.update({c: int(row[f"d{i}"]) for i, c in enumerate(group)})
        return result
    except Exception as exc:  # one bad column must not lose the table
        log.warning("distinct count failed for a table, retrying per column: %s", exc)
    for c in columns:
        if c in result:
            continue
        try:
            result[c] = int(df.agg(F.count_distinct(_compared(df, c, collation))).collect()[0][0])
        except Exception as exc:
            log.warning("distinct count failed for column %s: %s", c, exc)
            result[c] = None
    return result


def count_table(
    df: DataFrame, columns: list[str], collation: str | None = None
) -> tuple[int | None, dict[str, int | None]]:
    """Row count and exact distinct counts of one table from one scan, as ``count_and_match`` gives them."""
    return count_and_match(df, columns, [], collation)[:2]


def _row_condition(df: DataFrame, condition: str) -> bool:
    """Whether ``condition`` can be asked of a row of the table."""
    try:
        return bool(df.filter(condition).columns)
    except AnalysisException as exc:
        log.warning("condition %s does not fit its table: %s", condition, exc)
        return False


def count_and_match(
    df: DataFrame, columns: list[str], conditions: list[str], collation: str | None = None
) -> tuple[int | None, dict[str, int | None], dict[str, int | None]]:
    """Row count, exact distinct counts and the rows that meet each SQL condition, from one scan of a table.

    The conditions are counted by the aggregate that counts the distinct values,
    so a task that runs again after a loss counts no row twice. Isolated like
    ``count_distincts_isolated``: when the shared scan fails, every count is
    retried on its own, and what still fails gives None. A condition that does
    not fit the table gives None without a retry.
    """
    matching: dict[str, int | None] = dict.fromkeys(conditions)
    asked = [c for c in matching if _row_condition(df, c)]
    first, rest = columns[:MAX_COLUMNS_PER_SCAN], columns[MAX_COLUMNS_PER_SCAN:]
    try:
        row = df.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(F.expr(c)).alias(f"m{i}") for i, c in enumerate(asked)],
            *[F.count_distinct(_compared(df, c, collation)).alias(f"d{i}") for i, c in enumerate(first)],
        ).collect()[0]
        matching.update({c: int(row[f"m{i}"]) for i, c in enumerate(asked)})
        counts = {c: int(row[f"d{i}"]) for i, c in enumerate(first)}
        if rest:
            counts.update(count_distincts_isolated(df, rest, collation))
        return int(row["n"]), counts, matching
    except Exception as exc:  # fall back to one count at a time
        log.warning("shared count failed for a table, retrying one by one: %s", exc)

    def count(rows: DataFrame) -> int | None:
        try:
            return rows.count()
        except Exception as exc:
            log.warning("row count failed: %s", exc)
            return None

    matching.update({c: count(df.filter(c)) for c in asked})
    return count(df), count_distincts_isolated(df, columns, collation), matching


def worklist_key_columns(worklist: DataFrame, cat: Catalog, suffix: str = KEY_NAME_SUFFIX) -> DataFrame:
    """Key-like columns of the worklist tables with is_pk and statistics rows.

    Worklist names match the catalog exactly; unknown tables drop out.
    """
    tables = cat.tables.join(worklist.select(*T3).distinct(), T3, "left_semi")
    cols = catalog_columns(cat).join(
        tables.select("database_name", "object_id"), ["database_name", "object_id"], "left_semi"
    )
    keys = cols.filter(is_key_name("column_name", suffix))
    members = (
        pk_members(cat)
        .select("database_name", "object_id", "column_id")
        .distinct()
        .withColumn("pk_member", F.lit(1))
    )
    rows = table_row_counts(cat).select("database_name", "object_id", "total_rows")
    return (
        keys.join(members, ["database_name", "object_id", "column_id"], "left")
        .join(rows, ["database_name", "object_id"], "left")
        .select(
            *K4,
            F.when(F.col("pk_member") == 1, 1).otherwise(0).cast("bigint").alias("is_pk"),
            F.col("total_rows").cast("bigint"),
        )
    )


DISTINCT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in K4]
    + [T.StructField("distinct_values", T.LongType())]
)


def count_tables(
    exports: dict[tuple[str, str, str], DataFrame],
    by_table: dict[tuple[str, str, str], list[str]],
    parallelism: int = 4,
    collation: str | None = None,
) -> list[tuple]:
    """Count the requested columns of each table; absent columns give None."""

    def one(item):
        t3, cols = item
        df = exports[t3]
        present = [c for c in dict.fromkeys(cols) if c in df.columns]
        counts = count_distincts_isolated(df, present, collation) if present else {}
        return [(*t3, c, counts.get(c)) for c in dict.fromkeys(cols)]

    items = sorted(by_table.items())
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(items)))) as pool:
        return [row for rows in pool.map(one, items) for row in rows]


def conform_profile(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns to the profile's names and keep them in order.

    Missing profile columns are added as NULLs, so a source that lacks, say,
    ``load_ts`` still yields the eight-column profile.
    """
    renamed = df.withColumnsRenamed(renames or {})
    have = set(renamed.columns)
    return renamed.select(
        *[
            F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
            for f in PROFILE_SCHEMA.fields
        ]
    )


def coerce_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts as nullable 64-bit integers; text that is not a whole decimal
    number becomes NULL ('7.0' gives 7; '7.5', '7,000' and '7e3' give NULL)."""
    whole = r"^([+-]?[0-9]+)(\.0*)?$"
    return df.withColumns({c: F.regexp_extract(strip_space(c), whole, 1).try_cast("bigint") for c in columns})


# Columns of a delivered profile batch, and what the profile calls them.
LOAD_NAMES = {
    "source_db": "database_name",
    "source_schema": "schema_name",
    "source_table": "table_name",
    "source_column": "column_name",
    "loaded_at": "load_ts",
}


def conform_loads(loads: DataFrame) -> DataFrame:
    """Delivered profile rows under the profile's names, with counts as numbers."""
    return conform_profile(coerce_counts(loads, TRACKED_COUNTS), LOAD_NAMES)


def latest_loads(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of each key's latest load: the keys with one set of counts, and the rows
    of those with several. Equal rows count once."""
    rows = rows.select(*PROFILE_COLUMNS).distinct()
    per_load = rows.groupBy(*K4, "load_ts").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct(*TRACKED_COUNTS)).alias("counts"))
    last = per_load.groupBy(*K4).agg(F.max(F.struct("load_ts", "n", "counts")).alias("last"))
    settled = last.where("last.n = 1").select(*K4, "last.counts.*", "last.load_ts").select(*PROFILE_COLUMNS)
    conflicts = rows.join(last.where("last.n > 1").select(*K4, "last.load_ts"), [*K4, "load_ts"], "left_semi")
    return settled, conflicts


def union_profiles(parts: list[DataFrame], spark: SparkSession | None = None) -> DataFrame:
    """Union-all by name of profile batches; no batches gives an empty profile."""
    if not parts:
        if spark is None:
            raise ValueError("an empty union needs a session")
        return spark.createDataFrame([], PROFILE_SCHEMA)
    out = parts[0].select(*PROFILE_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*PROFILE_COLUMNS))
    return out


def assemble_profile(keys: DataFrame, counts: DataFrame, load_ts) -> DataFrame:
    """Attach distinct counts and the run timestamp to the catalog key rows."""
    return keys.join(counts, K4, "left").select(
        *K4,
        "is_pk",
        "total_rows",
        F.col("distinct_values").cast("bigint"),
        F.lit(load_ts).cast("timestamp").alias("load_ts"),
    ).select(*PROFILE_COLUMNS)

"""Data checks over the exported source tables.

These read the large tables, so each is shaped for the shuffle it needs:

* every grouping on a key value is combined map-side first, so a value that
  holds a third of a column costs one row per map task, not a third of the
  shuffle;
* joins between two columns are joins between their *distinct* values (with
  row counts), so neither side is skewed and nothing is broadcast that grows
  with the data;
* counts for several columns share one scan through a single aggregate; only
  per-column results (one row per column) are ever broadcast.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyscope.operators.profile import MAX_COLUMNS_PER_SCAN, key_column_stats, key_columns_of, quoted

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# -- value counts, top-k and skew ------------------------------------------------


def _typed_slots(df: DataFrame, name: str):
    """The column split into a long, a string and a boolean slot (one is set)."""
    dtype = df.schema[name].dataType
    c = quoted(name)
    null_long, null_str, null_bool = (F.lit(None).cast(t) for t in ("bigint", "string", "boolean"))
    if isinstance(dtype, INTEGRAL):
        return c.cast("bigint"), null_str, null_bool
    if isinstance(dtype, T.BooleanType):
        return null_long, null_str, c
    return null_long, c.cast("string"), null_bool


def key_value_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Rows per non-NULL value of every key column, in one scan.

    Output: table_name, column_name, v_long, v_str, v_bool (one set, in the
    column's own type for ordering), value (its text) and rows.
    """
    columns = key_columns_of(df) if columns is None else columns
    slots = []
    for c in columns:
        v_long, v_str, v_bool = _typed_slots(df, c)
        slots.append(
            F.struct(
                F.lit(c).alias("column_name"),
                v_long.alias("v_long"),
                v_str.alias("v_str"),
                v_bool.alias("v_bool"),
            )
        )
    value = F.coalesce(F.col("v_long").cast("string"), F.col("v_str"), F.col("v_bool").cast("string"))
    long_form = (
        df.select(F.inline(F.array(*slots)))
        .filter(F.col("v_long").isNotNull() | F.col("v_str").isNotNull() | F.col("v_bool").isNotNull())
        .withColumn("value", value)
    )
    counted = long_form.groupBy("column_name", "v_long", "v_str", "v_bool", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.select(F.lit(table_name).alias("table_name"), "column_name", "v_long", "v_str", "v_bool", "value", "rows")


def key_value_top_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent values per column; ties by value in its own type.

    The rank filter lets Spark keep only the top k per column in every map
    task before the shuffle, so a column with billions of values sends k rows
    per task.
    """
    w = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("rows").desc(), F.col("v_long").asc(), F.col("v_str").asc(), F.col("v_bool").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("table_name", "column_name", F.col("rank").cast("bigint"), "value", "rows")
    )


def non_null_rows(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, non_null_rows): one aggregate, one scan."""
    columns = key_columns_of(df) if columns is None else columns
    agg = df.agg(*[F.count(quoted(c)).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("non_null_rows"))
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(rows))


def key_skew_report(counts: DataFrame, totals: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Values holding at least ``threshold`` of their column's non-NULL rows,
    from full value counts. ``totals`` has one row per column (bounded)."""
    j = counts.join(F.broadcast(totals), ["table_name", "column_name"])
    share = F.col("rows").cast("double") / F.col("non_null_rows").cast("double")
    return j.filter(F.col("rows") >= F.lit(threshold) * F.col("non_null_rows")).select(
        "table_name", "column_name", "value", "rows", share.alias("share")
    )


# -- references between columns -------------------------------------------------


def _child_values(child: DataFrame, column: str) -> DataFrame:
    return child.filter(quoted(column).isNotNull()).groupBy(quoted(column).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _parent_values(parent: DataFrame, column: str) -> DataFrame:
    return parent.filter(quoted(column).isNotNull()).select(quoted(column).alias("value")).distinct().withColumn(
        "in_parent", F.lit(True)
    )


def fk_containment(pairs: list[tuple[str, str, str, str]], tables: dict[str, DataFrame]) -> DataFrame:
    """Per (child table, child column, parent table, parent column): distinct
    child values, those found in the parent, their share, and orphan rows."""
    parts = []
    for ct, cc, pt, pc in pairs:
        j = _child_values(tables[ct], cc).join(_parent_values(tables[pt], pc), "value", "left")
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("child_distinct"),
                F.count_if(F.col("in_parent").isNotNull()).alias("matched_distinct"),
                F.coalesce(F.sum(F.when(F.col("in_parent").isNull(), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            ).select(
                F.lit(ct).alias("child_table"),
                F.lit(cc).alias("child_column"),
                F.lit(pt).alias("parent_table"),
                F.lit(pc).alias("parent_column"),
                F.col("child_distinct").cast("bigint"),
                F.col("matched_distinct").cast("bigint"),
                F.when(
                    F.col("child_distinct") > 0,
                    F.col("matched_distinct").cast("double") / F.col("child_distinct").cast("double"),
                ).alias("containment"),
                F.col("orphan_rows").cast("bigint"),
            )
        )
    return _union(parts)


def orphan_fk_values(pairs: list[tuple[str, str, str, str]], tables: dict[str, DataFrame]) -> DataFrame:
    """Each non-NULL child value missing from the parent, with its row count."""
    parts = []
    for ct, cc, pt, pc in pairs:
        missing = _child_values(tables[ct], cc).join(_parent_values(tables[pt], pc), "value", "left_anti")
        parts.append(
            missing.select(
                F.lit(ct).alias("child_table"),
                F.lit(cc).alias("child_column"),
                F.lit(pt).alias("parent_table"),
                F.lit(pc).alias("parent_column"),
                F.col("value").cast("bigint").alias("value"),
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    return _union(parts)


def shared_key_names(tables: dict[str, DataFrame]) -> list[tuple[str, str, str, str]]:
    """Pairs of (table, column) in different tables whose key column names are
    equal once lower-cased, tables ordered by name (schema metadata only)."""
    pairs = []
    names = sorted(tables)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            for ca in key_columns_of(tables[a]):
                for cb in key_columns_of(tables[b]):
                    if ca.lower() == cb.lower():
                        pairs.append((a, ca, b, cb))
    return pairs


def key_value_overlap(tables: dict[str, DataFrame], pairs: list[tuple[str, str, str, str]] | None = None) -> DataFrame:
    """Value overlap of same-named key columns of different tables.

    Per pair: distinct non-NULL values on each side, values in common, the
    share of each side found in the other, and the Jaccard index. Each side is
    reduced to its distinct values (combined map-side) before the full outer
    join, so a hot value meets one row on each side.
    """
    pairs = shared_key_names(tables) if pairs is None else pairs
    if not pairs:
        schema = ("table_a string, column_a string, table_b string, column_b string, distinct_a bigint, "
                  "distinct_b bigint, common bigint, a_in_b double, b_in_a double, jaccard double")
        return next(iter(tables.values())).sparkSession.createDataFrame([], schema)
    parts = []
    for ta, ca, tb, cb in pairs:
        a = tables[ta].filter(quoted(ca).isNotNull()).select(quoted(ca).cast("string").alias("v")).distinct().withColumn("in_a", F.lit(True))
        b = tables[tb].filter(quoted(cb).isNotNull()).select(quoted(cb).cast("string").alias("v")).distinct().withColumn("in_b", F.lit(True))
        j = a.join(b, "v", "full_outer").agg(
            F.count_if(F.col("in_a").isNotNull()).alias("distinct_a"),
            F.count_if(F.col("in_b").isNotNull()).alias("distinct_b"),
            F.count_if(F.col("in_a").isNotNull() & F.col("in_b").isNotNull()).alias("common"),
            F.count(F.lit(1)).alias("union_size"),
        )
        parts.append(
            j.select(
                F.lit(ta).alias("table_a"),
                F.lit(ca).alias("column_a"),
                F.lit(tb).alias("table_b"),
                F.lit(cb).alias("column_b"),
                F.col("distinct_a").cast("bigint"),
                F.col("distinct_b").cast("bigint"),
                F.col("common").cast("bigint"),
                F.try_divide(F.col("common").cast("double"), F.col("distinct_a").cast("double")).alias("a_in_b"),
                F.try_divide(F.col("common").cast("double"), F.col("distinct_b").cast("double")).alias("b_in_a"),
                F.try_divide(F.col("common").cast("double"), F.col("union_size").cast("double")).alias("jaccard"),
            )
        )
    return _union(parts)


# -- dependencies and keys within a table ---------------------------------------


def _common_value(df: DataFrame, columns: list[str]):
    """Values of several columns in one type: bigint when all are integers,
    otherwise their text."""
    if all(isinstance(df.schema[c].dataType, INTEGRAL) for c in columns):
        return lambda c: quoted(c).cast("bigint")
    return lambda c: quoted(c).cast("string")


def key_functional_dependencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each ordered pair (A, B): distinct A values and those seen with two
    or more B values, over rows where both are set.

    One scan: each unordered pair's distinct (a, b) set is built once (combined
    map-side, so a hot value costs one row per task) and serves both
    directions.
    """
    value = _common_value(df, columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1 :]]
    slots = F.array(
        *[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), value(a).alias("a"), value(b).alias("b"))
            for a, b in pairs
        ]
    )
    distinct_pairs = (
        df.select(F.inline(slots)).filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct()
    )
    forward = distinct_pairs.select(F.col("x").alias("determinant"), F.col("y").alias("dependent"), F.col("a").alias("v"))
    backward = distinct_pairs.select(F.col("y").alias("determinant"), F.col("x").alias("dependent"), F.col("b").alias("v"))
    per_value = forward.unionByName(backward).groupBy("determinant", "dependent", "v").agg(
        F.count(F.lit(1)).alias("nb")
    )
    out = per_value.groupBy("determinant", "dependent").agg(
        F.count(F.lit(1)).alias("determinant_values"),
        F.count_if(F.col("nb") >= 2).alias("violating_values"),
    )
    return out.select(
        "determinant",
        "dependent",
        F.col("determinant_values").cast("bigint"),
        F.col("violating_values").cast("bigint"),
        (F.col("violating_values") == 0).alias("holds"),
    )


def composite_key_check(df: DataFrame, table_name: str, unique_columns: set[str] | None = None) -> DataFrame:
    """Every unordered pair of key columns tested as a two-column key.

    A pair containing a column already unique among its non-NULL rows is
    unique too, so only the other pairs need a distinct count.
    """
    cols = sorted(key_columns_of(df))
    unique_columns = unique_columns or set()
    pairs = list(combinations(cols, 2))
    if not pairs:
        schema = "table_name string, col_a string, col_b string, rows_considered bigint, distinct_pairs bigint, is_unique boolean"
        return df.sparkSession.createDataFrame([], schema)
    parts = []
    for start in range(0, len(pairs), MAX_COLUMNS_PER_SCAN):
        group = pairs[start : start + MAX_COLUMNS_PER_SCAN]
        aggs = []
        for i, (a, b) in enumerate(group):
            both = quoted(a).isNotNull() & quoted(b).isNotNull()
            aggs.append(F.count_if(both).alias(f"r{i}"))
            if a in unique_columns or b in unique_columns:
                aggs.append(F.count_if(both).alias(f"d{i}"))
            else:
                # counts (a, b) tuples with both set, as plain columns
                aggs.append(F.count_distinct(quoted(a), quoted(b)).alias(f"d{i}"))
        rows = F.array(
            *[
                F.struct(
                    F.lit(a).alias("col_a"),
                    F.lit(b).alias("col_b"),
                    F.col(f"r{i}").cast("bigint").alias("rows_considered"),
                    F.col(f"d{i}").cast("bigint").alias("distinct_pairs"),
                )
                for i, (a, b) in enumerate(group)
            ]
        )
        parts.append(df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(rows)))
    out = _union(parts)
    return out.withColumn(
        "is_unique", (F.col("rows_considered") == F.col("distinct_pairs")) & (F.col("rows_considered") > 0)
    )


def unique_key_columns(stats_rows) -> set[str]:
    """Columns unique among their non-NULL rows, from key_column_stats rows."""
    return {
        r["column_name"]
        for r in stats_rows
        if r["distinct_values"] is not None and r["distinct_values"] == r["total_rows"] - r["null_rows"]
    }


def declared_pk_uniqueness(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows, NULLs, distinct and duplicated values of declared PK columns."""
    parts = []
    for c in columns:
        # one group per value, the NULL group included, combined map-side
        per_value = df.groupBy(quoted(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        set_ = F.col("v").isNotNull()
        summary = per_value.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.coalesce(F.sum(F.when(~set_, F.col("n"))), F.lit(0)).alias("null_rows"),
            F.count_if(set_).alias("distinct_values"),
            F.count_if(set_ & (F.col("n") >= 2)).alias("duplicated_values"),
        )
        parts.append(
            summary.select(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("total_rows").cast("bigint"),
                F.col("null_rows").cast("bigint"),
                F.col("distinct_values").cast("bigint"),
                F.col("duplicated_values").cast("bigint"),
                ((F.col("null_rows") == 0) & (F.col("distinct_values") == F.col("total_rows"))).alias("is_unique"),
            )
        )
    return _union(parts)


# -- single-table checks ---------------------------------------------------------


def case_insensitive_collisions(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Keys held by two or more rows once case is folded, with the rows' ids.

    Counts are combined map-side first; only colliding keys are gathered.
    """
    keyed = df.filter(quoted(key).isNotNull()).select(
        F.lower(quoted(key)).alias("uuid"), quoted(key).alias("spelling"), quoted(id_column).alias("id")
    )
    hot = keyed.groupBy("uuid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2).select("uuid")
    return (
        keyed.join(hot, "uuid", "left_semi")
        .groupBy("uuid")
        .agg(
            F.count(F.lit(1)).alias("n_bills"),
            F.count_distinct("spelling").alias("n_spellings"),
            F.array_sort(F.collect_list("id")).alias("bill_ids"),
        )
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_flag(event_ts, ingest_ts, seconds: int = 3600):
    return (F.unix_micros(ingest_ts) - F.unix_micros(event_ts)) > F.lit(seconds * 1_000_000)


def monthly_key_activity(history: DataFrame) -> DataFrame:
    """Per UTC month of event time: rows, distinct ids, trips, orders, sites, late rows."""
    month = F.trunc(utc_date(F.col("event_ts")), "month")
    return history.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("history_id").alias("distinct_history_ids"),
        F.count_distinct("trip_id").alias("distinct_trips"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("site_id").alias("distinct_sites"),
        F.count_if(late_flag(F.col("event_ts"), F.col("ingest_ts"))).alias("late_rows"),
    )


def dedupe_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with its number of copies."""
    return df.groupBy(*[quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))


# Copies of one row generated by a single task before the rest move on.
COPIES_PER_TASK = 100_000


def extra_copies(deduped: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """The copies beyond the first of every repeated row, one row each.

    A row repeated millions of times is first split into chunks of
    ``copies_per_task`` copies, and the chunks are spread over tasks before
    they are expanded, so no single task writes a hot group alone.
    """
    cols = [c for c in deduped.columns if c != "copies"]
    step = F.lit(copies_per_task)
    repeated = deduped.filter(F.col("copies") > 1)
    chunks = repeated.select(
        *[quoted(c) for c in cols],
        "copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 2) / step).cast("int"))).alias("chunk"),
    ).repartition("chunk", *[quoted(c) for c in cols])
    first = F.col("chunk") * step + 2
    last = F.least(F.col("copies"), F.col("chunk") * step + step + 1)
    return chunks.select(*[quoted(c) for c in cols], F.explode(F.sequence(first, last)).alias("copy_number"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "case_insensitive_collisions",
    "composite_key_check",
    "declared_pk_uniqueness",
    "dedupe_exact",
    "extra_copies",
    "fk_containment",
    "key_column_stats",
    "key_functional_dependencies",
    "key_skew_report",
    "key_value_counts",
    "key_value_top_k",
    "monthly_key_activity",
    "non_null_rows",
    "orphan_fk_values",
    "unique_key_columns",
]

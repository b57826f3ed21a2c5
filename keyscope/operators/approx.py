"""Approximate column summaries: distinct counts, heavy hitters, containment.

* Distinct counts use Spark's HyperLogLog sketch aggregate (Apache
  DataSketches, 2^14 buckets, about 0.8% standard error), merged map-side:
  one small binary sketch per column and task crosses the shuffle.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), one per
  column and task, merged into one. With the default 2,000 counters a share is
  known to within 0.0005 and memory per task is bounded.
* Containment of a child column in a parent column uses coordinated hash
  samples: both columns keep the distinct values whose hash falls below the
  same cut, so a sampled child value is present in the parent exactly when it
  is present in the parent's sample. The cut is chosen from the child's HLL
  estimate to keep about ``sample_size`` child values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.operators.profile import key_columns_of, quoted

# log2 of the HLL sketch's bucket count: 14 gives about 0.8% standard error.
HLL_LG_BUCKETS = 14
# The frequent-items sketch errs by at most 3.5 / (4/3 of the items it tracks) of all
# rows, so three items for each counter keep the error below one part in ``counters``.
TRACKED_PER_COUNTER = 3


def hll_distinct(col) -> F.Column:
    """Estimated distinct non-NULL values; sketches take integers and strings,
    so other types are counted through their text."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_BUCKETS)).cast("double")


def _sketchable(df: DataFrame, name: str):
    kind = df.schema[name].dataType.typeName()
    return quoted(name) if kind in ("integer", "long", "string", "binary") else quoted(name).cast("string")


def approx_distinct_counts(df: DataFrame, table_name: str, columns: list[str] | None = None) -> DataFrame:
    """Exact row count and HLL distinct estimate per key column, one scan."""
    columns = key_columns_of(df) if columns is None else columns
    aggs = [F.count(F.lit(1)).alias("total")] + [
        hll_distinct(_sketchable(df, c)).alias(f"a{i}") for i, c in enumerate(columns)
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("total").cast("bigint").alias("total_rows"),
                F.col(f"a{i}").cast("double").alias("approx_distinct"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(rows))


def approx_heavy_hitters(
    df: DataFrame, table_name: str, min_share: float = 0.01, counters: int = 2000, columns: list[str] | None = None
) -> DataFrame:
    """Values with at least ``min_share`` of a column's non-NULL rows, one scan.

    Every such value is reported; nothing below min_share - 1/(counters+1) is.
    ``share`` is at most 1/(counters+1) above the exact one and never below it.
    """
    columns = key_columns_of(df) if columns is None else columns
    typed = df.select(*[_countable(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
    items = TRACKED_PER_COUNTER * (counters + 1)
    aggs = []
    for i in range(len(columns)):
        aggs.append(F.count(f"c{i}").alias(f"n{i}"))
        aggs.append(F.expr(f"approx_top_k(c{i}, {items}, {items}) FILTER (WHERE c{i} IS NOT NULL)").alias(f"top{i}"))
    found = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.transform(
                    f"top{i}", lambda t: F.struct(t["item"].cast("string").alias("value"), t["count"].alias("cnt"))
                ).alias("top"),
            )
            for i, c in enumerate(columns)
        ]
    )
    share = F.col("cnt").cast("double") / F.col("n").cast("double")
    return (
        typed.agg(*aggs)
        .select(F.inline(found))
        .select("column_name", "n", F.inline("top"))
        .filter(share >= F.lit(min_share))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", share.alias("share"))
    )


def _countable(df: DataFrame, name: str):
    kind = df.schema[name].dataType.typeName()
    return quoted(name) if kind in ("integer", "long", "short", "byte", "string", "boolean") else quoted(name).cast("string")


def _unit_hash(col) -> F.Column:
    """A uniform number in [0, 1) from the value's text, equal for equal text."""
    return F.shiftrightunsigned(F.xxhash64(col.cast("string")), 11).cast("double") / F.lit(float(2**53))


def approx_containment(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    names: tuple[str, str, str, str],
    sample_size: int = 20_000,
) -> DataFrame:
    """Estimated distinct child values and the share of them in the parent."""
    c = quoted(child_column)
    p = quoted(parent_column)
    est = child.agg(hll_distinct(_sketchable(child, child_column)).alias("d")).collect()[0]["d"]
    rate = 1.0 if not est else min(1.0, sample_size / float(est))
    cs = (
        child.filter(c.isNotNull())
        .select(c.cast("string").alias("v"))
        .filter(_unit_hash(F.col("v")) < F.lit(rate))
        .distinct()
    )
    ps = (
        parent.filter(p.isNotNull())
        .select(p.cast("string").alias("v"))
        .filter(_unit_hash(F.col("v")) < F.lit(rate))
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    summary = cs.join(ps, "v", "left").agg(
        F.count(F.lit(1)).alias("sampled"), F.count_if(F.col("hit").isNotNull()).alias("found")
    )
    ct, cc, pt, pc = names
    return summary.select(
        F.lit(ct).alias("child_table"),
        F.lit(cc).alias("child_column"),
        F.lit(pt).alias("parent_table"),
        F.lit(pc).alias("parent_column"),
        # with every value sampled the sample is the exact distinct set
        (F.col("sampled").cast("double") if rate >= 1.0 else F.lit(float(est))).alias("child_distinct"),
        F.when(F.col("sampled") > 0, F.col("found").cast("double") / F.col("sampled").cast("double")).alias(
            "containment"
        ),
    )

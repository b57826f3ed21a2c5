"""Key ranges of similar size, to read a large table in parallel."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyscope.operators.profile import quoted

#: Pieces that ranges are put together from, per range.
PIECES = 16
RANGES = "table_name string, column_name string, range_no bigint, lower_bound bigint, upper_bound bigint, row_count bigint"


def balanced_ranges(df: DataFrame, table_name: str, column: str, n: int = 16) -> DataFrame:
    """At most ``n`` ranges of an integer column with their exact row counts, and range 0 for NULL.

    A range with two or more values holds at most 2 / n of the rows; a value
    with more rows than that has a range of its own. The first range has no
    lower and the last no upper bound, so that new values also fall into one.
    A table without values has one range for all of them.
    """
    values = df.select(quoted(column).cast("bigint").alias("value"))
    steps = [i / (PIECES * n) for i in range(1, PIECES * n)]
    quantiles = values.agg(F.percentile_approx("value", steps, 100 * PIECES * n)).first()[0] or []
    # the value that a quantile falls on gets a piece of its own, as it may have many rows
    cuts = sorted({x for q in quantiles for x in (q, q + 1) if x < 1 << 63})
    piece = F.when(F.col("value").isNotNull(), F.size(F.filter(F.lit(cuts) if cuts else F.array(), lambda cut: cut <= F.col("value"))))
    per_value = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    rows = dict(per_value.groupBy(piece.alias("piece")).agg(F.sum("n")).collect())  # one row per piece
    nulls = rows.pop(None, 0)
    found, start, size = [], 0, 0
    total = sum(rows.values())
    for k in range(len(cuts) + 1):
        own = rows.get(k, 0)
        if size and own and (n * size >= total or n * (size + own) > 2 * total):
            found.append((start, size))
            start, size = k, 0
        size += own
    found.append((start, size))
    bounds = [None, *[cuts[start - 1] for start, _ in found[1:]], None]
    ranges = [(table_name, column, i + 1, low, high, size) for i, ((low, high), (_, size)) in enumerate(zip(pairwise(bounds), found, strict=True))]
    return df.sparkSession.createDataFrame([(table_name, column, 0, None, None, nulls), *ranges], RANGES)


def range_predicates(ranges: DataFrame, column: str) -> list[str]:
    """One SQL condition per range, for ``spark.read.jdbc(predicates=...)``; every row meets exactly one. ``column`` is quoted for the source."""
    found = []
    for r in ranges.orderBy("range_no").collect():
        bounds = [f"{column} >= {r.lower_bound}"] * (r.lower_bound is not None) + [f"{column} < {r.upper_bound}"] * (r.upper_bound is not None)
        found.append(" AND ".join(bounds) or f"{column} IS {'NOT ' * (r.range_no > 0)}NULL")
    return found

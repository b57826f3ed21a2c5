"""Keys that tables don't declare: column sets that identify a row, and references made by several columns together.

Both are found level by level, from single columns to larger sets. A set is
only counted if nothing smaller has settled it. Estimates over all rows rule
out what is clearly none; what is returned has been counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyscope.operators.exports import key_columns
from keyscope.operators.profile import MAX_COLUMNS_PER_SCAN, quoted
from keyscope.session import new_run_dir, table_concurrency
from keyscope.sinks.tables import write_dataset

#: A sketch rules a column set out if it finds less than this share of the rows that a key must tell apart.
CLEARLY_FEWER = 0.8
#: Rows that a task groups at a time, and the part (one in so many values) of a larger table that is grouped first.
ROWS_PER_TASK, FIRST_PART = 1_000_000, 64
#: Values compared, at least, to estimate which share of a column's values another column holds; if there are fewer, all are.
COMPARED = 4096
#: A share so much below the wanted one rules a link out. By chance that happens to one true link in 10^35.
CLEARLY_LESS = 0.1


def minimal_keys(df: DataFrame) -> list[tuple[str, ...]]:
    """The smallest column sets in whose values no two different rows agree, the first being the one to propose.

    Columns without a NULL count that are integers, or text named like a key.
    Rows that are equal in all columns count once. A table without rows has no key.
    """
    candidates = [c for c in df.columns if isinstance(df.schema[c].dataType, T.IntegralType)]
    candidates += [c for c in key_columns(df) if isinstance(df.schema[c].dataType, T.StringType)]
    candidates.sort(key=df.columns.index)
    if not candidates:
        return []
    nulls = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(quoted(c)).alias(f"c{i}") for i, c in enumerate(candidates)]).first()
    candidates = [c for i, c in enumerate(candidates) if nulls[f"c{i}"] == nulls["n"]]
    if not nulls["n"] or not candidates:
        return []
    # a hash stands for the other columns; it only ever tells rows apart that agree in the candidates
    others = [c for c in df.columns if c not in candidates]
    rest = F.xxhash64(*[quoted(c).isNull() for c in others], *[_hashable(df, c) for c in others]) if others else F.lit(0)
    values = [quoted(c).alias(f"k{i}") for i, c in enumerate(candidates)]
    rows = write_dataset(df.select(*values, rest.alias("rest")).distinct(), new_run_dir(df.sparkSession, "table_keys"))
    n = rows.count()

    def unique(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        """Those of the sets that are keys."""
        left = []
        for start in range(0, len(sets), MAX_COLUMNS_PER_SCAN):
            group = sets[start : start + MAX_COLUMNS_PER_SCAN]
            near = rows.agg(*[F.approx_count_distinct(F.xxhash64(*[f"k{i}" for i in s]), 0.02) for s in group]).first()
            left += [s for s, found in zip(group, near, strict=True) if found >= CLEARLY_FEWER * n]
        return _without_repeats(rows, n, left)

    found = unique([(i,) for i in range(len(candidates))])
    open_ = [i for i in range(len(candidates)) if (i,) not in found]
    size = 2
    if len(open_) > 1 and unique([tuple(open_)]):  # if all others together are no key, no set of them is
        while size <= len(open_):
            found += unique([s for s in combinations(open_, size) if not any(set(k) <= set(s) for k in found)])
            size += 1
    return [tuple(candidates[i] for i in s) for s in sorted(found, key=lambda s: (len(s), s))]


def _without_repeats(rows: DataFrame, n: int, sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets of columns in whose values no two of the ``n`` rows agree.

    Each set is grouped by itself, in parts of bounded size: counted in one
    pass, a task would hold every row once per set. In large tables a part of
    the values is looked at first, as one repeated value settles a set.
    """
    for part in (FIRST_PART, 1) if n > ROWS_PER_TASK else (1,):
        most = []
        for at, s in enumerate(sets):
            columns = [F.col(f"k{i}") for i in s]
            some = rows.select(*columns).where(F.pmod(F.xxhash64(*columns), F.lit(part)) == 0)
            # two parts at least: Spark would group the single parts of all sets in one task
            some = some.repartition(n // part // ROWS_PER_TASK + 2, *columns).groupBy(*columns).count()
            most.append(some.agg(F.lit(at).alias("at"), F.max("count").alias("most")))
        repeated = {r["at"] for r in reduce(DataFrame.union, most).where("most > 1").collect()} if most else set()
        sets = [s for at, s in enumerate(sets) if at not in repeated]
    return sets


def _hashable(df: DataFrame, column: str):
    """Nested values as text, in which missing entries keep their place."""
    nested = isinstance(df.schema[column].dataType, T.ArrayType | T.StructType | T.MapType)
    return F.to_json(F.struct(quoted(column)), {"ignoreNullFields": "false"}) if nested else quoted(column)


def table_keys(spark: SparkSession, tables: dict[str, DataFrame], parallelism: int | None = None) -> DataFrame:
    """One row per table and minimal key, and which of them to propose: the shortest, then the one with the earliest columns."""
    with ThreadPoolExecutor(max_workers=table_concurrency(spark, parallelism)) as pool:
        found = zip(tables, pool.map(minimal_keys, tables.values()), strict=True)
        rows = [(name, ",".join(key), len(key), i == 0) for name, keys in found for i, key in enumerate(keys)]
    return spark.createDataFrame(rows, "table_name string, key_columns string, n_columns bigint, is_proposed boolean")


Tuple = tuple[str, tuple[str, ...]]  # a table and some of its columns, in order
Link = tuple[Tuple, Tuple]  # a child's columns and the parent's, in the order of the pairs


def _cells(tables: dict[str, DataFrame], tuples: Iterable[Tuple], cell: Callable[[Tuple], Column], value: str) -> DataFrame | None:
    """``t``, the place of a tuple among ``tuples``, and its ``value`` in each row that has one."""
    parts, numbered = [], list(enumerate(tuples))
    for name, df in tables.items():
        own = [(i, t) for i, t in numbered if t[0] == name]
        for start in range(0, len(own), MAX_COLUMNS_PER_SCAN):
            cells = [F.struct(F.lit(i).alias("t"), cell(t).alias(value)) for i, t in own[start : start + MAX_COLUMNS_PER_SCAN]]
            parts.append(df.select(F.inline(F.array(*cells))).where(F.col(value).isNotNull()))
    return reduce(DataFrame.union, parts) if parts else None


def _complete(t: Tuple, value: Callable[..., Column]) -> Column:
    """``value`` of the tuple's columns, or NULL if one of them is."""
    columns = [quoted(c).cast("bigint") for c in t[1]]
    return F.when(reduce(Column.__and__, [c.isNotNull() for c in columns]), value(*columns))


def _possible(tables: dict[str, DataFrame], links: set[Link], least: float, sizes: dict[Tuple, float]) -> set[Link]:
    """The links without those whose parent clearly holds less than ``least`` of the child's distinct values.

    Of each child's values those are looked up in the parent whose hash ends in
    so many zeros that some thousands are left. ``sizes`` gets the estimated
    number of distinct values of each tuple.
    """
    tuples = sorted({t for link in links for t in link})
    if not tuples:
        return set()
    hashes = _cells(tables, tuples, lambda t: _complete(t, F.xxhash64), "hash")
    for r in hashes.groupBy("t").agg(F.hll_sketch_estimate(F.hll_sketch_agg("hash", F.lit(12))).alias("n")).collect():
        sizes[tuples[r.t]] = r.n
    links = {(c, p) for c, p in links if c in sizes and sizes.get(p, 0) >= CLEARLY_FEWER * least * sizes[c]}
    step = {c: 1 << max(0, int(sizes[c] / COMPARED).bit_length() - 1) for c, _ in links}
    steps: dict[Tuple, int] = {}
    for child, parent in links:
        steps[parent] = min(step[child], steps.get(parent, step[child]))

    def every(step: dict[Tuple, int]) -> Callable[[Tuple], Column]:
        def cell(t: Tuple) -> Column:
            found = _complete(t, F.xxhash64)
            return F.when(found.bitwiseAND(F.lit(step[t] - 1)) == 0, found)

        return cell

    children, parents = sorted(step), sorted(steps)
    if not links:
        return set()
    spark = next(iter(tables.values())).sparkSession
    looked_up = write_dataset(_cells(tables, children, every(step), "hash").distinct(), new_run_dir(spark, "references"))
    held = _cells(tables, parents, every(steps), "hash").join(F.broadcast(looked_up.select("hash").distinct()), "hash", "left_semi").distinct()
    number = {children[r.t]: r["count"] for r in looked_up.groupBy("t").count().collect()}
    both = looked_up.withColumnRenamed("t", "child").join(held.withColumnRenamed("t", "parent"), "hash").groupBy("child", "parent").count()
    common = {(children[r.child], parents[r.parent]): r["count"] for r in both.collect()}  # one row per two tuples at most
    return {(c, p) for c, p in links if common.get((c, p), 0) >= (least - CLEARLY_LESS) * number.get(c, 0)}


def _matches(tables: dict[str, DataFrame], links: set[Link]) -> dict[Link, tuple[int, int, int]]:
    """For each link with values in common: the distinct values of the child, of the parent, and in common.

    Every value is reduced to the list of column tuples that hold it, and equal
    lists are counted together, so that tuples are paired within few lists.
    """
    numbered = sorted({t for link in links for t in link})
    number = {t: i for i, t in enumerate(numbered)}
    cells = _cells(tables, numbered, lambda t: _complete(t, F.array), "value")
    if cells is None:
        return {}
    holders = cells.distinct().groupBy("value").agg(F.array_sort(F.collect_list("t")).alias("holders"))
    lists = holders.groupBy("holders").agg(F.count(F.lit(1)).alias("n"))
    pairs = lists.select("n", "holders", F.explode("holders").alias("a")).select("n", "a", F.explode("holders").alias("b"))
    counts = {(r.a, r.b): r.n for r in pairs.groupBy("a", "b").agg(F.sum("n").alias("n")).collect()}  # one row per two tuples at most
    places = {link: (number[link[0]], number[link[1]]) for link in links}
    return {link: (counts[a, a], counts[b, b], counts[a, b]) for link, (a, b) in places.items() if (a, b) in counts}


def composite_references(tables: dict[str, DataFrame], min_containment: float = 0.75, min_coverage: float = 0.05) -> DataFrame:
    """References that two or more integer key columns of a table make together to as many of another.

    The parent must hold ``min_containment`` of the child's value combinations,
    also for every part of the columns, and the child ``min_coverage`` of the
    parent's. Only the largest such links are returned. Combinations with a
    NULL are left out, and repeated ones count once.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(name, (c,)) for name, df in tables.items() for c in key_columns(df) if isinstance(df.schema[c].dataType, T.IntegralType)]
    sizes: dict[Tuple, float] = {}
    level = _possible(tables, {(a, b) for a, b in permutations(columns, 2) if a[0] != b[0]}, min_containment, sizes)
    likely: set[Link] = set()
    while level:
        level = _possible(tables, _grown(level), min_containment, sizes)
        likely |= {(c, p) for c, p in level if sizes[c] >= CLEARLY_FEWER * min_coverage * sizes[p]}
    parts = {link: _parts(link) for link in likely}
    counts = _matches(tables, set().union(*parts.values()))
    contained = {link for link, (n, _, common) in counts.items() if common / n >= min_containment}
    found = {link: _pairs(*link) for link in likely if parts[link] <= contained and counts[link][2] / counts[link][1] >= min_coverage}
    rows = []
    for (child, parent), pairs in found.items():
        if not any((c[0], p[0]) == (child[0], parent[0]) and pairs < other for (c, p), other in found.items()):
            n, n_parent, common = counts[child, parent]
            rows.append((child[0], ",".join(child[1]), parent[0], ",".join(parent[1]), n, common, common / n, common / n_parent))
    schema = "child_table string, child_columns string, parent_table string, parent_columns string"
    return spark.createDataFrame(rows, schema + ", child_distinct bigint, matched_distinct bigint, containment double, parent_coverage double")


def _pairs(child: Tuple, parent: Tuple) -> frozenset[tuple[str, str]]:
    return frozenset(zip(child[1], parent[1], strict=True))


def _link(child: str, parent: str, pairs: Iterable[tuple[str, str]]) -> Link:
    own, others = zip(*sorted(pairs), strict=True)
    return (child, own), (parent, others)


def _parts(link: Link) -> set[Link]:
    """The link itself and every smaller one within it."""
    pairs = _pairs(*link)
    return {_link(link[0][0], link[1][0], part) for size in range(1, len(pairs) + 1) for part in combinations(pairs, size)}


def _grown(level: set[Link]) -> set[Link]:
    """Links with one more column, all of whose parts are in ``level``."""
    by_tables: dict[tuple[str, str], set[frozenset]] = {}
    for child, parent in level:
        by_tables.setdefault((child[0], parent[0]), set()).add(_pairs(child, parent))
    grown = set()
    for (child, parent), links in by_tables.items():
        for a, b in combinations(links, 2):
            link = a | b
            one_more = len(link) == len(a) + 1 and len({c for c, _ in link}) == len({p for _, p in link}) == len(link)
            if one_more and all(link - {pair} in links for pair in link):
                grown.add(_link(child, parent, link))
    return grown

"""Curated registrations: one current decision per catalogued key, and names that are nearly those of the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyscope.functions.names import dotted, strip_space
from keyscope.schemas import K4

REGISTERED = ("database_pk", "schema_pk", "table_pk", "pk_name_id")
#: Letters in a row by which nearly equal names are found.
GRAM = 2


def consolidate_registrations(registrations: DataFrame, primary_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per catalogued key with a registration, and the registrations that belong to no such key.

    Names match whatever their case. The latest YES or NO counts; anything else
    is undecided, and so are decisions of the same time that disagree.
    """
    keys = primary_keys.select(*K4).distinct()
    same = [F.lower(F.col(a)) == F.lower(F.col("k." + b)) for a, b in zip(REGISTERED, K4, strict=True)]
    keys, rows = keys.alias("k"), registrations.select(*REGISTERED, "decision", "registered_at")
    decision = F.upper(strip_space("decision"))
    joined = rows.join(keys, same).select(
        *[F.col("k." + b).alias(a) for a, b in zip(REGISTERED, K4, strict=True)],
        F.when(decision.isin("YES", "NO"), decision).alias("decision"),
        "registered_at",
    )
    # per time first, so that no key's rows have to be gathered
    decided = F.col("decision").isNotNull()
    times = joined.groupBy(*REGISTERED, "registered_at").agg(
        F.count(F.lit(1)).alias("n"), F.max(decided).alias("decided"), F.min("decision").alias("low"), F.max("decision").alias("high")
    )
    last = F.max(F.struct("decided", "registered_at", "low", "high")).alias("last")
    settled = times.groupBy(*REGISTERED).agg(last, F.sum("n").alias("n_registrations")).select(
        *REGISTERED, F.when(F.col("last.low") == F.col("last.high"), F.col("last.low")).alias("decision"), "last.registered_at", "n_registrations"
    )
    return settled, registrations.join(keys, same, "left_anti")


def near_names(written: DataFrame, catalog: DataFrame, max_distance: int = 3) -> DataFrame:
    """Written names that the catalog lacks, with the entries that at most ``max_distance`` typing errors lead to.

    Both sides have ``source`` and ``names`` (an array of as many names on
    either side); only names of one source are compared. The distance is the
    sum of the names' edit distances in lower case.

    Each error changes at most ``GRAM`` pairs of neighbouring letters, so two
    near names share one of their few rarest pairs. Only names that do are
    compared as a whole.
    """
    least = GRAM * max_distance
    sides = []
    for side, rows in (("written", written), ("entry", catalog)):
        text = F.lower(F.array_join("names", "\n"))
        grams = F.transform(F.sequence(F.lit(1), F.length("text") - (GRAM - 1)), lambda i: F.substring(F.col("text"), i, F.lit(GRAM)))
        rows = rows.select("source", "names").distinct().withColumn("text", text)
        split = rows.select("source", "names", F.explode(F.when(F.length("text") >= GRAM, grams).otherwise(F.array(F.lit("")))).alias("gram"))
        repeated = split.groupBy("source", "names", "gram").agg(F.count(F.lit(1)).alias("times"))
        tokens = repeated.select("source", "names", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"), "gram")
        sides.append((side, tokens.select("source", "names", F.concat_ws(":", "time", "gram").alias("token"))))
    frequency = sides[1][1].groupBy("source", "token").agg(F.count(F.lit(1)).alias("often"))

    def rarest(side: str, tokens: DataFrame) -> DataFrame:
        own = Window.partitionBy("source", "names")  # as many rows as a name has letters
        place = F.row_number().over(own.orderBy("often", "token"))
        ranked = tokens.join(frequency, ["source", "token"], "left").na.fill(0, ["often"]).select("*", place.alias("place"), F.count(F.lit(1)).over(own).alias("size"))
        kept = ranked.where(F.col("place") <= least + 1)
        # names of so few letters that they may share none
        short = ranked.where((F.col("place") == 1) & (F.col("size") <= least)).withColumn("token", F.lit("short"))
        return kept.union(short).select("source", "token", F.col("names").alias(side))

    pairs = rarest(*sides[0]).join(rarest(*sides[1]), ["source", "token"]).select("source", "written", "entry").distinct()
    apart = F.zip_with("written", "entry", lambda a, b: F.levenshtein(F.lower(a), F.lower(b)))
    near = pairs.withColumn("distance", F.aggregate(apart, F.lit(0), lambda a, b: a + b).cast("bigint")).where(F.col("distance") <= max_distance)
    nearest = F.min("distance").over(Window.partitionBy("source", "written"))
    return near.select(
        "source",
        F.array_join("written", ".").alias("written_name"),
        F.array_join("entry", ".").alias("catalog_name"),
        "distance",
        (F.col("distance") == nearest).alias("is_nearest"),
    )


def misspelt_names(worklist: DataFrame, tables: DataFrame, registrations: DataFrame, primary_keys: DataFrame, max_distance: int = 3) -> DataFrame:
    """:func:`near_names` of worklist tables and registered keys that the catalog lacks.

    A table's name must equal the catalog's exactly, as profiling needs it; a
    registration may differ in case.
    """

    def named(rows: DataFrame, source: str, columns: tuple[str, ...]) -> DataFrame:
        return rows.select(F.lit(source).alias("source"), F.array(*[F.col(c).cast("string") for c in columns]).alias("names")).distinct()

    def folded(names: str) -> Column:
        return F.transform(names, F.lower)

    t3 = tuple(K4[:3])
    tables, keys = named(tables, "worklist", t3), named(primary_keys, "registration", tuple(K4))
    unknown = named(worklist, "worklist", t3).join(tables, ["source", "names"], "left_anti")
    known = keys.select(folded("names").alias("known"))
    registered = named(registrations, "registration", REGISTERED)
    return near_names(unknown.union(registered.join(known, folded("names") == F.col("known"), "left_anti")), tables.union(keys), max_distance)

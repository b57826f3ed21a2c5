"""Linking and scoring rules on small made-up profiles."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from keyscope.config import DiscoveryConfig
from keyscope.functions.scores import lookup_class, lookup_flag
from keyscope.operators.link import ambiguous_pk_names, latest_profile, resolve_references
from keyscope.operators.score import discover_lookups
from keyscope.schemas import PROFILE_SCHEMA

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def profile(spark, rows):
    return spark.createDataFrame([(*r[:7], r[7] if len(r) > 7 else TS) for r in rows], PROFILE_SCHEMA)


def by_key(df):
    return {(r.schema_name, r.table_name, r.column_name): r for r in df.collect()}


def test_pk_links_to_itself_and_fk_to_unique_pk(spark):
    p = profile(spark, [
        ("db", "ref", "Currency", "CurrencyId", 1, 3, 3),
        ("db", "app", "Bill", "CurrencyId", 0, 500, 3),
        ("db", "app", "Bill", "BillId", 1, 500, 500),
    ])
    got = by_key(discover_lookups(p))
    cur = got[("ref", "Currency", "CurrencyId")]
    assert (cur.table_name_pk, cur.pk_num_fk_columns, cur.pk_size_class) == ("Currency", 2, "SMALL")
    want = 0.3 * min(1, math.log10(3)) + 0.1 * 1.0 + 0.3 * 1 + 0.3 * 1
    assert abs(cur.pk_lookup_score - want) < 1e-12
    assert cur.lookup_class == "STRONG" and cur.is_lookup_flag
    fk = got[("app", "Bill", "CurrencyId")]
    assert fk.table_name_pk == "Currency" and fk.lookup_class == "STRONG"
    bill = got[("app", "Bill", "BillId")]
    assert bill.pk_num_fk_columns == 1 and bill.pk_name_score == 0.0


def test_own_schema_wins_and_ties_stay_unlinked(spark):
    p = profile(spark, [
        ("db", "a", "T1", "ZipId", 1, 10, 10),
        ("db", "b", "T2", "ZipId", 1, 10, 10),
        ("db", "b", "T3", "ZipId", 1, 10, 10),
        ("db", "a", "F", "zipid", 0, 50, 7),   # own schema a: one PK -> T1
        ("db", "c", "G", "ZipId", 0, 50, 7),   # no PK in c, three in db -> tie
        ("db", "b", "H", "ZipId", 0, 50, 7),   # two PKs in own schema b -> tie
    ])
    got = by_key(resolve_references(latest_profile(p)))
    assert got[("a", "F", "zipid")].table_name_pk == "T1"
    assert got[("c", "G", "ZipId")].table_name_pk is None
    assert got[("b", "H", "ZipId")].table_name_pk is None
    amb = {(r.schema_name, r.table_name): (r.n_candidates, r.candidate_tables) for r in ambiguous_pk_names(latest_profile(p)).collect()}
    assert amb == {("c", "G"): (3, ["a.T1", "b.T2", "b.T3"]), ("b", "H"): (2, ["b.T2", "b.T3"])}


def test_latest_row_wins_then_larger_distinct(spark):
    p = profile(spark, [
        ("db", "s", "T", "TId", 1, 10, 5, TS),
        ("db", "s", "T", "TId", 1, 10, 9, LATER),
        ("db", "s", "T", "TId", 1, 10, 8, LATER),
        ("db", "s", "T", "TId", 1, 10, None, LATER),
    ])
    (row,) = latest_profile(p).collect()
    assert row.distinct_values == 9 and row.load_ts == LATER.replace(tzinfo=None)


def test_unknown_ratio_is_not_one(spark):
    p = profile(spark, [
        ("db", "s", "Status", "StatusId", 1, None, 4),
        ("db", "s", "Order", "StatusId", 0, 100, None),
    ])
    got = by_key(discover_lookups(p))
    pk = got[("s", "Status", "StatusId")]
    assert pk.pk_avg_fk_ratio is None and pk.pk_size_class is None
    assert pk.lookup_class == "OTHER" and pk.is_lookup_flag is False


def test_thresholds_of_flag_and_class(spark):
    cfg = DiscoveryConfig()
    rows = [(1, "SMALL", 0.49), (1, "MEDIUM", 0.5), (1, "SMALL", 0.6), (1, "SMALL", 0.75),
            (1, "LARGE", 0.9), (1, "SMALL", None), (0, "SMALL", 0.9), (None, None, None)]
    df = spark.createDataFrame(rows, "is_pk_pk bigint, size string, score double")
    got = [(r.f, r.c) for r in df.select(
        lookup_flag(F.col("is_pk_pk"), F.col("size"), F.col("score"), cfg).alias("f"),
        lookup_class(F.col("is_pk_pk"), F.col("size"), F.col("score"), cfg).alias("c")).collect()]
    assert got == [(False, "OTHER"), (False, "CANDIDATE"), (True, "CANDIDATE"), (True, "STRONG"),
                   (False, "OTHER"), (False, "OTHER"), (False, "OTHER"), (False, "OTHER")]


def test_one_output_row_per_key_and_shared_scores(spark, sf001):
    from keyscope.plans import jobs

    lookup = jobs._lookup(spark, sf001)
    keys = ["database_name", "schema_name", "table_name", "column_name"]
    assert lookup.groupBy(*keys).count().filter("count > 1").count() == 0
    per_ptr = lookup.filter(F.col("column_name_pk").isNotNull()).groupBy(
        "database_name_pk", "schema_name_pk", "table_name_pk", "column_name_pk"
    ).agg(F.countDistinct("pk_lookup_score").alias("n"))
    assert per_ptr.filter("n > 1").count() == 0
    assert lookup.filter((F.col("lookup_class") == "STRONG") & ~F.col("is_lookup_flag")).count() == 0


def test_keys_nobody_refers_to(spark):
    """A key without any reference links to itself only, whatever its size, and is no lookup."""
    sizes = {"SMALL": 40, "MEDIUM": 60_000, "LARGE": 3_000_000}
    rows = [("db", size, "Leaf", "LeafNo", 1, n, n) for size, n in sizes.items()]
    rows += [("db", size, "Leaf", "Colour", 0, n, 7) for size, n in sizes.items()]
    got = by_key(discover_lookups(profile(spark, rows)))
    # the names repeat between schemas, so each schema is looked at alone
    for size, n in sizes.items():
        alone = by_key(discover_lookups(profile(spark, [r for r in rows if r[1] == size])))
        key, other = alone[(size, "Leaf", "LeafNo")], alone[(size, "Leaf", "Colour")]
        assert (key.table_name_pk, key.column_name_pk, key.pk_num_fk_columns) == ("Leaf", "LeafNo", 1)
        assert (key.pk_size_class, key.pk_avg_fk_ratio, key.pk_name_score) == (size, 1.0, 0.0)
        assert key.is_lookup_flag is False and key.total_rows_pk == n
        assert other.table_name_pk is None and other.pk_lookup_score is None and other.lookup_class == "OTHER"
        if size != "SMALL":
            assert key.pk_lookup_score == 0.19030899869919438 and key.lookup_class == "OTHER"
    assert len(got) == len(rows)


def test_link_scope_and_name_prefix_are_options(spark):
    from keyscope.config import DiscoveryConfig

    # made-up star: o_custkey in orders names the customer key c_custkey
    rows = [
        ("db", "s", "customer", "c_custkey", 1, 1500, 1500),
        ("db", "s", "orders", "o_custkey", 0, 15000, 1500),
        ("db", "t", "other", "c_custkey", 0, 20, 20),
    ]
    plain = by_key(discover_lookups(profile(spark, rows)))
    assert plain[("s", "orders", "o_custkey")].table_name_pk is None
    stripped = by_key(discover_lookups(profile(spark, rows), DiscoveryConfig(name_prefix_pattern="^[a-z]_")))
    assert stripped[("s", "orders", "o_custkey")].table_name_pk == "customer"
    assert stripped[("t", "other", "c_custkey")].table_name_pk == "customer"
    by_schema = by_key(discover_lookups(profile(spark, rows), DiscoveryConfig(name_prefix_pattern="^[a-z]_", link_scope="schema")))
    assert by_schema[("s", "orders", "o_custkey")].table_name_pk == "customer"
    assert by_schema[("t", "other", "c_custkey")].table_name_pk is None
    by_table = by_key(discover_lookups(profile(spark, rows), DiscoveryConfig(link_scope="table")))
    assert by_table[("t", "other", "c_custkey")].table_name_pk is None
    assert by_table[("s", "customer", "c_custkey")].table_name_pk == "customer"

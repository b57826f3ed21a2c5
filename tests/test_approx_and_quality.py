"""Approximate summaries against exact counts, and source checks on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyscope.operators import approx, quality
from keyscope.operators.profile import key_column_stats
from keyscope.sources.warehouse import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os

    from conftest import data_root

    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return {n: read_table(spark, folder, n) for n in ("sites", "trip_history", "bills")}


def test_hll_estimates_within_five_percent(tables):
    for name, df in tables.items():
        exact = {r.column_name: r.distinct_values for r in key_column_stats(df, name).collect()}
        for r in approx.approx_distinct_counts(df, name).collect():
            want = exact[r.column_name]
            assert abs(r.approx_distinct - want) <= max(0.05 * want, 0.0), (name, r.column_name, r.approx_distinct, want)


def test_heavy_hitters_cover_every_one_percent_value(tables):
    for name, df in tables.items():
        counts = quality.key_value_counts(df, name)
        totals = quality.non_null_rows(df, name)
        exact = {(r.column_name, r.value): r.share for r in quality.key_skew_report(counts, totals, 0.005).collect()}
        got = {(r.column_name, r.value): r.share for r in approx.approx_heavy_hitters(df, name).collect()}
        must = {k for k, s in exact.items() if s >= 0.01}
        assert must <= set(got), (name, must - set(got))
        for k, s in got.items():
            assert k in exact and abs(s - exact[k]) <= 0.001


def test_heavy_hitters_with_few_counters_on_skewed_rows(spark):
    rnd = random.Random(7)
    # made-up skewed column: value 0 holds a third of the rows
    rows = [(0 if rnd.random() < 1 / 3 else rnd.randint(1, 5000),) for _ in range(20000)]
    df = spark.createDataFrame(rows, "item_id long").repartition(4)
    got = {r.value: r.share for r in approx.approx_heavy_hitters(df, "t", counters=50).collect()}
    true_share = sum(1 for (v,) in rows if v == 0) / len(rows)
    assert "0" in got and abs(got["0"] - true_share) <= 1 / 51


def test_containment_within_two_points(spark, tables):
    from keyscope.plans.jobs import DEFAULT_REFERENCES

    exact = {(r.child_table, r.child_column): r.containment for r in quality.fk_containment(DEFAULT_REFERENCES, tables).collect()}
    for ct, cc, pt, pc in DEFAULT_REFERENCES:
        (r,) = approx.approx_containment(tables[ct], cc, tables[pt], pc, (ct, cc, pt, pc), sample_size=2000).collect()
        assert abs(r.containment - exact[(ct, cc)]) <= 0.02


def test_top_k_breaks_ties_by_value_in_its_own_type(spark):
    rows = [(10, "b", True), (9, "a", False), (10, "a", True), (9, "B", False), (2, None, None), (2, "c", True)]
    df = spark.createDataFrame(rows, "k_id int, s_id string, f_id boolean")
    top = quality.key_value_top_k(quality.key_value_counts(df, "t"), k=2).collect()
    got = {(r.column_name, r.rank): (r.value, r.rows) for r in top}
    assert got[("k_id", 1)] == ("2", 2) and got[("k_id", 2)] == ("9", 2)
    assert got[("s_id", 1)] == ("a", 2) and got[("s_id", 2)] == ("B", 1)
    assert got[("f_id", 1)] == ("true", 3) and got[("f_id", 2)] == ("false", 2)


def test_composite_check_shortcut_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 3), rnd.choice([None, 1, 2]), rnd.randint(0, 50)) for i in range(300)]
    rows += [rows[5]]  # a repeated row
    df = spark.createDataFrame(rows, "a_id int, b_id int, c_id int, d_id int")
    stats = key_column_stats(df, "t").collect()
    fast = {(r.col_a, r.col_b): tuple(r)[3:] for r in quality.composite_key_check(df, "t", quality.unique_key_columns(stats)).collect()}
    slow = {(r.col_a, r.col_b): tuple(r)[3:] for r in quality.composite_key_check(df, "t").collect()}
    assert fast == slow
    pairs = [(x[0], x[3]) for x in rows]
    assert slow[("a_id", "d_id")] == (len(pairs), len(set(pairs)), len(pairs) == len(set(pairs)))


def test_dedupe_keeps_one_row_per_copy_group_and_quarantines_the_rest(spark):
    rows = [(1, "x", None), (1, "x", None), (1, "x", None), (2, "y", "n"), (2, "y", "N")]
    df = spark.createDataFrame(rows, "history_id long, code string, note string")
    dd = quality.dedupe_exact(df)
    assert dd.agg(F.sum("copies")).first()[0] == len(rows)
    assert quality.extra_copies(dd).count() == 2


def test_skewed_values_on_made_up_hot_key(spark):
    rnd = random.Random(9)
    # made-up column: value 7 holds a third of the rows, the rest are spread thin
    rows = [(7 if rnd.random() < 1 / 3 else rnd.randint(100, 100000), rnd.choice([None, "a", "b"])) for _ in range(30000)]
    df = spark.createDataFrame(rows, "k_id long, s_id string").repartition(6)
    got = {(r.column_name, r.value): r.rows for r in quality.key_skew_report(quality.key_value_counts(df, "t"), quality.non_null_rows(df, "t"), 0.01).collect()}
    from collections import Counter

    want = {}
    for i, col in enumerate(["k_id", "s_id"]):
        vals = [r[i] for r in rows if r[i] is not None]
        for v, n in Counter(vals).items():
            if n >= 0.01 * len(vals):
                want[(col, str(v))] = n
    assert got == want

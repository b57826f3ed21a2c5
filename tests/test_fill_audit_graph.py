"""Pointer fills, the audit and the reference graph on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyscope.operators import  graph
from keyscope.operators.score import discover_lookups
from keyscope.schemas import PROFILE_SCHEMA

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def lookup_of(spark, rows):
    return discover_lookups(spark.createDataFrame([(*r, TS) for r in rows], PROFILE_SCHEMA))


def _brute_closure(edges):
    nodes = {n for e in edges for n in e}
    best = {}
    for a in nodes:
        frontier, seen, hops = {a}, {a}, 0
        while frontier:
            hops += 1
            nxt = {d for s, d in edges if s in frontier} - seen
            for d in nxt:
                best[(a, d)] = hops
            seen |= nxt
            frontier = nxt
    return best


def test_graph_jobs_against_brute_force(spark):
    # A -> B -> C, D -> B, E <-> F (cycle), G alone
    rows = [
        ("d", "s", "C", "CId", 1, 5, 5), ("d", "s", "B", "BId", 1, 5, 5), ("d", "s", "B", "CId", 0, 5, 5),
        ("d", "s", "A", "BId", 0, 5, 5), ("d", "s", "D", "BId", 0, 5, 5), ("d", "s", "A", "AId", 1, 5, 5),
        ("d", "s", "D", "DId", 1, 5, 5),
        ("d", "s", "E", "EId", 1, 5, 5), ("d", "s", "F", "FId", 1, 5, 5), ("d", "s", "E", "FId", 0, 5, 5),
        ("d", "s", "F", "EId", 0, 5, 5), ("d", "s", "G", "GId", 1, 5, 5),
    ]
    prof = spark.createDataFrame([(*r, TS) for r in rows], PROFILE_SCHEMA)
    lk = discover_lookups(prof)
    depth = {r.table_name: r.level for r in graph.reference_chain_depth(prof, lk).collect()}
    assert depth == {"C": 0, "B": 1, "A": 2, "D": 2, "E": None, "F": None, "G": 0}
    comp = {r.table_name: (r.component, r.size) for r in graph.table_reference_components(prof, lk).collect()}
    assert comp["A"] == comp["D"] == ("d.s.A", 4) and comp["E"] == ("d.s.E", 2) and comp["G"] == ("d.s.G", 1)
    edges = {(r.src.replace("\0", "."), r.dst.replace("\0", ".")) for r in graph.table_edges(lk).collect()}
    closure = {(r.from_table, r.to_table): r.hops for r in graph.transitive_reference_closure(lk).collect()}
    assert closure == {k: v for k, v in _brute_closure(edges).items() if k[0] != k[1]}


def test_names_with_dots_stay_apart(spark):
    from keyscope.operators import graph
    from keyscope.schemas import T3

    # made-up tables: a.b + c and a + b.c read the same once joined by dots
    tables = [("d", "a.b", "c"), ("d", "a", "b.c"), ("d", "a", "z")]
    profile = spark.createDataFrame(tables, T3)
    links = [("d", "a", "b.c", 0, "d", "a", "z")]
    lookup = spark.createDataFrame(links, [*T3, "is_pk", *(c + "_pk" for c in T3)])
    depth = {tuple(r)[:3]: r.level for r in graph.reference_chain_depth(profile, lookup).collect()}
    assert depth == {tables[0]: 0, tables[1]: 1, tables[2]: 0}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in graph.table_reference_components(profile, lookup).collect()}
    assert found == {tables[0]: ("d.a.b.c", 1), tables[1]: ("d.a.b.c", 2), tables[2]: ("d.a.b.c", 2)}
    assert [tuple(r) for r in graph.transitive_reference_closure(lookup).collect()] == [("d.a.b.c", "d.a.z", 1)]

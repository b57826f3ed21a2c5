"""Keys and references that no catalog declares, and counts that are carried on from month to month."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, permutations

from keyscope.operators import growth, keys, ranges, registrations
from keyscope.plans import jobs


def plain_keys(rows, columns):
    rows = set(rows)
    usable = [i for i, c in enumerate(columns) if (c.endswith("id") or c.startswith("n")) and all(r[i] is not None for r in rows)]
    found = []
    for size in range(1, len(usable) + 1):
        for s in combinations(usable, size):
            if rows and not any(set(k) <= set(s) for k in found) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                found.append(s)
    return [tuple(columns[i] for i in s) for s in found]


def test_minimal_keys_equal_all_sets_tried(spark):
    dice = random.Random(1)
    columns = ["a_id", "n1", "n2", "text", "n3", "n4"]
    schema = "a_id string, n1 int, n2 long, text string, n3 int, n4 short"
    sizes = set()
    for n, spread in ((0, 3), (1, 3), (12, 6), (25, 4), (30, 40)):
        rows = [(str(dice.randrange(spread)), *(dice.randrange(spread) for _ in range(2)), dice.choice(["x", None]), *(dice.randrange(spread) for _ in range(2))) for _ in range(n)]
        rows += rows[:3]  # repeated rows change nothing
        want = plain_keys(rows, columns)
        assert keys.minimal_keys(spark.createDataFrame(rows, schema)) == want
        sizes |= {len(k) for k in want}
    assert sizes >= {1, 2, 3}
    nulls = spark.createDataFrame([(None, 1), (2, 1), (2, 3)], "n1 int, n2 int")
    assert keys.minimal_keys(nulls) == []


def test_each_column_set_is_grouped_by_itself_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 40)
    rows = [(i % 20, i // 20, i, i if i else 1) for i in range(200)]  # the last column repeats one value
    frame = spark.createDataFrame(rows, "k0 int, k1 int, k2 long, k3 long")
    assert keys._without_repeats(frame, 200, [(0,), (2,), (3,), (0, 1), (1, 3)]) == [(2,), (0, 1)]
    assert keys.minimal_keys(frame) == [("k2",), ("k0", "k1"), ("k0", "k3")]


def test_keys_of_exports_replace_the_list_of_keys(spark, sf0001):
    found = {r.table_name: r.key_columns for r in jobs.discover_table_keys(spark, sf0001).where("is_proposed").collect()}
    assert (found["orders"], found["nation"], found["conversations"]) == ("o_orderkey", "n_nationkey", "conv_id,turn")
    lookups = jobs.discover_export_lookups(spark, sf0001, find_keys=True)
    assert lookups.where("table_name = 'nation' AND column_name = 'n_nationkey' AND is_pk = 1").count() == 1


def plain_references(tables, least, coverage):
    links = []

    def share(child, own, parent, others):
        a = {tuple(r[i] for i in own) for r in tables[child] if all(r[i] is not None for i in own)}
        b = {tuple(r[i] for i in others) for r in tables[parent] if all(r[i] is not None for i in others)}
        return (len(a), len(a & b), len(b)) if a else (1, 0, 1)

    for child, parent in permutations(tables, 2):
        good = {}
        for size in (1, 2, 3):
            for own in combinations(range(3), size):
                for others in permutations(range(3), size):
                    n, common, n_parent = share(child, own, parent, others)
                    link = frozenset(zip(own, others, strict=True))
                    if common / n >= least and (size == 1 or all(link - {x} in good for x in link)):
                        good[link] = (n, common, n_parent)
        large = {k: v for k, v in good.items() if len(k) > 1 and v[1] / v[2] >= coverage}
        for link, (n, common, _) in large.items():
            if not any(link < other for other in large):
                own, others = zip(*sorted(link), strict=True)
                links.append((child, ",".join(f"c{i}_id" for i in own), parent, ",".join(f"c{i}_id" for i in others), n, common))
    return sorted(links)


def test_composite_references_equal_all_links_tried(spark):
    dice = random.Random(6)
    parent = [(i % 7, i % 5, i // 5) for i in range(60)]
    child = [dice.choice(parent)[::-1] for _ in range(30)] + [(None, 1, 1), (99, 99, 99)]
    chance = [tuple(dice.randrange(5) for _ in range(3)) for _ in range(40)]
    tables = {"parent": parent, "child": child, "chance": chance}
    frames = {n: spark.createDataFrame(rows, "c0_id long, c1_id int, c2_id long") for n, rows in tables.items()}
    want = plain_references(tables, 0.75, 0.05)
    got = keys.composite_references(frames).select("child_table", "child_columns", "parent_table", "parent_columns", "child_distinct", "matched_distinct")
    assert sorted(map(tuple, got.collect())) == want and ("child", "c0_id,c1_id,c2_id", "parent", "c2_id,c1_id,c0_id", want[0][4], want[0][5]) in [(*w[:4], want[0][4], want[0][5]) for w in want]


def test_later_runs_read_new_months_only(spark, tmp_path):
    def at(month, value):
        return (dt.datetime(2025, month, 3, tzinfo=dt.timezone.utc), value, 1)

    schema = "added timestamp, item_id int, other int"
    early, late = [at(1, 1), at(1, 2), at(2, 2), at(2, None)], [at(3, 2), at(3, 3), at(4, 4)]
    store = str(tmp_path / "store")
    whole = growth.key_growth(spark.createDataFrame(early + late, schema), "t", "added", str(tmp_path / "fresh"))
    first = growth.key_growth(spark.createDataFrame(early + late[:1], schema), "t", "added", store)
    assert [tuple(r)[3:] for r in first.orderBy("month").collect()] == [(2, 2, 2, 2), (2, 0, 4, 2), (1, 0, 5, 2)]
    # the finished months are gone from the table, and still counted
    second = growth.key_growth(spark.createDataFrame(late, schema), "t", "added", store)
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, whole.collect()))
    third = growth.key_growth(spark.createDataFrame(late[2:], schema), "t", "added", store)
    assert sorted(map(tuple, third.collect())) == sorted(map(tuple, whole.collect()))


def test_ranges_hold_similar_row_counts(spark):
    dice = random.Random(2)
    cases = [
        ([dice.randrange(1000) for _ in range(5000)], 16), ([7] * 3000 + list(range(300)) + [None] * 50, 16), ([1, 2, 3], 16), ([], 4), ([None], 4),
        ([int(dice.paretovariate(0.5)) for _ in range(4000)], 7), ([(1 << 63) - 1] * 9 + [-(1 << 63)] * 9, 3), (list(range(100)), 1),
    ]
    for values, n in cases:
        got = ranges.balanced_ranges(spark.createDataFrame([(v,) for v in values], "key long"), "t", "key", n)
        nulls, *rows = got.orderBy("range_no").collect()
        assert (nulls.range_no, nulls.row_count) == (0, values.count(None)) and 1 <= len(rows) <= n
        assert rows[0].lower_bound is None and rows[-1].upper_bound is None
        assert all(a.upper_bound == b.lower_bound is not None for a, b in zip(rows, rows[1:], strict=False))
        numbers = Counter(v for v in values if v is not None)
        for r in rows:
            inside = {v: k for v, k in numbers.items() if (r.lower_bound is None or v >= r.lower_bound) and (r.upper_bound is None or v < r.upper_bound)}
            assert r.row_count == sum(inside.values()) and (len(inside) < 2 or n * r.row_count <= 2 * numbers.total())
        conditions = ranges.range_predicates(got, "key")
        table = spark.createDataFrame([(v,) for v in values], "key long")
        assert sum(table.where(c).count() for c in conditions) == len(values) and len(conditions) == len(rows) + 1


def test_near_names_equal_all_pairs(spark):
    # made-up names, some so short that near ones have no two letters in common
    dice = random.Random(9)
    sides = [[("s", ["".join(dice.choices("abAé", k=dice.randint(0, 6))) for _ in range(2)]) for _ in range(150)] for _ in range(2)]

    def apart(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {}
    for _, a in sides[0]:
        for _, b in sides[1]:
            distance = sum(apart(x.lower(), y.lower()) for x, y in zip(a, b, strict=True))
            if distance <= 3:
                want[".".join(a), ".".join(b)] = distance
    frames = [spark.createDataFrame(side, "source string, names array<string>") for side in sides]
    got = registrations.near_names(*frames).collect()
    assert {(r.written_name, r.catalog_name): r.distance for r in got} == want and len(got) == len(want)
    assert all(r.is_nearest == (r.distance == min(d for (a, _), d in want.items() if a == r.written_name)) for r in got)

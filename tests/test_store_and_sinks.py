"""Stored tables: the change-aware merge, publishing, history and file outputs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from keyscope.operators.history import update_history
from keyscope.schemas import PROFILE_SCHEMA
from keyscope.session import new_run_dir
from keyscope.sinks.files import write_text_lines
from keyscope.sinks.tables import extend_table, publish, read_current
from pyspark.sql import types as T

OLD = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
NEW = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def naive(ts):
    return ts.replace(tzinfo=None)


def prof(spark, rows):
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def test_publish_replaces_and_extend_is_idempotent(spark):
    table = new_run_dir(spark, "test-publish") + "/t"
    publish(spark.createDataFrame([(1,)], "a int"), table)
    publish(spark.createDataFrame([(2,), (3,)], "a int"), table)
    assert sorted(r.a for r in read_current(spark, table).collect()) == [2, 3]
    fields = [T.StructField("b", T.BooleanType()), T.StructField("a", T.IntegerType())]
    once = extend_table(spark, table, fields)
    twice = extend_table(spark, table, fields)
    assert once.columns == twice.columns == ["a", "b"]
    assert sorted(map(tuple, twice.collect())) == [(2, None), (3, None)]


def test_text_lines_go_to_exactly_the_requested_files_and_replace_earlier_ones(spark):
    from keyscope.sinks.files import read_text_lines, text_folder

    lines = spark.createDataFrame([(f"line {i}",) for i in range(50)] + [("line 1",)], "line string")
    folder = new_run_dir(spark, "test-text") + "/out"
    back = write_text_lines(lines, folder, shards=3)
    files = glob.glob(text_folder(spark, folder).replace("file:", "") + "/part-*")
    assert len(files) == 3
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())
    newer = spark.createDataFrame([("only",), ("two",)], "line string")
    write_text_lines(newer, folder, shards=2)
    assert sorted(r.line for r in read_text_lines(spark, folder).collect()) == ["only", "two"]
    assert len(glob.glob(text_folder(spark, folder).replace("file:", "") + "/part-*")) == 2


@pytest.mark.parametrize(("rows", "tasks", "shards"), [(6, 6, 6), (2, 2, 5), (0, 1, 3), (40, 16, 8), (3, 1, 1)])
def test_text_files_are_as_many_as_asked_for_few_rows_and_many_tasks(spark, rows, tasks, shards):
    from keyscope.sinks.files import text_folder

    folder = new_run_dir(spark, "test-text") + "/out"
    lines = spark.range(0, rows, 1, tasks).select(F.col("id").cast("string").alias("line"))
    assert sorted(int(r.line) for r in write_text_lines(lines, folder, shards).collect()) == list(range(rows))
    assert len(glob.glob(text_folder(spark, folder).replace("file:", "") + "/part-*")) == shards


def test_history_appends_versions_without_rewriting_closed_ones(spark):
    path = new_run_dir(spark, "test-history") + "/h"
    t1, t2, t3, t4 = (dt.datetime(2026, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3, 4))
    rows = [("d", "s", "t", "c", 0, 10, 5, t1), ("d", "s", "t", "c", 0, 10, 5, t2), ("d", "s", "t", "c", 0, 10, 6, t3)]
    first = update_history(spark, path, prof(spark, rows))
    got = sorted((r.distinct_values, r.valid_from, r.valid_to, r.is_current) for r in first.collect())
    assert got == [(5, naive(t1), naive(t3), False), (6, naive(t3), None, True)]
    closed_files = set(glob.glob(path.replace("file:", "") + "/closed/*.parquet"))
    same = update_history(spark, path, prof(spark, rows))
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, first.collect()))
    more = update_history(spark, path, prof(spark, rows + [("d", "s", "t", "c", 0, 10, 7, t4)]))
    got = sorted((r.distinct_values, r.valid_to, r.is_current) for r in more.collect())
    assert got == [(5, naive(t3), False), (6, naive(t4), False), (7, None, True)]
    assert closed_files <= set(glob.glob(path.replace("file:", "") + "/closed/*.parquet"))


def test_history_places_a_late_load_without_rewriting_closed_files(spark):
    days = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    other = [("d", "s", "t", "other", 0, 1, 1, days[0]), ("d", "s", "t", "other", 0, 2, 1, days[1])]
    on_time = [("d", "s", "t", "c", 0, n, 5, days[i]) for i, n in ((0, 10), (2, 20), (4, 30))]
    late = [("d", "s", "t", "c", 0, 10, 5, days[3]), ("d", "s", "t", "c", 0, 10, 5, days[1])]
    path = new_run_dir(spark, "test-history") + "/h"
    update_history(spark, path, prof(spark, other + on_time))
    files = {f: open(f, "rb").read() for f in glob.glob(path.replace("file:", "") + "/closed/*.parquet")}
    rebuilt = update_history(spark, new_run_dir(spark, "test-history") + "/h", prof(spark, other + on_time + late))
    for _ in range(2):
        got = update_history(spark, path, prof(spark, other + on_time + late))
        assert sorted(map(str, got.collect())) == sorted(map(str, rebuilt.collect()))
        assert got.where("column_name = 'c'").count() == 4
    assert files and all(open(f, "rb").read() == data for f, data in files.items())


def test_hot_copy_groups_are_split_across_tasks(spark):
    from keyscope.operators.quality import dedupe_exact, extra_copies

    # made-up rows: one row repeated 2,501 times, another twice
    rows = [(1, "hot")] * 2501 + [(2, "cold")] * 2 + [(3, "single")]
    dd = dedupe_exact(spark.createDataFrame(rows, "history_id long, code string"))
    extra = extra_copies(dd, copies_per_task=100)
    got = sorted((r.history_id, r.copy_number) for r in extra.collect())
    want = sorted([(1, n) for n in range(2, 2502)] + [(2, 2)])
    assert got == want


def test_conform_and_coerce_profile_columns(spark):
    from keyscope.operators.profile import coerce_counts, conform_profile, union_profiles

    raw = spark.createDataFrame(
        [("d", "s", "t", "c", "1", "7.0", "x"), ("d", "s", "t", "e", "0", "7.5", " 12 ")],
        "database_name string, schema_name string, table_name string, ColumnName string, is_pk string, TotalRows string, distinct_values string",
    )
    fixed = coerce_counts(raw, ["is_pk", "TotalRows", "distinct_values"])
    prof = conform_profile(fixed, {"ColumnName": "column_name", "TotalRows": "total_rows"})
    got = [tuple(r) for r in prof.orderBy("column_name").collect()]
    assert got == [("d", "s", "t", "c", 1, 7, None, None), ("d", "s", "t", "e", 0, None, 12, None)]
    assert union_profiles([prof, prof]).count() == 4
    assert union_profiles([], spark).columns == prof.columns


def test_a_failing_column_count_gives_null_and_the_rest_go_on(spark):
    from keyscope.operators.profile import count_distincts_isolated

    # b_id divides by zero for every row, so counting it fails at run time
    df = spark.range(10).select(
        F.col("id").alias("a_id"), (F.lit(1) / (F.col("id") - F.col("id"))).alias("b_id"), F.lit(None).cast("int").alias("c_id")
    )
    assert count_distincts_isolated(df, ["a_id", "b_id", "c_id"]) == {"a_id": 10, "b_id": None, "c_id": 0}


def test_distinct_counts_under_a_collation(spark):
    from keyscope.operators.profile import count_distincts_isolated

    # made-up codes that differ only in case and trailing spaces
    df = spark.createDataFrame([("a", 1), ("A", 1), ("a  ", 2), ("b", None)], "code_id string, n_id int")
    assert count_distincts_isolated(df, ["code_id", "n_id"]) == {"code_id": 4, "n_id": 2}
    assert count_distincts_isolated(df, ["code_id", "n_id"], collation="UTF8_LCASE_RTRIM") == {"code_id": 2, "n_id": 2}


def test_row_rules_are_counted_in_the_profiling_scan(spark):
    from keyscope.operators.profile import count_and_match

    scanned = spark.sparkContext.accumulator(0)

    def through(batches):
        for batch in batches:
            scanned.add(batch.num_rows)
            yield batch

    rows = spark.range(10).selectExpr("id AS a_id", "nullif(id % 3, 0) AS b_id", "id % 2 AS parity")
    table = rows.mapInArrow(through, rows.schema)
    conditions = ["true", "b_id IS NULL", "parity = 1 AND b_id = 1", "b_id > 1", "no_such_column > 1"]
    n, distinct, matching = count_and_match(table, ["a_id", "b_id"], conditions)
    assert (n, distinct) == (10, {"a_id": 10, "b_id": 2})
    assert matching == dict(zip(conditions, [10, 4, 2, 3, None], strict=True))
    assert scanned.value == 10
    broken = "assert_true(a_id < 5) IS NULL"  # raises for some rows
    assert count_and_match(rows, ["a_id"], [broken, "parity = 0"]) == (10, {"a_id": 10}, {broken: None, "parity = 0": 5})
    assert count_and_match(rows.limit(0), ["a_id"], ["true"]) == (0, {"a_id": 0}, {"true": 0})


def test_history_run_stopped_between_its_writes_leaves_no_repeats(spark, tmp_path, monkeypatch):
    import datetime as dt

    from keyscope.operators import history

    def load(day, rows):
        return ("d", "s", "t", "XId", 1, rows, rows, dt.datetime(2025, 1, day))

    def profile(*rows):
        return spark.createDataFrame(list(rows), history.HISTORY_SCHEMA.split(", valid_from")[0] + ", load_ts timestamp")

    path = str(tmp_path / "history")
    history.update_history(spark, path, profile(load(1, 10)))
    both = profile(load(1, 10), load(2, 20))
    with monkeypatch.context() as patch:
        patch.setattr(history, "publish", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.update_history(spark, path, both)
    assert history.update_history(spark, path, both).count() == 2


def test_a_missing_export_gets_no_counts_and_the_run_goes_on(spark, sf001):
    from keyscope.plans import jobs
    from keyscope.sources.warehouse import DEFAULT_EXPORTS

    lost, *kept = DEFAULT_EXPORTS
    manifest = {**DEFAULT_EXPORTS, lost: "no_such_export"}
    rows = jobs.profile_keys(spark, sf001, manifest=manifest).collect()
    counted = {t3: {r.distinct_values is not None for r in rows if tuple(r)[:3] == t3} for t3 in DEFAULT_EXPORTS}
    assert counted[lost] <= {False} and any(True in counted[t3] for t3 in kept)
    assert len(rows) == jobs.profile_keys(spark, sf001).count()

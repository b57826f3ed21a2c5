"""Streaming jobs: restart without double counting, and the upsert rule
against a row-by-row replay."""

from __future__ import annotations

import datetime as dt
import random

from keyscope.plans import jobs
from keyscope.schemas import PROFILE_SCHEMA
from keyscope.session import new_run_dir
from keyscope.streaming import jobs as streams


def replay(rows):
    """Apply profile rows one by one in load_ts order (brute force)."""
    state = {}
    for r in sorted(rows, key=lambda r: r[7]):
        key, counts = r[:4], r[4:7]
        if key not in state or state[key][4:7] != counts:
            state[key] = r
    return state


def test_upsert_sequence_matches_replay(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for k in range(30):
        for step in rnd.sample(range(40), rnd.randint(1, 8)):
            counts = rnd.choice([(0, 10, 5), (0, 10, None), (0, 11, 5), (1, 10, 5)])
            rows.append(("d", "s", "t", f"c{k}", *counts, base + dt.timedelta(days=step)))
    empty = spark.createDataFrame([], PROFILE_SCHEMA)
    got = {tuple(r)[:4]: tuple(r) for r in streams.upsert_sequence(empty, spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()}
    want = replay(rows)
    assert set(got) == set(want)
    for key, r in want.items():
        assert got[key][4:7] == r[4:7] and got[key][7] == r[7].replace(tzinfo=None)
    # applying the same rows again changes nothing
    state = streams.upsert_sequence(empty, spark.createDataFrame(rows, PROFILE_SCHEMA))
    again = {tuple(r)[:4]: tuple(r) for r in streams.upsert_sequence(state, spark.createDataFrame(rows, PROFILE_SCHEMA)).collect()}
    assert again == got


def test_key_profile_stream_resumes_without_counting_twice(spark):
    run = new_run_dir(spark, "test-stream")
    src = run + "/in"
    schema = "history_id long, trip_id long, note string"
    spark.createDataFrame([(1, 7, None), (2, 7, "x"), (2, 7, "x")], schema).coalesce(1).write.parquet(src + "/a")
    def stream():
        return streams.read_stream(spark, src + "/*", "t", spark.createDataFrame([], schema).schema, pattern="part-*")

    for q in streams.start_key_profile(stream(), "t", run + "/out", run + "/cp"):
        streams.run_available(q)
    spark.createDataFrame([(3, None, None)], schema).coalesce(1).write.parquet(src + "/b")
    for q in streams.start_key_profile(stream(), "t", run + "/out", run + "/cp"):
        streams.run_available(q)
    for q in streams.start_key_profile(stream(), "t", run + "/out", run + "/cp"):
        streams.run_available(q)
    got = {r.column_name: (r.total_rows, r.null_rows, r.distinct_values) for r in streams.key_profile_result(spark, "t", run + "/out").collect()}
    assert got == {"history_id": (4, 0, 3), "trip_id": (4, 1, 1)}


def test_streaming_upsert_job_matches_replay_of_the_stored_profile(spark, sf001):
    from collections import Counter

    from keyscope.plans import jobs
    from keyscope.sources.warehouse import read_table

    rows = [tuple(r) for r in read_table(spark, sf001, "key_profile").collect()]
    ties = Counter((r[:4], r[7]) for r in rows)
    open_keys = {k for (k, ts), n in ties.items() if n > 1 and len({r[4:7] for r in rows if r[:4] == k and r[7] == ts}) > 1}
    got = {tuple(r)[:4]: tuple(r) for r in jobs.streaming_profile_upsert(spark, sf001).collect()}
    want = replay(rows)
    assert set(got) == set(want)
    for key, r in want.items():
        if key not in open_keys:
            assert got[key] == r


def test_preview_rows_are_input_rows(spark, sf001):
    from collections import Counter

    from keyscope.plans import jobs
    from keyscope.sources.warehouse import read_table

    source = Counter(tuple(r) for r in read_table(spark, sf001, "key_profile").collect())
    shown = Counter(tuple(r) for r in jobs.preview_rows(spark, sf001, n=7).collect())
    assert sum(shown.values()) == min(7, sum(source.values()))
    assert all(source[row] >= n for row, n in shown.items())


def test_streams_read_folder_exports_like_single_files(spark, sf001, tmp_path):
    from keyscope.plans import jobs

    names = ("trip_history", "job_registry", "key_profile")
    for name in names:
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (jobs.streaming_key_profile, jobs.late_history_rows, jobs.streaming_worklist, jobs.streaming_profile_upsert):
        whole, parts = (job(spark, folder) for folder in (sf001, str(tmp_path)))
        assert whole.count() == parts.count() > 0
        if job is not jobs.streaming_profile_upsert:  # equal load times can be applied in either order there
            assert whole.exceptAll(parts).count() == 0


def test_upsert_stream_places_rows_that_arrive_in_a_later_batch(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
    key, other = ("d", "s", "t", "a"), ("d", "s", "t", "b")
    arrivals = [
        [(*key, 0, 10, 5, day[0]), (*key, 0, 10, 5, day[4]), (*other, 0, 1, 1, day[0])],
        [(*key, 0, 20, 5, day[2])],
        [(*key, 0, 20, 5, day[1])],
    ]
    run = new_run_dir(spark, "test-upsert")
    for rows in arrivals:
        spark.createDataFrame(rows, PROFILE_SCHEMA).coalesce(1).write.mode("append").parquet(run + "/in")
        stream = streams.read_stream(spark, run + "/in", "t", PROFILE_SCHEMA, pattern="part-*")
        streams.run_available(streams.start_profile_upsert(stream, run + "/table", run + "/cp"))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in streams.read_current(spark, run + "/table").collect()}
    want = replay([r for rows in arrivals for r in rows])
    assert got == {k: (*r[4:7], r[7].replace(tzinfo=None)) for k, r in want.items()}


def test_an_upsert_batch_reads_the_log_of_its_own_keys(spark, sf001, tmp_path):
    schema = jobs._profile(spark, sf001).schema
    stream = streams.read_stream(spark, sf001, "key_profile", schema)
    table = str(tmp_path / "profile")
    streams.run_available(streams.start_profile_upsert(stream, table, str(tmp_path / "checkpoint")))
    every = streams.logged_rows(spark, table + "/loads", list(range(streams.LOG_PARTS)))
    some = streams.logged_rows(spark, table + "/loads", [3])
    assert every.count() == jobs._profile(spark, sf001).count() and 0 < some.count() < every.count() / 16
    assert len(some.inputFiles()) <= len(every.inputFiles())
    assert "PartitionFilters: [isnotnull(part" in some._jdf.queryExecution().toString()

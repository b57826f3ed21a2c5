"""The learned classifiers: held-out accuracy on made-up separable keys."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keyscope.operators import learn
from keyscope.operators.score import discover_lookups
from keyscope.schemas import PROFILE_SCHEMA

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_lookup_classifier_scores_only_undecided_keys(spark, sf001):
    from keyscope.plans import jobs

    out = jobs.lookup_classifier(spark, sf001)
    rows = out.collect()
    assert rows and all(0.0 <= r.lookup_probability <= 1.0 for r in rows)
    lk = jobs._lookup(spark, sf001)
    assert out.count() <= lk.filter("is_pk = 1").count()


def test_lookup_classifier_held_out_accuracy(spark):
    rnd = random.Random(5)
    prof, regs, truth = [], [], {}
    for i in range(160):
        is_lookup = i % 2 == 0
        name = f"{'Status' if is_lookup else 'Event'}{i}"
        rows = rnd.randint(3, 300) if is_lookup else rnd.randint(200_000, 9_000_000)
        prof.append(("d", "s", name, f"{name}Id", 1, rows, rows))
        for j in range(rnd.randint(2, 5) if is_lookup else rnd.randint(0, 1)):
            prof.append(("d", "s", f"Fact{i}_{j}", f"{name}Id", 0, 10_000, min(rows, 9_000)))
        truth[name] = is_lookup
        if i < 120:
            regs.append(("d", "s", name, f"{name}Id", "YES" if is_lookup else " no", TS))
    lk = discover_lookups(spark.createDataFrame([(*r, TS) for r in prof], PROFILE_SCHEMA))
    reg_df = spark.createDataFrame(regs, "database_pk string, schema_pk string, table_pk string, pk_name_id string, decision string, registered_at timestamp")
    scored = learn.lookup_classifier(lk, reg_df).collect()
    assert len(scored) == 40
    right = sum(1 for r in scored if r.predicted_lookup == truth[r.table_name])
    assert right / len(scored) >= 0.9


def test_pk_column_classifier_proposes_one_key_per_table(spark, sf001):
    from keyscope.plans import jobs

    rows = jobs.pk_column_classifier(spark, sf001).collect()
    per_table = {}
    for r in rows:
        per_table.setdefault((r.database_name, r.schema_name, r.table_name), []).append(r)
    for group in per_table.values():
        assert sum(1 for r in group if r.rank == 1) == 1
        assert sum(1 for r in group if r.proposed) <= 1


def test_pk_column_classifier_finds_hidden_keys(spark, sf001):
    """A third of the tables are treated as if they declared no key; their own key should be proposed."""
    from keyscope.plans import jobs
    from keyscope.schemas import K4, T3
    from keyscope.sources import catalog
    from keyscope.sources.warehouse import read_catalog

    cat = read_catalog(spark, sf001)
    flags = catalog.flag_primary_keys(cat)
    hidden = flags.groupBy(*T3).agg(F.sum("is_pk").alias("keys")).where((F.col("keys") == 1) & (F.xxhash64(*T3) % 3 == 0)).select(*T3)
    columns = catalog.catalog_columns(cat).join(flags.select(*K4), K4, "left_semi")
    found = learn.pk_column_classifier(columns, flags, hidden, jobs._latest(spark, sf001)).where("rank = 1")
    rows = found.join(flags.select(*K4, "is_pk"), K4).collect()
    assert len(rows) >= 10 and sum(r.is_pk for r in rows) >= 0.85 * len(rows)

"""Discovery on exports alone, delivered profiles, rebuilt databases, new registry jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyscope.config import RegistryConfig
from keyscope.operators import exports, profile, registry, score
from keyscope.plans import jobs
from keyscope.schemas import REGISTRY_SCHEMA, T3
from keyscope.sources.warehouse import read_catalog, read_registry, read_table

DAY = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 6)]


def test_value_references_ignore_names_and_widths(spark):
    tables = {
        "color": spark.createDataFrame([(1,), (2,), (3,), (None,)], "code_id int"),
        "car": spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None)], "carKey bigint, paint_id bigint"),
        "empty": spark.createDataFrame([], "other_id bigint"),
    }
    got = {tuple(r) for r in exports.value_references(tables).collect()}
    assert got == {("car", "paint_id", "color", "code_id", 2, 2, 1.0, 2 / 3)}


def test_an_export_that_fails_to_count_leaves_null(spark):
    broken = spark.createDataFrame([(1, "x")], "a_id int, b_id string").select(
        "a_id", F.expr("CASE WHEN b_id = 'x' THEN raise_error('broken') END").cast("int").alias("b_id")
    )
    rows = exports.export_profile(spark, {"t": broken}, {"t": ("a_id",)}).collect()
    assert {(r.column_name, r.is_pk, r.distinct_values) for r in rows} == {("a_id", 1, 1), ("b_id", 0, None)}


def test_prefixes_are_dropped_to_link_exports(spark):
    tables = {
        "nation": spark.createDataFrame([(1,), (2,)], "n_nationkey int"),
        "shop": spark.createDataFrame([(7, 1), (7, 1)], "SHOP_ID int, S_NATIONKEY int"),
    }
    found = exports.export_lookups(exports.export_profile(spark, tables, {"nation": ("n_nationkey",)}))
    linked = {r.column_name: (r.table_name_pk, r.pk_num_fk_columns, r.pk_avg_fk_ratio, r.lookup_class) for r in found.collect()}
    assert linked["S_NATIONKEY"] == ("nation", 2, 0.75, "STRONG")
    assert linked["SHOP_ID"] == (None, None, None, "OTHER")


def test_cutoffs_give_a_row_each_even_without_reviews(spark):
    none = spark.createDataFrame([], "total_rows bigint, table_name string, num_fk_columns bigint, avg_fk_ratio double, decision string")
    assert [tuple(r) for r in score.evaluate_cutoffs(none, (0.5,)).collect()] == [(0.5, 0, 0, 0, 0, None, None)]


def test_latest_loads_set_conflicting_keys_aside(spark):
    loads = spark.createDataFrame(
        [
            ("d", "s", "t", "a", "1.0", " 12.0 ", "12", DAY[0]),
            ("d", "s", "t", "a", "1", "12", "12.00", DAY[0]),
            ("d", "s", "t", "b", "0", "12", "5", DAY[0]),
            ("d", "s", "t", "b", "0", "12", "6", DAY[0]),
            ("d", "s", "t", "c", "0", "1,200", "7.5", DAY[1]),
            ("d", "s", "t", "c", "0", "12", "6", DAY[0]),
            ("d", "s", "t", "e", "0", "99999999999999999999", "1e3", DAY[0]),
        ],
        "source_db string, source_schema string, source_table string, source_column string, "
        "is_pk string, total_rows string, distinct_values string, loaded_at timestamp",
    )
    settled, conflicts = profile.latest_loads(profile.conform_loads(loads))
    got = {r.column_name: (r.is_pk, r.total_rows, r.distinct_values) for r in settled.collect()}
    assert got == {"a": (1, 12, 12), "c": (0, None, None), "e": (0, None, None)}
    assert sorted((r.column_name, r.distinct_values) for r in conflicts.collect()) == [("b", 5), ("b", 6)]


def test_new_jobs_extend_the_worklist_by_exactly_their_tables(spark, sf001):
    new = jobs.register_lookup_jobs(spark, sf001)
    old = read_registry(spark, sf001)
    assert new.count() > 0 and new.join(old, "job_id").count() == 0
    both = old.unionByName(new.select(*REGISTRY_SCHEMA.fieldNames()))
    before, added, after = ({tuple(r) for r in df.collect()} for df in (
        registry.build_worklist(old), new.select(*T3), registry.build_worklist(both)))
    assert after == before | added and not before & added
    regs, tables = read_table(spark, sf001, "lookup_registrations"), read_catalog(spark, sf001).tables
    assert registry.missing_lookup_jobs(regs, both, tables, DAY[0]).count() == 0


def test_worklist_parameters(spark, sf001):
    some = jobs.build_worklist(spark, sf001, RegistryConfig(databases=("fleet_ops",))).collect()
    assert {r.database_name for r in some} == {"fleet_ops"}

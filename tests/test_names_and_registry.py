"""Identifier handling and the registry worklist on small made-up rows."""

from __future__ import annotations

import datetime as dt


from keyscope.config import RegistryConfig
from keyscope.functions.names import is_key_name, json_scalar, strip_space
from keyscope.operators.registry import build_worklist, registry_catalog_mismatch, registry_quarantine
from keyscope.schemas import REGISTRY_SCHEMA

TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def test_json_scalar_keeps_scalars_only(spark):
    rows = [
        ('{"a": "x"}', "x"),
        ('{"a": 12}', "12"),
        ('{"a": 1.50}', "1.50"),
        ('{"b": [2, "1 \\" 3"], "a": -10.0}', "-10.0"),
        ('{"b": {"a": 7}, "a":1e3, "c": "4"}', "1e3"),
        ('{"a": 12345678901234567890123456789012345678901234.50}', "12345678901234567890123456789012345678901234.50"),
        ('{"a": "1.50"}', "1.50"),
        ('{"a": 01}', None),
        ('{"a": true}', "true"),
        ('{"a": null}', None),
        ('{"a": {"b": 1}}', None),
        ('{"a": [1]}', None),
        ('{"b": 1}', None),
        ("{not json", None),
        (None, None),
        ("[1, 2]", None),
    ]
    df = spark.createDataFrame(rows, "c string, want string")
    got = df.select(json_scalar("c", "a").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_strip_space_removes_unicode_padding_only(spark):
    rows = [(" a b\t",), (" geo\n",), ("　x ",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(strip_space("s")).collect()]
    assert got == ["a b", "geo", "x", "", None]


def test_key_name_ignores_case_and_keeps_suffix_rule(spark):
    names = ["SiteId", "site_id", "UUID", "Paid", "IsValid", "SortKey", "Code", "ID"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.k for r in df.select("n", is_key_name("n").alias("k")).collect()}
    assert got == {"SiteId": True, "site_id": True, "UUID": True, "Paid": True, "IsValid": True,
                   "SortKey": False, "Code": False, "ID": True}


def _registry(spark, rows):
    return spark.createDataFrame([(i, *r, TS) for i, r in enumerate(rows)], REGISTRY_SCHEMA)


def cfg(db, sc, tb, **extra):
    import json

    return json.dumps({"database_name": db, "schema_name": sc, "table_name": tb, **extra})


def test_worklist_filters_extracts_strips_and_dedupes(spark):
    rows = [
        ("sqlserver", "extraction", True, cfg("db", " geo", "sites")),
        ("sqlserver", "extraction", True, cfg("db", "geo\t", "sites")),  # same table, padded
        ("sqlserver", "extraction", False, cfg("db", "x", "off")),
        ("sqlserver", "extraction", None, cfg("db", "x", "unknown")),
        ("SQLServer", "extraction", True, cfg("db", "x", "other_case_type")),
        ("sqlserver", "load", True, cfg("db", "x", "other_table_type")),
        ("sqlserver", "extraction", True, '{"database_name": "db", "schema_name": null, "table_name": "t"}'),
        ("sqlserver", "extraction", True, '{"database_name": "db", "schema_name": {"x": 1}, "table_name": "t"}'),
        ("sqlserver", "extraction", True, "{broken"),
        ("sqlserver", "extraction", True, cfg("DB", "x", "case_kept")),
        ("sqlserver", "extraction", True, cfg("db", "", "empty_schema")),
    ]
    got = sorted(tuple(r) for r in build_worklist(_registry(spark, rows)).collect())
    assert got == [("DB", "x", "case_kept"), ("db", "", "empty_schema"), ("db", "geo", "sites")]


def test_worklist_allowlist_is_case_sensitive(spark):
    rows = [
        ("sqlserver", "extraction", True, cfg("fleet", "s", "a")),
        ("sqlserver", "extraction", True, cfg("Fleet", "s", "b")),
    ]
    got = build_worklist(_registry(spark, rows), RegistryConfig(databases=("fleet",))).collect()
    assert [tuple(r) for r in got] == [("fleet", "s", "a")]


def test_empty_registry_gives_typed_empty_worklist(spark):
    got = build_worklist(spark.createDataFrame([], REGISTRY_SCHEMA))
    assert got.count() == 0 and got.columns == ["database_name", "schema_name", "table_name"]


def test_quarantine_gives_first_failing_rule(spark):
    rows = [
        ("postgres", "extraction", False, "{broken"),
        ("sqlserver", "extraction", None, "{broken"),
        ("sqlserver", "extraction", True, "{broken"),
        ("sqlserver", "extraction", True, cfg("db", "s", "ok")),
    ]
    got = {r.job_id: r.reason for r in registry_quarantine(_registry(spark, rows)).collect()}
    assert got == {0: "other_source", 1: "disabled", 2: "bad_config"}


def test_catalog_mismatch_reports_near_spellings(spark):
    work = spark.createDataFrame([("db", "geo", "Sites"), ("db", "geo", "gone"), ("db", "geo", "ok")], "database_name string, schema_name string, table_name string")
    cat = spark.createDataFrame([("db", "geo", "sites "), ("db", "geo", "ok")], "database_name string, schema_name string, table_name string")
    got = sorted(tuple(r) for r in registry_catalog_mismatch(work, cat).collect())
    assert got == [("db", "geo", "Sites", True), ("db", "geo", "gone", False)]


def test_jdbc_reader_validates_its_arguments(spark):
    import pytest

    from keyscope.sources.jdbc import quote_identifier, scan_jdbc

    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none")
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none", table="t", partition_column="id")
    assert quote_identifier("odd]name") == "[odd]]name]"


def test_live_catalog_has_the_exported_shape(spark, sf001):
    """The JDBC catalog reader, fed by a stand-in reader that serves the
    exported views per database, yields the catalog the jobs expect."""
    from keyscope.sources import catalog as views
    from keyscope.sources.jdbc import CATALOG_QUERIES, read_catalog_jdbc
    from keyscope.sources.warehouse import read_catalog, read_table

    by_query = {q: name for name, q in CATALOG_QUERIES.items()}

    def stand_in(spark, url, query=None, options=None):
        db = url.rsplit("=", 1)[1]
        df = read_table(spark, sf001, by_query[query])
        return df.filter(df.database_name == db).drop("database_name")

    dbs = [r[0] for r in read_table(spark, sf001, "db_tables").select("database_name").distinct().collect()]
    live = read_catalog_jdbc(spark, {d: f"jdbc:sqlserver://host;databaseName={d}" for d in dbs}, reader=stand_in)
    exported = read_catalog(spark, sf001)
    a = sorted(map(tuple, views.flag_primary_keys(live).collect()))
    b = sorted(map(tuple, views.flag_primary_keys(exported).collect()))
    assert a == b and a

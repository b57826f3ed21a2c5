"""Ready-to-run jobs over a warehouse export folder.

Each function takes a SparkSession and the folder holding the exported tables
(one Parquet dataset per table) and returns a DataFrame. Jobs that store
tables keep them under a fresh folder inside the session's shared work folder
(spark.checkpoint.dir), seeded from the export, so runs never touch the export
itself and never see each other's state. The operators they compose live in
``keyscope.operators``, ``keyscope.sources`` and ``keyscope.sinks`` and take
DataFrames, for use inside other Spark applications.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyscope.config import DiscoveryConfig, RegistryConfig
from keyscope.functions.names import dotted, is_key_name
from keyscope.operators import approx, audit, exports, fill, graph, growth, history, keys, learn, link, profile, quality, ranges, registrations, registry, score
from keyscope.plans import checks as row_checks
from keyscope.plans.refresh import ProfileRun, full_lookup_refresh as refresh_run, replace_databases, run_folder
from keyscope.plans.refresh import store_profile as merge_batch
from keyscope.schemas import K4, LOOKUP_SCHEMA, PROFILE_COLUMNS, PROFILE_SCHEMA, REGISTRY_SCHEMA, T3
from keyscope.session import new_run_dir
from keyscope.sinks.files import write_text_lines as write_lines
from keyscope.sinks.tables import ensure_table, extend_table, publish, read_current, write_dataset
from keyscope.sources import catalog as catalog_views
from keyscope.sources.warehouse import (
    CATALOG_KEYS,
    DEFAULT_EXPORTS,
    read_catalog,
    read_exports,
    read_registry,
    read_table,
)
from keyscope.streaming import jobs as streams

log = logging.getLogger(__name__)

# Run timestamp used when a job is not given one: the export's as-of time, so
# that repeated runs over one export stamp their rows alike.
EXPORT_AS_OF = _dt.datetime(2026, 7, 1, tzinfo=_dt.timezone.utc)

# Referring column -> referenced column checked by default between the
# exported tables: (child table, child column, parent table, parent column).
DEFAULT_REFERENCES = [
    ("trip_history", "site_id", "sites", "site_id"),
    ("bills", "trip_id", "trip_history", "trip_id"),
    ("bills", "order_id", "trip_history", "order_id"),
]

# Exported tables searched for lookups by default, with their primary keys.
EXPORT_PRIMARY_KEYS = {
    "customer": ("c_custkey",),
    "supplier": ("s_suppkey",),
    "part": ("p_partkey",),
    "orders": ("o_orderkey",),
    "nation": ("n_nationkey",),
    "region": ("r_regionkey",),
    "events": ("event_id",),
    "documents": ("doc_id",),
    "embeddings": ("vec_id",),
    "pages": ("page_id",),
    "benchmark": ("item_id",),
    "conversations": ("conv_id", "turn"),
    "lineitem": (),
    "labels": (),
}

# Tables searched by default for references that only their values show.
VALUE_TABLES = ("sites", "trip_history", "bills", "customer", "supplier", "part", "orders", "lineitem", "nation", "region")

# Tables searched by default for the columns that identify a row.
KEYED_TABLES = (*VALUE_TABLES, "events", "documents", "embeddings", "pages", "labels", "conversations", "benchmark")

# When a row of each growing table was added.
TABLE_TIMES = {"sites": "updated_at", "trip_history": "ingest_ts", "bills": "created_at"}

# Columns that the large tables are split on for a parallel read.
RANGE_COLUMNS = {"sites": "city_id", "trip_history": "trip_id", "bills": "payee_id"}

# What must hold for the rows of the exported source tables.
SOURCE_RULES = (
    row_checks.RowRule("sites are there", ("fleet_ops", "geo", "sites"), min_rows=1),
    row_checks.RowRule("sites have an address", ("fleet_ops", "geo", "sites"), "trim(address_line) = ''", max_rows=0),
    row_checks.RowRule("trip events are there", ("fleet_ops", "trips", "trip_history"), min_rows=1),
    row_checks.RowRule("trip events arrive after they happen", ("fleet_ops", "trips", "trip_history"), "ingest_ts < event_ts", max_rows=0),
    row_checks.RowRule("bills are there", ("fleet_ops", "billing", "bills"), min_rows=1),
    row_checks.RowRule("paid bills name their payee", ("fleet_ops", "billing", "bills"), "paid AND payee_id IS NULL", max_rows=0),
)

# Site columns whose functional dependencies are tested.
SITE_KEYS = ["city_id", "state_id", "zip_id", "country_id"]


# -- inputs ----------------------------------------------------------------------


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_profile")


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return link.latest_profile(_profile(spark, folder))


def _lookup(spark: SparkSession, folder: str, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    return score.discover_lookups(_profile(spark, folder), cfg)


def _sources(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Exported source tables by their exported name."""
    return {name: read_table(spark, folder, name) for name in DEFAULT_EXPORTS.values()}


def _worklist(spark: SparkSession, folder: str, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    return registry.build_worklist(read_registry(spark, folder), cfg)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- registry and catalog --------------------------------------------------------


def build_worklist(spark: SparkSession, folder: str, cfg: RegistryConfig = RegistryConfig()) -> DataFrame:
    """The clean, distinct list of tables that enabled extraction jobs ingest."""
    return _worklist(spark, folder, cfg)


def register_lookup_jobs(spark: SparkSession, folder: str, updated_at=EXPORT_AS_OF) -> DataFrame:
    """Ingestion jobs for registered lookup tables that have none, appended to the registry; returns the new ones."""
    run = new_run_dir(spark, "register_lookup_jobs")
    reg = read_registry(spark, folder)
    registered = read_table(spark, folder, "lookup_registrations")
    new = registry.missing_lookup_jobs(registered, reg, read_catalog(spark, folder).tables, updated_at)
    new = write_dataset(new, run + "/new_jobs")
    publish(reg.unionByName(new.select(*reg.columns)), run + "/job_registry")
    return new


def registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry job with the three table names read from its JSON
    configuration and stripped of surrounding white space (NULL when absent
    or not a scalar), before any job is filtered out."""
    named = registry.extract_names(read_registry(spark, folder))
    return named.select("job_id", "source_type", "table_type", "enabled", "database_name", "schema_name", "table_name")


def worklist_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Key-like catalog columns of the worklist tables with their PK flag and
    statistics row count: the profile before distinct values are counted."""
    return profile.worklist_key_columns(_worklist(spark, folder), read_catalog(spark, folder))


def registry_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Registry jobs the worklist drops, each with the first rule it fails.

    The worklist and the quarantined jobs are written side by side.
    """
    run = new_run_dir(spark, "registry_quarantine")
    reg = read_registry(spark, folder)
    write_dataset(registry.build_worklist(reg), run + "/worklist")
    return write_dataset(registry.registry_quarantine(reg), run + "/quarantine")


def registry_catalog_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Worklist tables missing from the catalog, and whether a near spelling exists."""
    return registry.registry_catalog_mismatch(_worklist(spark, folder), read_catalog(spark, folder).tables)


def unregistered_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables that no enabled extraction job ingests."""
    cat = read_catalog(spark, folder)
    return registry.unregistered_source_tables(
        _worklist(spark, folder), cat.tables, catalog_views.table_row_counts(cat)
    )


def flag_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every key-like catalog column flagged as a PK member or not."""
    return catalog_views.flag_primary_keys(read_catalog(spark, folder))


def catalog_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every declared primary key, whatever their names."""
    return catalog_views.catalog_primary_keys(read_catalog(spark, folder))


def composite_pk_members(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose primary key has several columns, in key order."""
    return catalog_views.composite_pk_members(read_catalog(spark, folder))


def table_row_counts_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every catalog table from heap or clustered statistics."""
    return catalog_views.table_row_counts_stats(read_catalog(spark, folder))


def tables_without_pk(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog tables that declare no primary key."""
    return catalog_views.tables_without_pk(read_catalog(spark, folder))


def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per database schema: tables, columns, key columns, PKs, statistics rows."""
    return catalog_views.catalog_inventory(read_catalog(spark, folder))


# -- profiling and the stored profile --------------------------------------------


def profile_keys(spark: SparkSession, folder: str, load_ts=EXPORT_AS_OF, manifest: dict | None = None) -> DataFrame:
    """The profile batch of one run, staged for the merge.

    ``manifest`` names the export that holds each catalog table, by database,
    schema and table; so do the two jobs below.
    """
    run = ProfileRun(spark, new_run_dir(spark, "profile_keys"), load_ts)
    return run.run(
        _worklist(spark, folder), read_catalog(spark, folder), read_exports(spark, folder, manifest)
    )


def check_profiled_tables(
    spark: SparkSession,
    folder: str,
    rules: tuple[row_checks.RowRule, ...] = SOURCE_RULES,
    load_ts=EXPORT_AS_OF,
    manifest: dict | None = None,
) -> DataFrame:
    """Check the rows of the source tables in the scans that profile their keys; one row per rule."""
    run = ProfileRun(spark, new_run_dir(spark, "check_profiled_tables"), load_ts, rules=rules)
    run.run(_worklist(spark, folder), read_catalog(spark, folder), read_exports(spark, folder, manifest))
    return run.rule_results()


def store_profile(spark: SparkSession, folder: str, load_ts=EXPORT_AS_OF, manifest: dict | None = None) -> DataFrame:
    """Profile the worklist and merge the batch into the stored profile."""
    state = new_run_dir(spark, "store_profile")
    run = ProfileRun(spark, run_folder(state, load_ts), load_ts)
    return run.profile_and_merge(
        _worklist(spark, folder),
        read_catalog(spark, folder),
        read_exports(spark, folder, manifest),
        state + "/key_profile",
        seed=_profile(spark, folder),
    )


def full_lookup_refresh(spark: SparkSession, folder: str, load_ts=EXPORT_AS_OF, manifest: dict | None = None) -> DataFrame:
    """Worklist, profile, merge, discovery, publish and audit in one run."""
    state = new_run_dir(spark, "full_lookup_refresh")
    return refresh_run(
        spark,
        state,
        read_registry(spark, folder),
        read_catalog(spark, folder),
        read_exports(spark, folder, manifest),
        read_table(spark, folder, "lookup_registrations"),
        load_ts,
        profile_seed=_profile(spark, folder),
    )


def rebuild_database_profile(
    spark: SparkSession,
    folder: str,
    cfg: RegistryConfig = RegistryConfig(databases=("fleet_ops",)),
    load_ts=EXPORT_AS_OF,
    manifest: dict | None = None,
) -> DataFrame:
    """Profile the databases of ``cfg`` afresh and replace their part of the stored profile.

    Stale and repeated rows of these databases go; a database without new rows keeps its own.
    """
    state = new_run_dir(spark, "rebuild_database_profile")
    run = ProfileRun(spark, run_folder(state, load_ts), load_ts)
    batch = run.run(_worklist(spark, folder, cfg), read_catalog(spark, folder), read_exports(spark, folder, manifest))
    return replace_databases(spark, state + "/key_profile", batch, seed=_profile(spark, folder))


def import_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Merge profile batches delivered from outside into the stored profile.

    Keys whose latest load holds different counts are written to a quarantine table instead.
    """
    state = new_run_dir(spark, "import_profile")
    settled, conflicts = profile.latest_loads(profile.conform_loads(read_table(spark, folder, "profile_loads")))
    write_dataset(conflicts, state + "/quarantine")
    table = state + "/key_profile"
    ensure_table(spark, table, PROFILE_SCHEMA, seed=_profile(spark, folder))
    return merge_batch(spark, table, write_dataset(settled, state + "/batch"), only_newer=True)


def replay_lookup_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each key's link or lookup class changed, over all delivered profile batches."""
    return history.replay_lookups(profile.conform_loads(read_table(spark, folder, "profile_loads")))


def profile_drift(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh batch against the stored profile: new, gone, changed or same."""
    return history.profile_drift(_latest(spark, folder), profile_keys(spark, folder))


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Validity-dated versions of each key's counts, written as a history table."""
    state = new_run_dir(spark, "profile_history")
    return history.update_history(spark, state + "/history", _profile(spark, folder))


def stale_profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored profile rows for columns the catalog no longer has."""
    cols = catalog_views.catalog_columns(read_catalog(spark, folder))
    return history.stale_profile_rows(_profile(spark, folder), cols)


def profile_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per database: how many catalog key columns the stored profile covers,
    and the oldest and newest load of the covered ones."""
    cat = read_catalog(spark, folder)
    keys = catalog_views.catalog_columns(cat).filter(is_key_name("column_name"))
    return history.profile_coverage(keys, _latest(spark, folder))


def sort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile ordered by its key (code-point order)."""
    return _profile(spark, folder).select(*PROFILE_COLUMNS).orderBy(*K4)


def preview_rows(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """A quick look at a few stored profile rows, in no set order."""
    return _profile(spark, folder).select(*PROFILE_COLUMNS).limit(n)


ADDED_FIELDS = [
    T.StructField("is_lookup_flag", T.BooleanType()),
    T.StructField("lookup_class", T.StringType()),
    T.StructField("is_pk", T.LongType()),
]


def add_missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profile extended with the label columns it lacks."""
    table = new_run_dir(spark, "add_missing_columns") + "/key_profile"
    ensure_table(spark, table, PROFILE_SCHEMA, seed=_profile(spark, folder))
    return extend_table(spark, table, ADDED_FIELDS)


def write_text_lines(spark: SparkSession, folder: str, shards: int = 1) -> DataFrame:
    """Dotted key names of the stored profile written as text and read back."""
    lines = _profile(spark, folder).select(dotted(*K4).alias("line"))
    return write_lines(lines, new_run_dir(spark, "write_text_lines") + "/lines", shards)


# -- discovery and audit -----------------------------------------------------------


def discover_lookups(spark: SparkSession, folder: str, cfg: DiscoveryConfig = DiscoveryConfig()) -> DataFrame:
    """Link, score and classify the stored profile; publish the lookup table.

    The enriched intermediate is written and kept beside the published table.
    """
    run = new_run_dir(spark, "discover_lookups")
    # the latest profile feeds several self-joins: compute it once
    latest = write_dataset(_latest(spark, folder), run + "/latest_profile")
    enriched = write_dataset(
        link.resolve_references(latest, cfg.link_scope, cfg.name_prefix_pattern), run + "/enriched"
    )
    return spark.read.schema(LOOKUP_SCHEMA).parquet(publish(score.score_enriched(enriched, cfg), run + "/lookup_table"))


def resolve_references(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched profile: each key column with the PK row it links to."""
    return link.resolve_references(_latest(spark, folder))


def score_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-in, ratio, size class, name score, score and class of every PK row."""
    return score.score_primary_keys(_lookup(spark, folder))


def ambiguous_pk_names(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns left unlinked because several PKs share their name."""
    return link.ambiguous_pk_names(_latest(spark, folder))


def unresolved_key_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Key columns that name no primary key in their database."""
    return link.unresolved_key_columns(_latest(spark, folder))


def inherit_table_pk_names(spark: SparkSession, folder: str, with_column: bool = False) -> DataFrame:
    """Optional fill: unlinked columns take their own table's PK pointer."""
    return fill.inherit_table_pk_names(_lookup(spark, folder), with_column)


def repair_pk_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing key pointers, bring every row's key figures up to date and classify again."""
    return fill.repair_pk_pointers(inherit_table_pk_names(spark, folder, with_column=True))


def inherit_table_pk_full(spark: SparkSession, folder: str) -> DataFrame:
    """Optional fill: non-key columns missing PK fields copy all twelve."""
    return fill.inherit_table_pk_full(_lookup(spark, folder))


def lookup_references(spark: SparkSession, folder: str) -> DataFrame:
    """For each lookup or candidate PK, the tables that refer to it."""
    return audit.lookup_references(_lookup(spark, folder))


def table_lookup_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """For each table, the lookup or candidate PKs its columns refer to."""
    return audit.table_lookup_dependencies(_lookup(spark, folder))


def lookup_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the lookup tables load by load: one that grows may stop being a lookup."""
    loads = profile.conform_loads(read_table(spark, folder, "profile_loads"))
    return history.lookup_growth(_lookup(spark, folder), loads)


def evaluate_lookup_scores(spark: SparkSession, folder: str, cutoffs: tuple[float, ...] = (0.5, 0.6, 0.75)) -> DataFrame:
    """How well cut-offs of the lookup score agree with people's decisions."""
    return score.evaluate_cutoffs(read_table(spark, folder, "lookup_reviews"), cutoffs)


def estimate_lookup_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely people would call each primary key a lookup, by its score and past reviews."""
    return score.lookup_probability(score.score_primary_keys(_lookup(spark, folder)), read_table(spark, folder, "lookup_reviews"))


def consolidate_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """One current decision per registered key, stored; registrations of unknown keys go to a quarantine table."""
    run = new_run_dir(spark, "consolidate_registrations")
    keys_ = catalog_views.catalog_primary_keys(read_catalog(spark, folder))
    settled, unknown = registrations.consolidate_registrations(read_table(spark, folder, "lookup_registrations"), keys_)
    write_dataset(unknown, run + "/quarantine")
    return write_dataset(settled, run + "/registrations")


def near_catalog_names(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """Worklist tables and registered keys that the catalog lacks, with the names they nearly match."""
    cat = read_catalog(spark, folder)
    registered = read_table(spark, folder, "lookup_registrations")
    return registrations.misspelt_names(_worklist(spark, folder), cat.tables, registered, catalog_views.catalog_primary_keys(cat), max_distance)


def _audit(spark: SparkSession, folder: str, ignore_case: bool) -> DataFrame:
    regs = read_table(spark, folder, "lookup_registrations")
    return audit.unregistered_lookups(audit.lookup_candidates(_lookup(spark, folder)), regs, ignore_case)


def lookup_registration_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Unprofiled catalog key columns that name a lookup registered as YES."""
    cat = read_catalog(spark, folder)
    keys = catalog_views.catalog_columns(cat).filter(is_key_name("column_name"))
    return audit.registration_backlog(keys, _profile(spark, folder), read_table(spark, folder, "lookup_registrations"))


def lookup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The keys the audit checks: one row per CANDIDATE row linked to a PK."""
    return audit.lookup_candidates(_lookup(spark, folder))


def audit_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Unregistered or undecided lookup candidates; logs the alert message."""
    # logged and returned, computed once
    found = write_dataset(_audit(spark, folder, ignore_case=True), new_run_dir(spark, "audit_lookups") + "/missing")
    audit.log_alert(audit.missing_lookup_report(found))
    return found


def unregistered_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The older audit, matching registrations case-sensitively."""
    return _audit(spark, folder, ignore_case=False)


def missing_lookup_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-line alert naming every unregistered lookup candidate."""
    report = audit.missing_lookup_report(_audit(spark, folder, ignore_case=True))
    report = write_dataset(report, new_run_dir(spark, "missing_lookup_report") + "/report")
    audit.log_alert(report)
    return report


def case_variant_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Registered keys spelled several ways that differ only in case."""
    return audit.case_variant_registrations(read_table(spark, folder, "lookup_registrations"))


def decision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registered keys whose rows disagree on the decision."""
    return audit.decision_conflicts(read_table(spark, folder, "lookup_registrations"))


def reference_chain_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Each profiled table's depth in the chain of key references."""
    prof = _profile(spark, folder)
    return graph.reference_chain_depth(prof, score.discover_lookups(prof))


def table_reference_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of tables connected by key references, ignoring direction."""
    prof = _profile(spark, folder)
    return graph.table_reference_components(prof, score.discover_lookups(prof))


def transitive_reference_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every table reachable from each table, with the fewest hops."""
    return graph.transitive_reference_closure(_lookup(spark, folder))


def lookup_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup probability of each undecided PK, learned from registrations."""
    return learn.lookup_classifier(_lookup(spark, folder), read_table(spark, folder, "lookup_registrations"))


def pk_column_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed primary keys for tables that declare none, learned from those that do."""
    cat = read_catalog(spark, folder)
    keys = catalog_views.catalog_columns(cat).filter(is_key_name("column_name"))
    return learn.pk_column_classifier(
        keys, catalog_views.flag_primary_keys(cat), catalog_views.tables_without_pk(cat), _latest(spark, folder)
    )


# -- checks on the exported source tables ------------------------------------------


def column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row, NULL and distinct counts of every key column of the exports."""
    return _union([profile.key_column_stats(df, name) for name, df in _sources(spark, folder).items()])


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog distinct estimates of every key column of the exports."""
    return _union([approx.approx_distinct_counts(df, name) for name, df in _sources(spark, folder).items()])


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Values holding at least 1% of a key column, found in bounded memory."""
    return _union([approx.approx_heavy_hitters(df, name) for name, df in _sources(spark, folder).items()])


def approx_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated containment of each referring column in the referenced one."""
    src = _sources(spark, folder)
    return _union(
        [approx.approx_containment(src[ct], cc, src[pt], pc, (ct, cc, pt, pc)) for ct, cc, pt, pc in DEFAULT_REFERENCES]
    )


def _value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _union([quality.key_value_counts(df, name) for name, df in _sources(spark, folder).items()])


def key_value_top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent values of every key column of the exports."""
    return _union(
        [quality.key_value_top_k(quality.key_value_counts(df, name), k) for name, df in _sources(spark, folder).items()]
    )


def key_skew_report(spark: SparkSession, folder: str, threshold: float = 0.01) -> DataFrame:
    """Key values holding at least ``threshold`` of their column's rows."""
    return _union(
        [
            quality.key_skew_report(quality.key_value_counts(df, name), quality.non_null_rows(df, name), threshold)
            for name, df in _sources(spark, folder).items()
        ]
    )


def key_functional_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which site key columns determine which others, and the violations."""
    return quality.key_functional_dependencies(_sources(spark, folder)["sites"], SITE_KEYS)


def composite_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of key columns of each export tested as a two-column key.

    A first pass finds the columns that are unique on their own, whose pairs
    then need no distinct count (they are the costliest).
    """
    src = _sources(spark, folder)
    stats = _union([profile.key_column_stats(df, name) for name, df in src.items()]).collect()
    parts = []
    for name, df in src.items():
        mine = [r for r in stats if r["table_name"] == name]
        parts.append(quality.composite_key_check(df, name, quality.unique_key_columns(mine)))
    return _union(parts)


def declared_pk_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the declared PK columns of the exports hold unique, set values."""
    cat = read_catalog(spark, folder)
    src = _sources(spark, folder)
    exported = spark.createDataFrame(list(DEFAULT_EXPORTS), ",".join(f"{c} string" for c in T3))
    members = catalog_views.catalog_primary_keys(cat).select(*T3, "column_name").join(exported, T3, "left_semi").collect()
    parts = []
    for t3, name in DEFAULT_EXPORTS.items():
        cols = sorted({r["column_name"] for r in members if (r[0], r[1], r[2]) == t3})
        present = [c for c in cols if c in src[name].columns]
        if present:
            parts.append(quality.declared_pk_uniqueness(src[name], name, present))
    if not parts:
        schema = "table_name string, column_name string, total_rows bigint, null_rows bigint, distinct_values bigint, duplicated_values bigint, is_unique boolean"
        return spark.createDataFrame([], schema)
    return _union(parts)


def stale_row_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog row statistics of each export against its exact row count."""
    stats = catalog_views.table_row_counts_stats(read_catalog(spark, folder))
    src = _sources(spark, folder)
    exact = _union(
        [
            df.agg(F.count(F.lit(1)).cast("bigint").alias("exact_rows")).select(
                *[F.lit(v).alias(c) for c, v in zip(T3, t3)], "exact_rows"
            )
            for t3, df in ((t3, src[name]) for t3, name in DEFAULT_EXPORTS.items())
        ]
    )
    return exact.join(stats.select(*T3, F.col("total_rows").alias("stats_rows")), T3, "left").select(
        *T3,
        "stats_rows",
        "exact_rows",
        F.when(F.col("stats_rows") != 0, F.col("exact_rows").cast("double") / F.col("stats_rows").cast("double")).alias(
            "ratio"
        ),
    )


def fk_containment(spark: SparkSession, folder: str) -> DataFrame:
    """How fully each referring column is contained in the referenced one."""
    return quality.fk_containment(DEFAULT_REFERENCES, _sources(spark, folder))


def key_value_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Value overlap of same-named key columns across the exported tables."""
    return quality.key_value_overlap(_sources(spark, folder))


def _open(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    """The named exports; one that cannot be read is logged and left out."""
    return {name: df for (name,), df in read_exports(spark, folder, {(n,): n for n in names}).items()}


def discover_export_lookups(
    spark: SparkSession, folder: str, primary_keys: dict[str, tuple[str, ...]] | None = None, find_keys: bool = False
) -> DataFrame:
    """Lookup tables, and the columns that refer to them, among exported tables alone.

    With ``find_keys`` the primary keys are worked out from the rows instead of given.
    """
    primary_keys = EXPORT_PRIMARY_KEYS if primary_keys is None else primary_keys
    if find_keys:
        found = keys.table_keys(spark, _open(spark, folder, primary_keys)).where("is_proposed")
        primary_keys = dict.fromkeys(primary_keys, ()) | {r.table_name: tuple(r.key_columns.split(",")) for r in found.collect()}
    return exports.export_lookups(exports.export_profile(spark, _open(spark, folder, primary_keys), primary_keys))


def discover_value_references(
    spark: SparkSession, folder: str, min_containment: float = 0.95, names: tuple[str, ...] = VALUE_TABLES
) -> DataFrame:
    """References between tables found from their values, whatever the columns are called."""
    return exports.value_references({n: read_table(spark, folder, n) for n in names}, min_containment)


def discover_table_keys(spark: SparkSession, folder: str, names: tuple[str, ...] = KEYED_TABLES) -> DataFrame:
    """The columns, alone or together, that identify a row of each exported table."""
    return keys.table_keys(spark, _open(spark, folder, names))


def discover_composite_references(
    spark: SparkSession, folder: str, min_containment: float = 0.75, min_coverage: float = 0.05, names: tuple[str, ...] = VALUE_TABLES
) -> DataFrame:
    """References that several columns make together, which single columns miss or get wrong."""
    return keys.composite_references({n: read_table(spark, folder, n) for n in names}, min_containment, min_coverage)


def key_growth_by_month(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """New values of each key column per month; with the ``store`` of an earlier run, only new months are read."""
    store = store or new_run_dir(spark, "key_growth_by_month")
    return _union([growth.key_growth(read_table(spark, folder, name), name, time, f"{store}/{name}") for name, time in TABLE_TIMES.items()])


def balanced_read_ranges(spark: SparkSession, folder: str, columns: dict[str, str] | None = None, n: int = 16) -> DataFrame:
    """Key ranges of similar size for a parallel read of each large table."""
    columns = RANGE_COLUMNS if columns is None else columns
    return _union([ranges.balanced_ranges(read_table(spark, folder, name), name, column, n) for name, column in columns.items()])


def orphan_fk_values(spark: SparkSession, folder: str) -> DataFrame:
    """Referring values the referenced column lacks, with their row counts."""
    return quality.orphan_fk_values(DEFAULT_REFERENCES, _sources(spark, folder))


def bill_uuid_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Bill uuids held by several bills, case folded."""
    return quality.case_insensitive_collisions(read_table(spark, folder, "bills"), "bill_uuid", "bill_id")


def monthly_key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of event time: events, trips, orders, sites and late events."""
    return quality.monthly_key_activity(read_table(spark, folder, "trip_history"))


def dedupe_trip_history(spark: SparkSession, folder: str) -> DataFrame:
    """Trip history without replayed copies; extra copies go to quarantine."""
    run = new_run_dir(spark, "dedupe_trip_history")
    deduped = write_dataset(quality.dedupe_exact(read_table(spark, folder, "trip_history")), run + "/deduplicated")
    write_dataset(quality.extra_copies(deduped), run + "/quarantine")
    return deduped


def source_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row-count check per exported and catalog table, written as JSON lines."""
    names = list(DEFAULT_EXPORTS.values()) + list(CATALOG_KEYS)
    tables = {n: read_table(spark, folder, n) for n in names}
    checks = [row_checks.RowCheck(name=n, database="fleet_ops", query=n, min_rows=1) for n in names]
    run = new_run_dir(spark, "source_row_checks")
    return row_checks.source_row_checks(spark, checks, tables, f"{run}/{run.rsplit('/', 1)[-1]}.jsonl")


# -- streaming -----------------------------------------------------------------------


def streaming_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trip history's key-column counts, kept by a streaming job."""
    run = new_run_dir(spark, "streaming_key_profile")
    schema = read_table(spark, folder, "trip_history").schema
    stream = streams.read_stream(spark, folder, "trip_history", schema)
    for q in streams.start_key_profile(stream, "trip_history", run + "/out", run + "/checkpoint"):
        streams.run_available(q)
    return streams.key_profile_result(spark, "trip_history", run + "/out")


def late_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: trip events and late arrivals, kept by a streaming job."""
    run = new_run_dir(spark, "late_history_rows")
    schema = read_table(spark, folder, "trip_history").schema
    stream = streams.read_stream(spark, folder, "trip_history", schema)
    streams.run_available(streams.start_late_rows(stream, run + "/out", run + "/checkpoint"))
    return streams.late_rows_result(spark, run + "/out")


def streaming_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist maintained from a stream of registry jobs."""
    run = new_run_dir(spark, "streaming_worklist")
    stream = streams.read_stream(spark, folder, "job_registry", REGISTRY_SCHEMA)
    streams.run_available(streams.start_worklist(stream, run + "/out", run + "/checkpoint"))
    return streams.worklist_result(spark, run + "/out")


def streaming_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of profile rows applied to an initially empty stored profile."""
    run = new_run_dir(spark, "streaming_profile_upsert")
    schema = read_table(spark, folder, "key_profile").schema
    stream = streams.read_stream(spark, folder, "key_profile", schema)
    streams.run_available(streams.start_profile_upsert(stream, run + "/key_profile", run + "/checkpoint"))
    return read_current(spark, run + "/key_profile", PROFILE_SCHEMA)

"""Physical plans keep the shapes that make the jobs scale."""

from __future__ import annotations

import pytest

from keyscope.plans import jobs

# jobs whose result is a lazily built plan over the export (no writes)
LAZY = [
    "resolve_references", "score_primary_keys", "build_worklist", "flag_primary_keys", "catalog_primary_keys",
    "composite_pk_members", "table_row_counts_stats", "tables_without_pk", "catalog_inventory",
    "registry_catalog_mismatch", "unregistered_source_tables", "ambiguous_pk_names", "unresolved_key_columns",
    "lookup_references", "table_lookup_dependencies", "inherit_table_pk_names", "inherit_table_pk_full",
    "unregistered_exact", "case_variant_registrations", "decision_conflicts", "stale_profile_rows",
    "column_distinct_counts", "key_value_top_k", "key_skew_report", "key_functional_dependencies",
    "declared_pk_uniqueness", "fk_containment", "orphan_fk_values", "bill_uuid_collisions",
    "monthly_key_activity", "approx_distinct_counts", "approx_heavy_hitters", "stale_row_stats",
    "profile_coverage", "lookup_registration_backlog", "key_value_overlap", "worklist_key_columns", "lookup_candidates",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_cartesian_or_nested_loop_joins(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_k_limits_rows_per_column_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.key_value_top_k(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_column_counts_read_only_key_columns(spark, sf001):
    plan = plan_of(jobs.column_distinct_counts(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    for line in scans:
        read = line.split("FileScan parquet [", 1)[1].split("]", 1)[0]
        assert all(c.split("#")[0].lower().endswith("id") for c in read.split(","))


def test_containment_pushes_null_filters_into_the_scan(spark, sf001):
    plan = plan_of(jobs.fk_containment(spark, sf001))
    assert "PushedFilters: [IsNotNull(" in plan

"""Column lists and Spark schemas shared by the jobs.

T3 names a table, K4 names a column of a table. The profile has one row per K4;
the lookup result adds the eight profile columns of the primary key that the
row links to (suffix ``_pk``), five scores and two labels.
"""

from __future__ import annotations

from pyspark.sql import types as T

T3 = ["database_name", "schema_name", "table_name"]
K4 = T3 + ["column_name"]
PK_POINTER = [c + "_pk" for c in K4]

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("is_pk", T.LongType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("distinct_values", T.LongType()),
        T.StructField("load_ts", T.TimestampType()),
    ]
)
PROFILE_COLUMNS = PROFILE_SCHEMA.fieldNames()
PROFILE_PK_COLUMNS = [c + "_pk" for c in PROFILE_COLUMNS]
TRACKED_COUNTS = ["is_pk", "total_rows", "distinct_values"]

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("pk_num_fk_columns", T.LongType()),
        T.StructField("pk_size_class", T.StringType()),
        T.StructField("pk_name_score", T.DoubleType()),
        T.StructField("pk_avg_fk_ratio", T.DoubleType()),
        T.StructField("pk_lookup_score", T.DoubleType()),
    ]
)
SCORE_COLUMNS = SCORE_SCHEMA.fieldNames()
LABEL_COLUMNS = ["is_lookup_flag", "lookup_class"]

ENRICHED_SCHEMA = T.StructType(
    list(PROFILE_SCHEMA.fields)
    + [T.StructField(f.name + "_pk", f.dataType) for f in PROFILE_SCHEMA.fields]
)
LOOKUP_SCHEMA = T.StructType(
    list(ENRICHED_SCHEMA.fields)
    + list(SCORE_SCHEMA.fields)
    + [
        T.StructField("is_lookup_flag", T.BooleanType()),
        T.StructField("lookup_class", T.StringType()),
    ]
)
LOOKUP_COLUMNS = LOOKUP_SCHEMA.fieldNames()

WORKLIST_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in T3])

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("table_type", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("source_config", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in K4]
    + [T.StructField("decision", T.StringType())]
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("min_rows", T.LongType()),
    ]
)
CHECK_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("database", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("rows_returned", T.LongType()),
    ]
)

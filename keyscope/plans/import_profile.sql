-- The stored profile after the latest delivered load of each key is merged; keys with conflicting counts are left out.
WITH l AS (SELECT DISTINCT * FROM @profile_loads_as_numbers@),
latest AS (
  SELECT * FROM l
  QUALIFY load_ts = max(load_ts) OVER (PARTITION BY database_name, schema_name, table_name, column_name)
),
b AS (
  SELECT * FROM latest
  QUALIFY count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name) = 1
),
j AS (
  SELECT t, b,
         t.database_name IS NULL OR (b.database_name IS NOT NULL AND b.load_ts > t.load_ts
           AND (t.is_pk, t.total_rows, t.distinct_values) IS DISTINCT FROM (b.is_pk, b.total_rows, b.distinct_values)) AS take
  FROM key_profile t FULL OUTER JOIN b
    ON t.database_name = b.database_name AND t.schema_name = b.schema_name AND t.table_name = b.table_name AND t.column_name = b.column_name
)
SELECT coalesce(t.database_name, b.database_name) AS database_name, coalesce(t.schema_name, b.schema_name) AS schema_name,
       coalesce(t.table_name, b.table_name) AS table_name, coalesce(t.column_name, b.column_name) AS column_name,
       CASE WHEN take THEN b.is_pk ELSE t.is_pk END AS is_pk, CASE WHEN take THEN b.total_rows ELSE t.total_rows END AS total_rows,
       CASE WHEN take THEN b.distinct_values ELSE t.distinct_values END AS distinct_values,
       CASE WHEN take THEN b.load_ts ELSE t.load_ts END AS load_ts
FROM j

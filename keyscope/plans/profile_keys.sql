-- The profile batch: key columns of worklist tables found in the catalog, PK flag,
-- statistics rows, exact distinct counts of the exported tables, one run timestamp.
WITH w AS @build_worklist@,
t AS (SELECT c.* FROM @cat_columns@ c
      WHERE lower(c.column_name) LIKE '%id'
        AND EXISTS (SELECT 1 FROM w WHERE w.database_name = c.database_name AND w.schema_name = c.schema_name AND w.table_name = c.table_name)),
m AS @pk_members@,
s AS @table_stats_rows@,
d AS @export_distinct_counts@
SELECT t.database_name, t.schema_name, t.table_name, t.column_name,
       (CASE WHEN EXISTS (SELECT 1 FROM m WHERE m.database_name = t.database_name AND m.object_id = t.object_id AND m.column_id = t.column_id) THEN 1 ELSE 0 END)::BIGINT AS is_pk,
       s.total_rows, d.distinct_values, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS load_ts
FROM t
LEFT JOIN s ON s.database_name = t.database_name AND s.object_id = t.object_id
LEFT JOIN d ON d.database_name = t.database_name AND d.schema_name = t.schema_name AND d.table_name = t.table_name AND d.column_name = t.column_name

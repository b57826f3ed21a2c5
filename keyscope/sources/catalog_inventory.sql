-- Per database schema: tables, columns, key columns, PK tables, composite PKs, statistics rows.
WITH t AS @cat_tables@,
c AS (SELECT DISTINCT * FROM db_columns),
m AS @pk_members@,
per AS (
  SELECT t.database_name, t.schema_name, t.object_id,
         (SELECT count(*) FROM c WHERE c.database_name = t.database_name AND c.object_id = t.object_id) AS n_columns,
         (SELECT count(*) FROM c WHERE c.database_name = t.database_name AND c.object_id = t.object_id AND lower(c.column_name) LIKE '%id') AS n_key_columns,
         EXISTS (SELECT 1 FROM (SELECT DISTINCT * FROM db_key_constraints) k WHERE k.database_name = t.database_name AND k.parent_object_id = t.object_id AND k.type = 'PK') AS has_pk,
         (SELECT count(*) FROM m WHERE m.database_name = t.database_name AND m.object_id = t.object_id) AS n_members,
         s.total_rows
  FROM t LEFT JOIN @table_stats_rows@ s ON s.database_name = t.database_name AND s.object_id = t.object_id
)
SELECT database_name, schema_name, count(*)::BIGINT AS n_tables, sum(n_columns)::BIGINT AS n_columns,
       sum(n_key_columns)::BIGINT AS n_key_columns, count(*) FILTER (WHERE has_pk)::BIGINT AS n_tables_with_pk,
       count(*) FILTER (WHERE n_members >= 2)::BIGINT AS n_composite_pk, sum(total_rows)::BIGINT AS total_rows
FROM per GROUP BY database_name, schema_name

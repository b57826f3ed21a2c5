-- Tables with no 'PK' constraint, whether they have a 'UQ' one, statistics rows.
WITH k AS (SELECT DISTINCT * FROM db_key_constraints)
SELECT t.database_name, t.schema_name, t.table_name,
       EXISTS (SELECT 1 FROM k WHERE k.database_name = t.database_name AND k.parent_object_id = t.object_id AND k.type = 'UQ') AS has_unique,
       s.total_rows
FROM @cat_tables@ t
LEFT JOIN @table_stats_rows@ s ON s.database_name = t.database_name AND s.object_id = t.object_id
WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.database_name = t.database_name AND k.parent_object_id = t.object_id AND k.type = 'PK')

-- Stored profile rows naming no catalog column exactly.
SELECT p.database_name, p.schema_name, p.table_name, p.column_name, p.load_ts
FROM key_profile p
WHERE NOT EXISTS (SELECT 1 FROM @cat_columns@ c
                  WHERE c.database_name = p.database_name AND c.schema_name = p.schema_name
                    AND c.table_name = p.table_name AND c.column_name = p.column_name)

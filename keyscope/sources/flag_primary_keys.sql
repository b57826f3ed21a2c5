-- Key-like catalog columns with is_pk 1 for members of the table's PK.
SELECT c.database_name, c.schema_name, c.table_name, c.column_name,
       (CASE WHEN EXISTS (SELECT 1 FROM @pk_members@ m
                          WHERE m.database_name = c.database_name AND m.object_id = c.object_id
                            AND m.column_id = c.column_id) THEN 1 ELSE 0 END)::BIGINT AS is_pk
FROM @cat_columns@ c
WHERE lower(c.column_name) LIKE '%id'

-- Catalog columns with their table's names, copies collapsed.
SELECT t.database_name, t.object_id, t.schema_name, t.table_name, c.column_id, c.column_name, c.type_name, c.is_nullable
FROM @cat_tables@ t JOIN (SELECT DISTINCT * FROM db_columns) c
  ON c.database_name = t.database_name AND c.object_id = t.object_id

-- Every PK member named by its column, with the key's member count.
WITH m AS @pk_members@
SELECT c.database_name, c.schema_name, c.table_name, c.column_name, m.key_ordinal::INTEGER AS key_ordinal,
       (SELECT count(*) FROM m m2 WHERE m2.database_name = m.database_name AND m2.object_id = m.object_id)::BIGINT AS n_members
FROM m JOIN @cat_columns@ c
  ON c.database_name = m.database_name AND c.object_id = m.object_id AND c.column_id = m.column_id

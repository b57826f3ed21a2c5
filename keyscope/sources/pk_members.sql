-- Members of every 'PK' constraint: table object id and column id.
SELECT k.database_name, k.parent_object_id AS object_id, i.column_id, i.key_ordinal
FROM (SELECT DISTINCT * FROM db_key_constraints) k
JOIN (SELECT DISTINCT * FROM db_index_columns) i
  ON i.database_name = k.database_name AND i.object_id = k.parent_object_id AND i.index_id = k.unique_index_id
WHERE k.type = 'PK'

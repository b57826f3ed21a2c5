-- Tables whose PK has two or more members, names in key order.
SELECT database_name, schema_name, table_name,
       list(column_name ORDER BY key_ordinal, column_name) AS pk_columns, max(n_members) AS n_members
FROM @catalog_primary_keys@
GROUP BY database_name, schema_name, table_name
HAVING max(n_members) >= 2

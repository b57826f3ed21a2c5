-- The linked key of every CANDIDATE row whose link is a PK row, once per row.
SELECT database_name_pk AS database_name, schema_name_pk AS schema_name, table_name_pk AS table_name, column_name_pk AS column_name
FROM @discover_lookups@ WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1

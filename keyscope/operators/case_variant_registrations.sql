-- Registered keys whose rows show several exact spellings of one case-folded key.
SELECT lower(database_pk) AS database_pk, lower(schema_pk) AS schema_pk, lower(table_pk) AS table_pk, lower(pk_name_id) AS pk_name_id,
       count(DISTINCT (database_pk, schema_pk, table_pk, pk_name_id))::BIGINT AS n_spellings, count(*)::BIGINT AS n_rows
FROM lookup_registrations
GROUP BY lower(database_pk), lower(schema_pk), lower(table_pk), lower(pk_name_id)
HAVING count(DISTINCT (database_pk, schema_pk, table_pk, pk_name_id)) >= 2

-- Candidates (CANDIDATE rows linked to a PK row) with no matching registration,
-- plus one row per matching registration whose decision is NULL.
WITH c AS (SELECT database_name_pk AS database_name, schema_name_pk AS schema_name,
                  table_name_pk AS table_name, column_name_pk AS column_name
           FROM @discover_lookups@ WHERE lookup_class = 'CANDIDATE' AND is_pk_pk = 1)
SELECT c.database_name, c.schema_name, c.table_name, c.column_name, NULL::VARCHAR AS decision
FROM c LEFT JOIN lookup_registrations r
  ON lower(r.database_pk) = lower(c.database_name) AND lower(r.schema_pk) = lower(c.schema_name)
 AND lower(r.table_pk) = lower(c.table_name) AND lower(r.pk_name_id) = lower(c.column_name)
WHERE r.decision IS NULL

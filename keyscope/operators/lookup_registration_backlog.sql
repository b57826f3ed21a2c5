-- Unprofiled catalog key columns naming a PK registered YES (case and padding
-- of the decision ignored; names matched lower-cased within the database).
WITH k AS (SELECT DISTINCT database_name, schema_name, table_name, column_name FROM @cat_columns@ WHERE lower(column_name) LIKE '%id'),
pending AS (SELECT * FROM k WHERE NOT EXISTS (
  SELECT 1 FROM key_profile p WHERE p.database_name = k.database_name AND p.schema_name = k.schema_name
    AND p.table_name = k.table_name AND p.column_name = k.column_name)),
yes AS (SELECT DISTINCT lower(database_pk) AS l_db, lower(pk_name_id) AS lname, schema_pk || '.' || table_pk || '.' || pk_name_id AS lookup
        FROM lookup_registrations
        WHERE upper(regexp_replace(decision, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = 'YES')
SELECT p.database_name, p.schema_name, p.table_name, p.column_name,
       list(DISTINCT y.lookup ORDER BY y.lookup) AS registered_lookups, count(DISTINCT y.lookup)::BIGINT AS n_lookups
FROM pending p JOIN yes y ON y.l_db = lower(p.database_name) AND y.lname = lower(p.column_name)
GROUP BY p.database_name, p.schema_name, p.table_name, p.column_name

-- Connected clusters of tables, direction ignored, named by their smallest table.
WITH RECURSIVE edges AS (SELECT DISTINCT database_name || '.' || schema_name || '.' || table_name AS src,
                  database_name_pk || '.' || schema_name_pk || '.' || table_name_pk AS dst
           FROM @discover_lookups@
           WHERE is_pk <> 1 AND table_name_pk IS NOT NULL
             AND database_name || '.' || schema_name || '.' || table_name <> database_name_pk || '.' || schema_name_pk || '.' || table_name_pk), nodes AS (SELECT DISTINCT database_name, schema_name, table_name, database_name || '.' || schema_name || '.' || table_name AS node FROM key_profile),
u AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
r(a, b) AS (SELECT node, node FROM nodes UNION SELECT r.a, u.b FROM r JOIN u ON u.a = r.b)
SELECT n.database_name, n.schema_name, n.table_name, min(r.b) AS component, count(DISTINCT r.b)::BIGINT AS size
FROM nodes n JOIN r ON r.a = n.node
GROUP BY n.database_name, n.schema_name, n.table_name

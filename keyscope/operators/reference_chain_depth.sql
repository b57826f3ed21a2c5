-- Longest chain of references below each table; NULL when a cycle is reachable.
WITH RECURSIVE edges AS (SELECT DISTINCT database_name || '.' || schema_name || '.' || table_name AS src,
                  database_name_pk || '.' || schema_name_pk || '.' || table_name_pk AS dst
           FROM @discover_lookups@
           WHERE is_pk <> 1 AND table_name_pk IS NOT NULL
             AND database_name || '.' || schema_name || '.' || table_name <> database_name_pk || '.' || schema_name_pk || '.' || table_name_pk), nodes AS (SELECT DISTINCT database_name, schema_name, table_name, database_name || '.' || schema_name || '.' || table_name AS node FROM key_profile),
paths(a, b, len) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT p.a, e.dst, p.len + 1 FROM paths p JOIN edges e ON e.src = p.b
  WHERE p.len < (SELECT count(*) FROM edges) + 1
),
cyclic AS (SELECT DISTINCT a AS node FROM paths WHERE a = b),
bad AS (SELECT node FROM cyclic UNION SELECT p.a FROM paths p JOIN cyclic c ON c.node = p.b)
SELECT n.database_name, n.schema_name, n.table_name,
       CASE WHEN n.node IN (SELECT node FROM bad) THEN NULL
            ELSE coalesce((SELECT max(len) FROM paths p WHERE p.a = n.node), 0) END::BIGINT AS level
FROM nodes n

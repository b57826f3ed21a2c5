-- Every pair of different tables joined by a chain of references, fewest hops.
WITH RECURSIVE edges AS (SELECT DISTINCT database_name || '.' || schema_name || '.' || table_name AS src,
                  database_name_pk || '.' || schema_name_pk || '.' || table_name_pk AS dst
           FROM @discover_lookups@
           WHERE is_pk <> 1 AND table_name_pk IS NOT NULL
             AND database_name || '.' || schema_name || '.' || table_name <> database_name_pk || '.' || schema_name_pk || '.' || table_name_pk),
reach(from_table, to_table, hops) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT r.from_table, e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.to_table
  WHERE r.hops < (SELECT count(*) FROM edges)
)
SELECT from_table, to_table, min(hops)::BIGINT AS hops FROM reach WHERE from_table <> to_table GROUP BY from_table, to_table

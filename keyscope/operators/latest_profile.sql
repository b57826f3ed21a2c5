-- One row per key of the stored profile: latest load_ts, then the larger
-- distinct_values (NULL lowest), then total_rows and is_pk.
SELECT database_name, schema_name, table_name, column_name,
       is_pk, total_rows, distinct_values, load_ts
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY database_name, schema_name, table_name, column_name
           ORDER BY load_ts DESC NULLS LAST, distinct_values DESC NULLS LAST,
                    total_rows DESC NULLS LAST, is_pk DESC NULLS LAST) AS rn
  FROM key_profile
) WHERE rn = 1

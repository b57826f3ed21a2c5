-- After each delivered load: the lookup table over the profile so far, wherever a key's link or class has changed.
WITH delivered AS (SELECT DISTINCT * FROM @profile_loads_as_numbers@ WHERE is_pk IS NOT NULL AND total_rows IS NOT NULL AND distinct_values IS NOT NULL),
settled AS (
  SELECT * FROM delivered QUALIFY count(*) OVER (PARTITION BY database_name, schema_name, table_name, column_name, load_ts) = 1
),
loads AS (SELECT DISTINCT load_ts AS loaded_at FROM delivered),
key_profile AS (
  SELECT strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f') || '|' || database_name AS database_name, schema_name, table_name, column_name,
         is_pk, total_rows, distinct_values, loaded_at AS load_ts
  FROM loads JOIN settled ON load_ts <= loaded_at
  QUALIFY row_number() OVER (PARTITION BY loaded_at, database_name, schema_name, table_name, column_name ORDER BY settled.load_ts DESC) = 1
),
found AS (
  SELECT database_name[28:] AS database_name, schema_name, table_name, column_name, load_ts AS loaded_at, lookup_class,
         database_name_pk[28:] AS database_name_pk, schema_name_pk, table_name_pk, column_name_pk
  FROM @discover_lookups@
),
steps AS (
  SELECT *, lag(lookup_class) OVER w AS previous_class,
         lag((database_name_pk, schema_name_pk, table_name_pk, column_name_pk, lookup_class)) OVER w IS DISTINCT FROM
         (database_name_pk, schema_name_pk, table_name_pk, column_name_pk, lookup_class) AS changed
  FROM found WINDOW w AS (PARTITION BY database_name, schema_name, table_name, column_name ORDER BY loaded_at)
)
SELECT * EXCLUDE (changed) FROM steps WHERE changed

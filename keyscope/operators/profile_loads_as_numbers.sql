-- Delivered profile rows under the profile's names; counts that are no whole decimal number become NULL.
SELECT source_db AS database_name, source_schema AS schema_name, source_table AS table_name, source_column AS column_name,
       try_cast(nullif(regexp_extract(is_pk, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS BIGINT) AS is_pk,
       try_cast(nullif(regexp_extract(total_rows, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS BIGINT) AS total_rows,
       try_cast(nullif(regexp_extract(distinct_values, '^\s*([+-]?[0-9]+)(\.0*)?\s*$', 1), '') AS BIGINT) AS distinct_values,
       loaded_at AS load_ts
FROM profile_loads

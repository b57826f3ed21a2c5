-- Every registry job with its three names taken from source_config and stripped.
SELECT job_id, source_type, table_type, enabled,
  regexp_replace(CASE WHEN json_valid(source_config) AND json_type(source_config, '$.database_name') = 'VARCHAR' THEN json_extract_string(source_config, '$.database_name') WHEN json_valid(source_config) AND json_type(source_config, '$.database_name') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(source_config, '$.database_name')::VARCHAR END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS database_name,
  regexp_replace(CASE WHEN json_valid(source_config) AND json_type(source_config, '$.schema_name') = 'VARCHAR' THEN json_extract_string(source_config, '$.schema_name') WHEN json_valid(source_config) AND json_type(source_config, '$.schema_name') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(source_config, '$.schema_name')::VARCHAR END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS schema_name,
  regexp_replace(CASE WHEN json_valid(source_config) AND json_type(source_config, '$.table_name') = 'VARCHAR' THEN json_extract_string(source_config, '$.table_name') WHEN json_valid(source_config) AND json_type(source_config, '$.table_name') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') THEN json_extract(source_config, '$.table_name')::VARCHAR END, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS table_name
FROM job_registry

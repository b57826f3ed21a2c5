-- Distinct tables of enabled sqlserver extraction jobs with complete names.
SELECT DISTINCT database_name, schema_name, table_name
FROM @registry_names@
WHERE source_type = 'sqlserver' AND table_type = 'extraction' AND enabled IS TRUE
  AND database_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL

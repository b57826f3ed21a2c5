-- Jobs giving no worklist row, with the first rule they fail.
SELECT job_id, reason FROM (
  SELECT job_id,
         CASE WHEN NOT coalesce(source_type = 'sqlserver' AND table_type = 'extraction', false) THEN 'other_source'
              WHEN enabled IS NOT TRUE THEN 'disabled'
              WHEN database_name IS NULL OR schema_name IS NULL OR table_name IS NULL THEN 'bad_config'
         END AS reason
  FROM @registry_names@
) WHERE reason IS NOT NULL

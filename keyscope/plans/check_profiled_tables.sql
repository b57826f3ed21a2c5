-- How many rows of each source table meet a rule's condition, and whether that many may.
-- A table that is not on the worklist is not profiled: its rules have no counts and do not pass.
WITH found AS (
  SELECT 'sites are there' AS check_name, 'geo' AS schema_name, 'sites' AS table_name, 'true' AS condition,
         count(*) AS matching_rows, count(*) AS total_rows, count(*) >= 1 AS passed
  FROM sites
  UNION ALL
  SELECT 'sites have an address', 'geo', 'sites', 'trim(address_line) = ''''',
         count(*) FILTER (trim(address_line) = ''), count(*), count(*) FILTER (trim(address_line) = '') = 0
  FROM sites
  UNION ALL
  SELECT 'trip events are there', 'trips', 'trip_history', 'true', count(*), count(*), count(*) >= 1
  FROM trip_history
  UNION ALL
  SELECT 'trip events arrive after they happen', 'trips', 'trip_history', 'ingest_ts < event_ts',
         count(*) FILTER (ingest_ts < event_ts), count(*), count(*) FILTER (ingest_ts < event_ts) = 0
  FROM trip_history
  UNION ALL
  SELECT 'bills are there', 'billing', 'bills', 'true', count(*), count(*), count(*) >= 1
  FROM bills
  UNION ALL
  SELECT 'paid bills name their payee', 'billing', 'bills', 'paid AND payee_id IS NULL',
         count(*) FILTER (paid AND payee_id IS NULL), count(*), count(*) FILTER (paid AND payee_id IS NULL) = 0
  FROM bills
)
SELECT f.check_name, 'fleet_ops' AS database_name, f.schema_name, f.table_name, f.condition,
       CASE WHEN w.table_name IS NOT NULL THEN f.matching_rows END AS matching_rows,
       CASE WHEN w.table_name IS NOT NULL THEN f.total_rows END AS total_rows,
       f.passed AND w.table_name IS NOT NULL AS passed
FROM found f
LEFT JOIN @build_worklist@ w
  ON w.database_name = 'fleet_ops' AND w.schema_name = f.schema_name AND w.table_name = f.table_name

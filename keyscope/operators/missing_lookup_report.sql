-- One alert line naming every audit row, or no row.
SELECT 'LOOKUP_CANDIDATES_MISSING_DATA: ' || string_agg(n, ', ' ORDER BY n) AS message
FROM (SELECT database_name || '.' || schema_name || '.' || table_name || '.' || column_name AS n FROM @audit_lookups@)
HAVING count(*) > 0

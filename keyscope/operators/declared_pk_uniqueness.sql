-- Declared PK columns of the exports (sites.site_id, trip_history.history_id, bills.bill_id).
SELECT 'sites' AS table_name, 'site_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE site_id IS NULL)::BIGINT AS null_rows,
  count(DISTINCT site_id)::BIGINT AS distinct_values,
  (SELECT count(*) FROM (SELECT site_id FROM sites WHERE site_id IS NOT NULL GROUP BY site_id HAVING count(*) >= 2))::BIGINT AS duplicated_values,
  count(*) FILTER (WHERE site_id IS NULL) = 0 AND count(DISTINCT site_id) = count(*) AS is_unique FROM sites
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE history_id IS NULL)::BIGINT AS null_rows,
  count(DISTINCT history_id)::BIGINT AS distinct_values,
  (SELECT count(*) FROM (SELECT history_id FROM trip_history WHERE history_id IS NOT NULL GROUP BY history_id HAVING count(*) >= 2))::BIGINT AS duplicated_values,
  count(*) FILTER (WHERE history_id IS NULL) = 0 AND count(DISTINCT history_id) = count(*) AS is_unique FROM trip_history
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE bill_id IS NULL)::BIGINT AS null_rows,
  count(DISTINCT bill_id)::BIGINT AS distinct_values,
  (SELECT count(*) FROM (SELECT bill_id FROM bills WHERE bill_id IS NOT NULL GROUP BY bill_id HAVING count(*) >= 2))::BIGINT AS duplicated_values,
  count(*) FILTER (WHERE bill_id IS NULL) = 0 AND count(DISTINCT bill_id) = count(*) AS is_unique FROM bills

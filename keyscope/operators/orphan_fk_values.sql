-- Referring values missing from the referenced column, with their rows.
SELECT 'trip_history' AS child_table, 'site_id' AS child_column, 'sites' AS parent_table, 'site_id' AS parent_column, site_id::BIGINT AS value, count(*)::BIGINT AS rows
FROM trip_history WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL) GROUP BY site_id
UNION ALL
SELECT 'bills' AS child_table, 'trip_id' AS child_column, 'trip_history' AS parent_table, 'trip_id' AS parent_column, trip_id::BIGINT AS value, count(*)::BIGINT AS rows
FROM bills WHERE trip_id IS NOT NULL AND trip_id NOT IN (SELECT trip_id FROM trip_history WHERE trip_id IS NOT NULL) GROUP BY trip_id
UNION ALL
SELECT 'bills' AS child_table, 'order_id' AS child_column, 'trip_history' AS parent_table, 'order_id' AS parent_column, order_id::BIGINT AS value, count(*)::BIGINT AS rows
FROM bills WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM trip_history WHERE order_id IS NOT NULL) GROUP BY order_id

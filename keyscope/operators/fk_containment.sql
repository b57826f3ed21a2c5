-- Containment of each referring column in the referenced column, and orphan rows.
SELECT 'trip_history' AS child_table, 'site_id' AS child_column, 'sites' AS parent_table, 'site_id' AS parent_column,
  count(DISTINCT c.site_id)::BIGINT AS child_distinct,
  count(DISTINCT c.site_id) FILTER (WHERE c.site_id IN (SELECT site_id FROM sites))::BIGINT AS matched_distinct,
  CASE WHEN count(DISTINCT c.site_id) > 0 THEN (count(DISTINCT c.site_id) FILTER (WHERE c.site_id IN (SELECT site_id FROM sites)))::DOUBLE / count(DISTINCT c.site_id) END AS containment,
  count(*) FILTER (WHERE c.site_id IS NOT NULL AND c.site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL))::BIGINT AS orphan_rows
FROM trip_history c
UNION ALL
SELECT 'bills' AS child_table, 'trip_id' AS child_column, 'trip_history' AS parent_table, 'trip_id' AS parent_column,
  count(DISTINCT c.trip_id)::BIGINT AS child_distinct,
  count(DISTINCT c.trip_id) FILTER (WHERE c.trip_id IN (SELECT trip_id FROM trip_history))::BIGINT AS matched_distinct,
  CASE WHEN count(DISTINCT c.trip_id) > 0 THEN (count(DISTINCT c.trip_id) FILTER (WHERE c.trip_id IN (SELECT trip_id FROM trip_history)))::DOUBLE / count(DISTINCT c.trip_id) END AS containment,
  count(*) FILTER (WHERE c.trip_id IS NOT NULL AND c.trip_id NOT IN (SELECT trip_id FROM trip_history WHERE trip_id IS NOT NULL))::BIGINT AS orphan_rows
FROM bills c
UNION ALL
SELECT 'bills' AS child_table, 'order_id' AS child_column, 'trip_history' AS parent_table, 'order_id' AS parent_column,
  count(DISTINCT c.order_id)::BIGINT AS child_distinct,
  count(DISTINCT c.order_id) FILTER (WHERE c.order_id IN (SELECT order_id FROM trip_history))::BIGINT AS matched_distinct,
  CASE WHEN count(DISTINCT c.order_id) > 0 THEN (count(DISTINCT c.order_id) FILTER (WHERE c.order_id IN (SELECT order_id FROM trip_history)))::DOUBLE / count(DISTINCT c.order_id) END AS containment,
  count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM trip_history WHERE order_id IS NOT NULL))::BIGINT AS orphan_rows
FROM bills c

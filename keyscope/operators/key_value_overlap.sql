-- Value overlap of same-named key columns of different exported tables.
-- Shared key names: bills/trip_history order_id, status_id, trip_id; sites/trip_history site_id.
WITH o AS (
SELECT 'bills' AS table_a, 'order_id' AS column_a, 'trip_history' AS table_b, 'order_id' AS column_b,
  (SELECT count(DISTINCT order_id) FROM bills)::BIGINT AS distinct_a, (SELECT count(DISTINCT order_id) FROM trip_history)::BIGINT AS distinct_b,
  (SELECT count(*) FROM (SELECT DISTINCT order_id::VARCHAR AS v FROM bills WHERE order_id IS NOT NULL INTERSECT SELECT DISTINCT order_id::VARCHAR FROM trip_history WHERE order_id IS NOT NULL))::BIGINT AS common
UNION ALL
SELECT 'bills' AS table_a, 'status_id' AS column_a, 'trip_history' AS table_b, 'status_id' AS column_b,
  (SELECT count(DISTINCT status_id) FROM bills)::BIGINT AS distinct_a, (SELECT count(DISTINCT status_id) FROM trip_history)::BIGINT AS distinct_b,
  (SELECT count(*) FROM (SELECT DISTINCT status_id::VARCHAR AS v FROM bills WHERE status_id IS NOT NULL INTERSECT SELECT DISTINCT status_id::VARCHAR FROM trip_history WHERE status_id IS NOT NULL))::BIGINT AS common
UNION ALL
SELECT 'bills' AS table_a, 'trip_id' AS column_a, 'trip_history' AS table_b, 'trip_id' AS column_b,
  (SELECT count(DISTINCT trip_id) FROM bills)::BIGINT AS distinct_a, (SELECT count(DISTINCT trip_id) FROM trip_history)::BIGINT AS distinct_b,
  (SELECT count(*) FROM (SELECT DISTINCT trip_id::VARCHAR AS v FROM bills WHERE trip_id IS NOT NULL INTERSECT SELECT DISTINCT trip_id::VARCHAR FROM trip_history WHERE trip_id IS NOT NULL))::BIGINT AS common
UNION ALL
SELECT 'sites' AS table_a, 'site_id' AS column_a, 'trip_history' AS table_b, 'site_id' AS column_b,
  (SELECT count(DISTINCT site_id) FROM sites)::BIGINT AS distinct_a, (SELECT count(DISTINCT site_id) FROM trip_history)::BIGINT AS distinct_b,
  (SELECT count(*) FROM (SELECT DISTINCT site_id::VARCHAR AS v FROM sites WHERE site_id IS NOT NULL INTERSECT SELECT DISTINCT site_id::VARCHAR FROM trip_history WHERE site_id IS NOT NULL))::BIGINT AS common
)
SELECT table_a, column_a, table_b, column_b, distinct_a, distinct_b, common,
       CASE WHEN distinct_a > 0 THEN common::DOUBLE / distinct_a END AS a_in_b,
       CASE WHEN distinct_b > 0 THEN common::DOUBLE / distinct_b END AS b_in_a,
       CASE WHEN distinct_a + distinct_b - common > 0 THEN common::DOUBLE / (distinct_a + distinct_b - common) END AS jaccard
FROM o

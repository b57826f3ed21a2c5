-- Key values holding at least 1% of their column's non-NULL rows.
-- Key columns of the exported tables (names ending in 'id', any case):
-- sites: site_id, city_id, state_id, zip_id, country_id, cell_id
-- trip_history: history_id, trip_id, order_id, site_id, status_id
-- bills: bill_id, bill_uuid, trip_id, payee_id, currency_id, order_id, status_id, batch_id, terms_id, paid
SELECT 'sites' AS table_name, 'site_id' AS column_name, site_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(site_id) FROM sites) AS share FROM sites WHERE site_id IS NOT NULL GROUP BY site_id
  HAVING count(*) >= 0.01 * (SELECT count(site_id) FROM sites)
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS column_name, city_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(city_id) FROM sites) AS share FROM sites WHERE city_id IS NOT NULL GROUP BY city_id
  HAVING count(*) >= 0.01 * (SELECT count(city_id) FROM sites)
UNION ALL
SELECT 'sites' AS table_name, 'state_id' AS column_name, state_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(state_id) FROM sites) AS share FROM sites WHERE state_id IS NOT NULL GROUP BY state_id
  HAVING count(*) >= 0.01 * (SELECT count(state_id) FROM sites)
UNION ALL
SELECT 'sites' AS table_name, 'zip_id' AS column_name, zip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(zip_id) FROM sites) AS share FROM sites WHERE zip_id IS NOT NULL GROUP BY zip_id
  HAVING count(*) >= 0.01 * (SELECT count(zip_id) FROM sites)
UNION ALL
SELECT 'sites' AS table_name, 'country_id' AS column_name, country_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(country_id) FROM sites) AS share FROM sites WHERE country_id IS NOT NULL GROUP BY country_id
  HAVING count(*) >= 0.01 * (SELECT count(country_id) FROM sites)
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS column_name, cell_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(cell_id) FROM sites) AS share FROM sites WHERE cell_id IS NOT NULL GROUP BY cell_id
  HAVING count(*) >= 0.01 * (SELECT count(cell_id) FROM sites)
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS column_name, history_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(history_id) FROM trip_history) AS share FROM trip_history WHERE history_id IS NOT NULL GROUP BY history_id
  HAVING count(*) >= 0.01 * (SELECT count(history_id) FROM trip_history)
UNION ALL
SELECT 'trip_history' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(trip_id) FROM trip_history) AS share FROM trip_history WHERE trip_id IS NOT NULL GROUP BY trip_id
  HAVING count(*) >= 0.01 * (SELECT count(trip_id) FROM trip_history)
UNION ALL
SELECT 'trip_history' AS table_name, 'order_id' AS column_name, order_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(order_id) FROM trip_history) AS share FROM trip_history WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING count(*) >= 0.01 * (SELECT count(order_id) FROM trip_history)
UNION ALL
SELECT 'trip_history' AS table_name, 'site_id' AS column_name, site_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(site_id) FROM trip_history) AS share FROM trip_history WHERE site_id IS NOT NULL GROUP BY site_id
  HAVING count(*) >= 0.01 * (SELECT count(site_id) FROM trip_history)
UNION ALL
SELECT 'trip_history' AS table_name, 'status_id' AS column_name, status_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(status_id) FROM trip_history) AS share FROM trip_history WHERE status_id IS NOT NULL GROUP BY status_id
  HAVING count(*) >= 0.01 * (SELECT count(status_id) FROM trip_history)
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS column_name, bill_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(bill_id) FROM bills) AS share FROM bills WHERE bill_id IS NOT NULL GROUP BY bill_id
  HAVING count(*) >= 0.01 * (SELECT count(bill_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS column_name, bill_uuid::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(bill_uuid) FROM bills) AS share FROM bills WHERE bill_uuid IS NOT NULL GROUP BY bill_uuid
  HAVING count(*) >= 0.01 * (SELECT count(bill_uuid) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(trip_id) FROM bills) AS share FROM bills WHERE trip_id IS NOT NULL GROUP BY trip_id
  HAVING count(*) >= 0.01 * (SELECT count(trip_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'payee_id' AS column_name, payee_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(payee_id) FROM bills) AS share FROM bills WHERE payee_id IS NOT NULL GROUP BY payee_id
  HAVING count(*) >= 0.01 * (SELECT count(payee_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS column_name, currency_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(currency_id) FROM bills) AS share FROM bills WHERE currency_id IS NOT NULL GROUP BY currency_id
  HAVING count(*) >= 0.01 * (SELECT count(currency_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS column_name, order_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(order_id) FROM bills) AS share FROM bills WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING count(*) >= 0.01 * (SELECT count(order_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'status_id' AS column_name, status_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(status_id) FROM bills) AS share FROM bills WHERE status_id IS NOT NULL GROUP BY status_id
  HAVING count(*) >= 0.01 * (SELECT count(status_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS column_name, batch_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(batch_id) FROM bills) AS share FROM bills WHERE batch_id IS NOT NULL GROUP BY batch_id
  HAVING count(*) >= 0.01 * (SELECT count(batch_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'terms_id' AS column_name, terms_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(terms_id) FROM bills) AS share FROM bills WHERE terms_id IS NOT NULL GROUP BY terms_id
  HAVING count(*) >= 0.01 * (SELECT count(terms_id) FROM bills)
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS column_name, paid::VARCHAR AS value, count(*)::BIGINT AS rows,
  count(*)::DOUBLE / (SELECT count(paid) FROM bills) AS share FROM bills WHERE paid IS NOT NULL GROUP BY paid
  HAVING count(*) >= 0.01 * (SELECT count(paid) FROM bills)

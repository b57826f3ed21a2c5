-- The ten most frequent values of each key column; ties by value in its own type.
-- Key columns of the exported tables (names ending in 'id', any case):
-- sites: site_id, city_id, state_id, zip_id, country_id, cell_id
-- trip_history: history_id, trip_id, order_id, site_id, status_id
-- bills: bill_id, bill_uuid, trip_id, payee_id, currency_id, order_id, status_id, batch_id, terms_id, paid
SELECT table_name, column_name, rank::BIGINT AS rank, value, rows FROM (
SELECT * FROM (SELECT 'sites' AS table_name, 'site_id' AS column_name, site_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, site_id) AS rank FROM sites WHERE site_id IS NOT NULL GROUP BY site_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'sites' AS table_name, 'city_id' AS column_name, city_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, city_id) AS rank FROM sites WHERE city_id IS NOT NULL GROUP BY city_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'sites' AS table_name, 'state_id' AS column_name, state_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, state_id) AS rank FROM sites WHERE state_id IS NOT NULL GROUP BY state_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'sites' AS table_name, 'zip_id' AS column_name, zip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, zip_id) AS rank FROM sites WHERE zip_id IS NOT NULL GROUP BY zip_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'sites' AS table_name, 'country_id' AS column_name, country_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, country_id) AS rank FROM sites WHERE country_id IS NOT NULL GROUP BY country_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'sites' AS table_name, 'cell_id' AS column_name, cell_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, cell_id) AS rank FROM sites WHERE cell_id IS NOT NULL GROUP BY cell_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'trip_history' AS table_name, 'history_id' AS column_name, history_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, history_id) AS rank FROM trip_history WHERE history_id IS NOT NULL GROUP BY history_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'trip_history' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, trip_id) AS rank FROM trip_history WHERE trip_id IS NOT NULL GROUP BY trip_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'trip_history' AS table_name, 'order_id' AS column_name, order_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, order_id) AS rank FROM trip_history WHERE order_id IS NOT NULL GROUP BY order_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'trip_history' AS table_name, 'site_id' AS column_name, site_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, site_id) AS rank FROM trip_history WHERE site_id IS NOT NULL GROUP BY site_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'trip_history' AS table_name, 'status_id' AS column_name, status_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, status_id) AS rank FROM trip_history WHERE status_id IS NOT NULL GROUP BY status_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'bill_id' AS column_name, bill_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, bill_id) AS rank FROM bills WHERE bill_id IS NOT NULL GROUP BY bill_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'bill_uuid' AS column_name, bill_uuid::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, bill_uuid) AS rank FROM bills WHERE bill_uuid IS NOT NULL GROUP BY bill_uuid) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'trip_id' AS column_name, trip_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, trip_id) AS rank FROM bills WHERE trip_id IS NOT NULL GROUP BY trip_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'payee_id' AS column_name, payee_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, payee_id) AS rank FROM bills WHERE payee_id IS NOT NULL GROUP BY payee_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'currency_id' AS column_name, currency_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, currency_id) AS rank FROM bills WHERE currency_id IS NOT NULL GROUP BY currency_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'order_id' AS column_name, order_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, order_id) AS rank FROM bills WHERE order_id IS NOT NULL GROUP BY order_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'status_id' AS column_name, status_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, status_id) AS rank FROM bills WHERE status_id IS NOT NULL GROUP BY status_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'batch_id' AS column_name, batch_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, batch_id) AS rank FROM bills WHERE batch_id IS NOT NULL GROUP BY batch_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'terms_id' AS column_name, terms_id::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, terms_id) AS rank FROM bills WHERE terms_id IS NOT NULL GROUP BY terms_id) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bills' AS table_name, 'paid' AS column_name, paid::VARCHAR AS value, count(*)::BIGINT AS rows,
  row_number() OVER (ORDER BY count(*) DESC, paid) AS rank FROM bills WHERE paid IS NOT NULL GROUP BY paid) WHERE rank <= 10
)

-- Exact row, NULL and distinct counts of every key column of the exports.
-- Key columns of the exported tables (names ending in 'id', any case):
-- sites: site_id, city_id, state_id, zip_id, country_id, cell_id
-- trip_history: history_id, trip_id, order_id, site_id, status_id
-- bills: bill_id, bill_uuid, trip_id, payee_id, currency_id, order_id, status_id, batch_id, terms_id, paid
SELECT 'sites' AS table_name, 'site_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE site_id IS NULL)::BIGINT AS null_rows, count(DISTINCT site_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE city_id IS NULL)::BIGINT AS null_rows, count(DISTINCT city_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'state_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE state_id IS NULL)::BIGINT AS null_rows, count(DISTINCT state_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'zip_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE zip_id IS NULL)::BIGINT AS null_rows, count(DISTINCT zip_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'country_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE country_id IS NULL)::BIGINT AS null_rows, count(DISTINCT country_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE cell_id IS NULL)::BIGINT AS null_rows, count(DISTINCT cell_id)::BIGINT AS distinct_values FROM sites
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE history_id IS NULL)::BIGINT AS null_rows, count(DISTINCT history_id)::BIGINT AS distinct_values FROM trip_history
UNION ALL
SELECT 'trip_history' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS null_rows, count(DISTINCT trip_id)::BIGINT AS distinct_values FROM trip_history
UNION ALL
SELECT 'trip_history' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_rows, count(DISTINCT order_id)::BIGINT AS distinct_values FROM trip_history
UNION ALL
SELECT 'trip_history' AS table_name, 'site_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE site_id IS NULL)::BIGINT AS null_rows, count(DISTINCT site_id)::BIGINT AS distinct_values FROM trip_history
UNION ALL
SELECT 'trip_history' AS table_name, 'status_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE status_id IS NULL)::BIGINT AS null_rows, count(DISTINCT status_id)::BIGINT AS distinct_values FROM trip_history
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE bill_id IS NULL)::BIGINT AS null_rows, count(DISTINCT bill_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE bill_uuid IS NULL)::BIGINT AS null_rows, count(DISTINCT bill_uuid)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'trip_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE trip_id IS NULL)::BIGINT AS null_rows, count(DISTINCT trip_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'payee_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE payee_id IS NULL)::BIGINT AS null_rows, count(DISTINCT payee_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE currency_id IS NULL)::BIGINT AS null_rows, count(DISTINCT currency_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_rows, count(DISTINCT order_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'status_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE status_id IS NULL)::BIGINT AS null_rows, count(DISTINCT status_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE batch_id IS NULL)::BIGINT AS null_rows, count(DISTINCT batch_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'terms_id' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE terms_id IS NULL)::BIGINT AS null_rows, count(DISTINCT terms_id)::BIGINT AS distinct_values FROM bills
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS column_name, count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE paid IS NULL)::BIGINT AS null_rows, count(DISTINCT paid)::BIGINT AS distinct_values FROM bills

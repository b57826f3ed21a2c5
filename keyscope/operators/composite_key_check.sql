-- Every pair of key columns of each export as a two-column key.
-- Key columns of the exported tables (names ending in 'id', any case):
-- sites: site_id, city_id, state_id, zip_id, country_id, cell_id
-- trip_history: history_id, trip_id, order_id, site_id, status_id
-- bills: bill_id, bill_uuid, trip_id, payee_id, currency_id, order_id, status_id, batch_id, terms_id, paid
SELECT 'sites' AS table_name, 'cell_id' AS col_a, 'city_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (cell_id, city_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (cell_id, city_id)) AS is_unique FROM sites WHERE cell_id IS NOT NULL AND city_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS col_a, 'country_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (cell_id, country_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (cell_id, country_id)) AS is_unique FROM sites WHERE cell_id IS NOT NULL AND country_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS col_a, 'site_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (cell_id, site_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (cell_id, site_id)) AS is_unique FROM sites WHERE cell_id IS NOT NULL AND site_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS col_a, 'state_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (cell_id, state_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (cell_id, state_id)) AS is_unique FROM sites WHERE cell_id IS NOT NULL AND state_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'cell_id' AS col_a, 'zip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (cell_id, zip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (cell_id, zip_id)) AS is_unique FROM sites WHERE cell_id IS NOT NULL AND zip_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS col_a, 'country_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (city_id, country_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (city_id, country_id)) AS is_unique FROM sites WHERE city_id IS NOT NULL AND country_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS col_a, 'site_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (city_id, site_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (city_id, site_id)) AS is_unique FROM sites WHERE city_id IS NOT NULL AND site_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS col_a, 'state_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (city_id, state_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (city_id, state_id)) AS is_unique FROM sites WHERE city_id IS NOT NULL AND state_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'city_id' AS col_a, 'zip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (city_id, zip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (city_id, zip_id)) AS is_unique FROM sites WHERE city_id IS NOT NULL AND zip_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'country_id' AS col_a, 'site_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (country_id, site_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (country_id, site_id)) AS is_unique FROM sites WHERE country_id IS NOT NULL AND site_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'country_id' AS col_a, 'state_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (country_id, state_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (country_id, state_id)) AS is_unique FROM sites WHERE country_id IS NOT NULL AND state_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'country_id' AS col_a, 'zip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (country_id, zip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (country_id, zip_id)) AS is_unique FROM sites WHERE country_id IS NOT NULL AND zip_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'site_id' AS col_a, 'state_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (site_id, state_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (site_id, state_id)) AS is_unique FROM sites WHERE site_id IS NOT NULL AND state_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'site_id' AS col_a, 'zip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (site_id, zip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (site_id, zip_id)) AS is_unique FROM sites WHERE site_id IS NOT NULL AND zip_id IS NOT NULL
UNION ALL
SELECT 'sites' AS table_name, 'state_id' AS col_a, 'zip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (state_id, zip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (state_id, zip_id)) AS is_unique FROM sites WHERE state_id IS NOT NULL AND zip_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS col_a, 'order_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (history_id, order_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (history_id, order_id)) AS is_unique FROM trip_history WHERE history_id IS NOT NULL AND order_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS col_a, 'site_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (history_id, site_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (history_id, site_id)) AS is_unique FROM trip_history WHERE history_id IS NOT NULL AND site_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (history_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (history_id, status_id)) AS is_unique FROM trip_history WHERE history_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'history_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (history_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (history_id, trip_id)) AS is_unique FROM trip_history WHERE history_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'order_id' AS col_a, 'site_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, site_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, site_id)) AS is_unique FROM trip_history WHERE order_id IS NOT NULL AND site_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'order_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, status_id)) AS is_unique FROM trip_history WHERE order_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'order_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, trip_id)) AS is_unique FROM trip_history WHERE order_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'site_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (site_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (site_id, status_id)) AS is_unique FROM trip_history WHERE site_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'site_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (site_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (site_id, trip_id)) AS is_unique FROM trip_history WHERE site_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'trip_history' AS table_name, 'status_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (status_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (status_id, trip_id)) AS is_unique FROM trip_history WHERE status_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'bill_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, bill_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, bill_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND bill_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'bill_uuid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, bill_uuid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, bill_uuid)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND bill_uuid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'currency_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, currency_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, currency_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND currency_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'order_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, order_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, order_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND order_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'paid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, paid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, paid)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, payee_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, status_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, terms_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'batch_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (batch_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (batch_id, trip_id)) AS is_unique FROM bills WHERE batch_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'bill_uuid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, bill_uuid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, bill_uuid)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND bill_uuid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'currency_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, currency_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, currency_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND currency_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'order_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, order_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, order_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND order_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'paid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, paid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, paid)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, payee_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, status_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, terms_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_id, trip_id)) AS is_unique FROM bills WHERE bill_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'currency_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, currency_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, currency_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND currency_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'order_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, order_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, order_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND order_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'paid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, paid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, paid)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, payee_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, status_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, terms_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'bill_uuid' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (bill_uuid, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (bill_uuid, trip_id)) AS is_unique FROM bills WHERE bill_uuid IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'order_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, order_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, order_id)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND order_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'paid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, paid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, paid)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, payee_id)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, status_id)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, terms_id)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'currency_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (currency_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (currency_id, trip_id)) AS is_unique FROM bills WHERE currency_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS col_a, 'paid' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, paid))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, paid)) AS is_unique FROM bills WHERE order_id IS NOT NULL AND paid IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, payee_id)) AS is_unique FROM bills WHERE order_id IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, status_id)) AS is_unique FROM bills WHERE order_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, terms_id)) AS is_unique FROM bills WHERE order_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'order_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (order_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (order_id, trip_id)) AS is_unique FROM bills WHERE order_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS col_a, 'payee_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (paid, payee_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (paid, payee_id)) AS is_unique FROM bills WHERE paid IS NOT NULL AND payee_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (paid, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (paid, status_id)) AS is_unique FROM bills WHERE paid IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (paid, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (paid, terms_id)) AS is_unique FROM bills WHERE paid IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'paid' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (paid, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (paid, trip_id)) AS is_unique FROM bills WHERE paid IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'payee_id' AS col_a, 'status_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (payee_id, status_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (payee_id, status_id)) AS is_unique FROM bills WHERE payee_id IS NOT NULL AND status_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'payee_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (payee_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (payee_id, terms_id)) AS is_unique FROM bills WHERE payee_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'payee_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (payee_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (payee_id, trip_id)) AS is_unique FROM bills WHERE payee_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'status_id' AS col_a, 'terms_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (status_id, terms_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (status_id, terms_id)) AS is_unique FROM bills WHERE status_id IS NOT NULL AND terms_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'status_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (status_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (status_id, trip_id)) AS is_unique FROM bills WHERE status_id IS NOT NULL AND trip_id IS NOT NULL
UNION ALL
SELECT 'bills' AS table_name, 'terms_id' AS col_a, 'trip_id' AS col_b, count(*)::BIGINT AS rows_considered, count(DISTINCT (terms_id, trip_id))::BIGINT AS distinct_pairs,
  count(*) > 0 AND count(*) = count(DISTINCT (terms_id, trip_id)) AS is_unique FROM bills WHERE terms_id IS NOT NULL AND trip_id IS NOT NULL

-- Per month: a table's rows, and the values of each key column that no earlier month has.
WITH cells AS (
  SELECT 'sites' AS table_name, date_trunc('month', updated_at)::DATE AS month, unnest([
    {'column_name': 'site_id', 'value': site_id::VARCHAR}, {'column_name': 'city_id', 'value': city_id::VARCHAR},
    {'column_name': 'state_id', 'value': state_id::VARCHAR}, {'column_name': 'zip_id', 'value': zip_id::VARCHAR},
    {'column_name': 'country_id', 'value': country_id::VARCHAR}, {'column_name': 'cell_id', 'value': cell_id::VARCHAR}], recursive := true)
  FROM sites
  UNION ALL
  SELECT 'trip_history', date_trunc('month', ingest_ts)::DATE, unnest([
    {'column_name': 'history_id', 'value': history_id::VARCHAR}, {'column_name': 'trip_id', 'value': trip_id::VARCHAR},
    {'column_name': 'order_id', 'value': order_id::VARCHAR}, {'column_name': 'site_id', 'value': site_id::VARCHAR},
    {'column_name': 'status_id', 'value': status_id::VARCHAR}], recursive := true)
  FROM trip_history
  UNION ALL
  SELECT 'bills', date_trunc('month', created_at)::DATE, unnest([
    {'column_name': 'bill_id', 'value': bill_id::VARCHAR}, {'column_name': 'bill_uuid', 'value': bill_uuid}, {'column_name': 'trip_id', 'value': trip_id::VARCHAR},
    {'column_name': 'payee_id', 'value': payee_id::VARCHAR}, {'column_name': 'currency_id', 'value': currency_id::VARCHAR},
    {'column_name': 'order_id', 'value': order_id::VARCHAR}, {'column_name': 'status_id', 'value': status_id::VARCHAR},
    {'column_name': 'batch_id', 'value': batch_id::VARCHAR}, {'column_name': 'terms_id', 'value': terms_id::VARCHAR}, {'column_name': 'paid', 'value': paid::VARCHAR}], recursive := true)
  FROM bills
),
months AS (
  SELECT table_name, column_name, month, count(*) AS new_rows FROM cells WHERE month IS NOT NULL GROUP BY ALL
),
firsts AS (
  SELECT table_name, column_name, month, count(*) AS new_values
  FROM (SELECT table_name, column_name, value, min(month) AS month FROM cells WHERE value IS NOT NULL AND month IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT table_name, column_name, month, new_rows, coalesce(new_values, 0) AS new_values,
       sum(new_rows) OVER to_date AS total_rows, sum(coalesce(new_values, 0)) OVER to_date AS distinct_values
FROM months LEFT JOIN firsts USING (table_name, column_name, month)
WINDOW to_date AS (PARTITION BY table_name, column_name ORDER BY month)

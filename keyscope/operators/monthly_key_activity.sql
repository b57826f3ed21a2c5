-- Per UTC month of event time: rows, distinct ids, trips, orders, sites and late rows.
SELECT date_trunc('month', timezone('UTC', event_ts))::DATE AS month, count(*)::BIGINT AS rows,
       count(DISTINCT history_id)::BIGINT AS distinct_history_ids, count(DISTINCT trip_id)::BIGINT AS distinct_trips,
       count(DISTINCT order_id)::BIGINT AS distinct_orders, count(DISTINCT site_id)::BIGINT AS distinct_sites,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000)::BIGINT AS late_rows
FROM trip_history GROUP BY 1

-- One row per distinct trip history row with its number of copies.
SELECT history_id, trip_id, order_id, site_id, status_id, event_code, event_ts, ingest_ts, note, count(*)::BIGINT AS copies
FROM trip_history GROUP BY ALL

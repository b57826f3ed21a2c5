-- Per UTC event day: rows, late rows (over an hour) and the largest delay in seconds.
SELECT timezone('UTC', event_ts)::DATE AS day, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(ingest_ts) - epoch_us(event_ts) > 3600000000)::BIGINT AS late_rows,
       max((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6) AS max_delay_seconds
FROM trip_history GROUP BY 1

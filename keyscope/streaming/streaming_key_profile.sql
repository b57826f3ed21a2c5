-- Final counts of trip history's key columns.
SELECT * FROM @column_distinct_counts@ WHERE table_name = 'trip_history'

-- Statistics row count per table from heap (0) or clustered (1) partitions.
SELECT database_name, object_id, sum(rows)::BIGINT AS total_rows, count(*)::BIGINT AS n_partitions
FROM (SELECT DISTINCT * FROM db_partitions) WHERE index_id IN (0, 1)
GROUP BY database_name, object_id

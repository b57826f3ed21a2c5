-- One check per exported and catalog table: at least one row.
SELECT 'sites' AS name, 'fleet_ops' AS database, 'sites' AS query, least(1, (SELECT count(*) FROM sites))::BIGINT AS rows_returned
UNION ALL
SELECT 'trip_history' AS name, 'fleet_ops' AS database, 'trip_history' AS query, least(1, (SELECT count(*) FROM trip_history))::BIGINT AS rows_returned
UNION ALL
SELECT 'bills' AS name, 'fleet_ops' AS database, 'bills' AS query, least(1, (SELECT count(*) FROM bills))::BIGINT AS rows_returned
UNION ALL
SELECT 'db_tables' AS name, 'fleet_ops' AS database, 'db_tables' AS query, least(1, (SELECT count(*) FROM db_tables))::BIGINT AS rows_returned
UNION ALL
SELECT 'db_columns' AS name, 'fleet_ops' AS database, 'db_columns' AS query, least(1, (SELECT count(*) FROM db_columns))::BIGINT AS rows_returned
UNION ALL
SELECT 'db_key_constraints' AS name, 'fleet_ops' AS database, 'db_key_constraints' AS query, least(1, (SELECT count(*) FROM db_key_constraints))::BIGINT AS rows_returned
UNION ALL
SELECT 'db_index_columns' AS name, 'fleet_ops' AS database, 'db_index_columns' AS query, least(1, (SELECT count(*) FROM db_index_columns))::BIGINT AS rows_returned
UNION ALL
SELECT 'db_partitions' AS name, 'fleet_ops' AS database, 'db_partitions' AS query, least(1, (SELECT count(*) FROM db_partitions))::BIGINT AS rows_returned

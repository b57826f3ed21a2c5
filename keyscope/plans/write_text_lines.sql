-- One dotted key name per stored profile row.
SELECT database_name || '.' || schema_name || '.' || table_name || '.' || column_name AS line FROM key_profile

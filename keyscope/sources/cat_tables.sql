-- Catalog tables, copies collapsed.
SELECT DISTINCT * FROM db_tables

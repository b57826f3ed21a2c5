-- Each catalogued key with a registration, and its latest decision.
WITH r AS (
  SELECT k.database_name AS database_pk, k.schema_name AS schema_pk, k.table_name AS table_pk, k.column_name AS pk_name_id, r.registered_at,
         CASE WHEN upper(trim(r.decision, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) IN ('YES', 'NO')
              THEN upper(trim(r.decision, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) END AS decision
  FROM lookup_registrations r JOIN (SELECT DISTINCT database_name, schema_name, table_name, column_name FROM @catalog_primary_keys@) k
    ON lower(r.database_pk) = lower(k.database_name) AND lower(r.schema_pk) = lower(k.schema_name)
   AND lower(r.table_pk) = lower(k.table_name) AND lower(r.pk_name_id) = lower(k.column_name)
),
t AS (
  SELECT database_pk, schema_pk, table_pk, pk_name_id, count(*) AS n_registrations,
         coalesce(max(registered_at) FILTER (decision IS NOT NULL), max(registered_at)) AS registered_at
  FROM r GROUP BY ALL
)
SELECT t.*, (SELECT CASE WHEN min(decision) = max(decision) THEN min(decision) END FROM r
             WHERE (r.database_pk, r.schema_pk, r.table_pk, r.pk_name_id, r.registered_at)
                 = (t.database_pk, t.schema_pk, t.table_pk, t.pk_name_id, t.registered_at)) AS decision
FROM t

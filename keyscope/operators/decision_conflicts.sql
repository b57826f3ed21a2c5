-- Registered keys whose rows disagree on the decision, NULL counting as a value.
SELECT database_pk, schema_pk, table_pk, pk_name_id, count(*)::BIGINT AS n_rows,
       coalesce(list(DISTINCT decision ORDER BY decision) FILTER (WHERE decision IS NOT NULL), []::VARCHAR[]) AS decisions,
       bool_or(decision IS NULL) AS has_undecided
FROM lookup_registrations
GROUP BY database_pk, schema_pk, table_pk, pk_name_id
HAVING count(DISTINCT decision) + max(CASE WHEN decision IS NULL THEN 1 ELSE 0 END) >= 2

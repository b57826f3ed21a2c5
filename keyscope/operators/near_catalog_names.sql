-- Names that the catalog lacks, with catalog entries at most three typing errors away, by comparing all pairs.
WITH entries AS (
  SELECT DISTINCT 'worklist' AS source, [database_name, schema_name, table_name] AS entry FROM db_tables
  UNION ALL
  SELECT DISTINCT 'registration', [database_name, schema_name, table_name, column_name] FROM @catalog_primary_keys@
),
written AS (
  SELECT DISTINCT 'worklist' AS source, [database_name, schema_name, table_name] AS written FROM @build_worklist@
  UNION ALL
  SELECT DISTINCT 'registration', [database_pk, schema_pk, table_pk, pk_name_id] FROM lookup_registrations
),
unknown AS (
  SELECT * FROM written w
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.source = w.source
    AND (e.entry = w.written OR w.source = 'registration' AND lower(array_to_string(e.entry, chr(10))) = lower(array_to_string(w.written, chr(10)))))
),
near AS (
  SELECT source, written, entry,
         list_sum([levenshtein(lower(written[i]), lower(entry[i])) for i in range(1, len(entry) + 1)])::BIGINT AS distance
  FROM unknown JOIN entries USING (source)
)
SELECT source, array_to_string(written, '.') AS written_name, array_to_string(entry, '.') AS catalog_name, distance,
       distance = min(distance) OVER (PARTITION BY source, written) AS is_nearest
FROM near WHERE distance <= 3

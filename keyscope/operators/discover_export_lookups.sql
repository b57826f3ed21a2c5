-- Lookup tables among the exported tables, from their own counts.
WITH p AS (
  SELECT 'customer' AS table_name, 'c_custkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT c_custkey) AS distinct_values FROM customer
  UNION ALL
  SELECT 'customer' AS table_name, 'c_nationkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT c_nationkey) AS distinct_values FROM customer
  UNION ALL
  SELECT 'supplier' AS table_name, 's_suppkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT s_suppkey) AS distinct_values FROM supplier
  UNION ALL
  SELECT 'supplier' AS table_name, 's_nationkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT s_nationkey) AS distinct_values FROM supplier
  UNION ALL
  SELECT 'part' AS table_name, 'p_partkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT p_partkey) AS distinct_values FROM part
  UNION ALL
  SELECT 'orders' AS table_name, 'o_orderkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT o_orderkey) AS distinct_values FROM orders
  UNION ALL
  SELECT 'orders' AS table_name, 'o_custkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT o_custkey) AS distinct_values FROM orders
  UNION ALL
  SELECT 'lineitem' AS table_name, 'l_orderkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT l_orderkey) AS distinct_values FROM lineitem
  UNION ALL
  SELECT 'lineitem' AS table_name, 'l_partkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT l_partkey) AS distinct_values FROM lineitem
  UNION ALL
  SELECT 'lineitem' AS table_name, 'l_suppkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT l_suppkey) AS distinct_values FROM lineitem
  UNION ALL
  SELECT 'nation' AS table_name, 'n_nationkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT n_nationkey) AS distinct_values FROM nation
  UNION ALL
  SELECT 'nation' AS table_name, 'n_regionkey' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT n_regionkey) AS distinct_values FROM nation
  UNION ALL
  SELECT 'region' AS table_name, 'r_regionkey' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT r_regionkey) AS distinct_values FROM region
  UNION ALL
  SELECT 'events' AS table_name, 'event_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT event_id) AS distinct_values FROM events
  UNION ALL
  SELECT 'events' AS table_name, 'user_id' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT user_id) AS distinct_values FROM events
  UNION ALL
  SELECT 'documents' AS table_name, 'doc_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT doc_id) AS distinct_values FROM documents
  UNION ALL
  SELECT 'embeddings' AS table_name, 'vec_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT vec_id) AS distinct_values FROM embeddings
  UNION ALL
  SELECT 'pages' AS table_name, 'page_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT page_id) AS distinct_values FROM pages
  UNION ALL
  SELECT 'labels' AS table_name, 'doc_id' AS column_name, 0 AS is_pk, count(*) AS total_rows, count(DISTINCT doc_id) AS distinct_values FROM labels
  UNION ALL
  SELECT 'conversations' AS table_name, 'conv_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT conv_id) AS distinct_values FROM conversations
  UNION ALL
  SELECT 'benchmark' AS table_name, 'item_id' AS column_name, 1 AS is_pk, count(*) AS total_rows, count(DISTINCT item_id) AS distinct_values FROM benchmark
),
named AS (SELECT *, regexp_replace(lower(column_name), '^[a-z]_', '') AS name FROM p),
one AS (SELECT name, any_value(table_name) AS t, any_value(column_name) AS c FROM named WHERE is_pk = 1 GROUP BY name HAVING count(*) = 1),
linked AS (
  SELECT named.*, CASE WHEN is_pk = 1 THEN table_name ELSE one.t END AS table_name_pk,
         CASE WHEN is_pk = 1 THEN column_name ELSE one.c END AS column_name_pk
  FROM named LEFT JOIN one ON one.name = named.name
),
e AS (
  SELECT linked.*, p.total_rows AS total_rows_pk
  FROM linked LEFT JOIN p ON p.table_name = table_name_pk AND p.column_name = column_name_pk
),
s AS (
  SELECT table_name_pk, column_name_pk, count(*) AS pk_num_fk_columns,
         avg(CASE WHEN total_rows_pk > 0 THEN least(1.0, distinct_values / total_rows_pk) END) AS pk_avg_fk_ratio
  FROM e WHERE table_name_pk IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT e.*, s.pk_num_fk_columns, s.pk_avg_fk_ratio,
         CASE WHEN total_rows_pk <= 1000 THEN 'SMALL' WHEN total_rows_pk <= 1000000 THEN 'MEDIUM' WHEN total_rows_pk IS NOT NULL THEN 'LARGE' END AS pk_size_class,
         CASE WHEN regexp_matches(e.table_name_pk, 'type|status|code|category|lookup|currency|country|region|nation') THEN 1.0::DOUBLE
              WHEN e.table_name_pk IS NOT NULL THEN 0.0::DOUBLE END AS pk_name_score
  FROM e LEFT JOIN s USING (table_name_pk, column_name_pk)
),
g AS (
  SELECT *, 0.3 * least(1.0, log10(1.0 + pk_num_fk_columns)) + 0.1 * coalesce(pk_avg_fk_ratio, 0.0) + 0.3 * pk_name_score
            + 0.3 * (CASE WHEN pk_size_class = 'SMALL' THEN 1.0 ELSE 0.0 END) AS score
  FROM f
)
SELECT table_name, column_name, is_pk::BIGINT AS is_pk, total_rows, distinct_values, table_name_pk, column_name_pk, pk_num_fk_columns,
       pk_size_class, pk_name_score, pk_avg_fk_ratio, CASE WHEN table_name_pk IS NOT NULL THEN score END AS pk_lookup_score,
       coalesce(pk_size_class <> 'LARGE' AND score >= 0.6, false) AS is_lookup_flag,
       CASE WHEN pk_size_class <> 'LARGE' AND score >= 0.75 THEN 'STRONG' WHEN pk_size_class <> 'LARGE' AND score >= 0.5 THEN 'CANDIDATE' ELSE 'OTHER' END AS lookup_class
FROM g

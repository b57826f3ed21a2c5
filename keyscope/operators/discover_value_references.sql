-- References between integer key columns found from their values alone.
WITH cells AS (
  SELECT 'sites' AS t, 'site_id' AS c, site_id::BIGINT AS v FROM sites WHERE site_id IS NOT NULL
  UNION ALL
  SELECT 'sites' AS t, 'city_id' AS c, city_id::BIGINT AS v FROM sites WHERE city_id IS NOT NULL
  UNION ALL
  SELECT 'sites' AS t, 'state_id' AS c, state_id::BIGINT AS v FROM sites WHERE state_id IS NOT NULL
  UNION ALL
  SELECT 'sites' AS t, 'zip_id' AS c, zip_id::BIGINT AS v FROM sites WHERE zip_id IS NOT NULL
  UNION ALL
  SELECT 'sites' AS t, 'country_id' AS c, country_id::BIGINT AS v FROM sites WHERE country_id IS NOT NULL
  UNION ALL
  SELECT 'sites' AS t, 'cell_id' AS c, cell_id::BIGINT AS v FROM sites WHERE cell_id IS NOT NULL
  UNION ALL
  SELECT 'trip_history' AS t, 'history_id' AS c, history_id::BIGINT AS v FROM trip_history WHERE history_id IS NOT NULL
  UNION ALL
  SELECT 'trip_history' AS t, 'trip_id' AS c, trip_id::BIGINT AS v FROM trip_history WHERE trip_id IS NOT NULL
  UNION ALL
  SELECT 'trip_history' AS t, 'order_id' AS c, order_id::BIGINT AS v FROM trip_history WHERE order_id IS NOT NULL
  UNION ALL
  SELECT 'trip_history' AS t, 'site_id' AS c, site_id::BIGINT AS v FROM trip_history WHERE site_id IS NOT NULL
  UNION ALL
  SELECT 'trip_history' AS t, 'status_id' AS c, status_id::BIGINT AS v FROM trip_history WHERE status_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'bill_id' AS c, bill_id::BIGINT AS v FROM bills WHERE bill_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'trip_id' AS c, trip_id::BIGINT AS v FROM bills WHERE trip_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'payee_id' AS c, payee_id::BIGINT AS v FROM bills WHERE payee_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'currency_id' AS c, currency_id::BIGINT AS v FROM bills WHERE currency_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'order_id' AS c, order_id::BIGINT AS v FROM bills WHERE order_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'status_id' AS c, status_id::BIGINT AS v FROM bills WHERE status_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'batch_id' AS c, batch_id::BIGINT AS v FROM bills WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT 'bills' AS t, 'terms_id' AS c, terms_id::BIGINT AS v FROM bills WHERE terms_id IS NOT NULL
  UNION ALL
  SELECT 'customer' AS t, 'c_custkey' AS c, c_custkey::BIGINT AS v FROM customer WHERE c_custkey IS NOT NULL
  UNION ALL
  SELECT 'customer' AS t, 'c_nationkey' AS c, c_nationkey::BIGINT AS v FROM customer WHERE c_nationkey IS NOT NULL
  UNION ALL
  SELECT 'supplier' AS t, 's_suppkey' AS c, s_suppkey::BIGINT AS v FROM supplier WHERE s_suppkey IS NOT NULL
  UNION ALL
  SELECT 'supplier' AS t, 's_nationkey' AS c, s_nationkey::BIGINT AS v FROM supplier WHERE s_nationkey IS NOT NULL
  UNION ALL
  SELECT 'part' AS t, 'p_partkey' AS c, p_partkey::BIGINT AS v FROM part WHERE p_partkey IS NOT NULL
  UNION ALL
  SELECT 'orders' AS t, 'o_orderkey' AS c, o_orderkey::BIGINT AS v FROM orders WHERE o_orderkey IS NOT NULL
  UNION ALL
  SELECT 'orders' AS t, 'o_custkey' AS c, o_custkey::BIGINT AS v FROM orders WHERE o_custkey IS NOT NULL
  UNION ALL
  SELECT 'lineitem' AS t, 'l_orderkey' AS c, l_orderkey::BIGINT AS v FROM lineitem WHERE l_orderkey IS NOT NULL
  UNION ALL
  SELECT 'lineitem' AS t, 'l_partkey' AS c, l_partkey::BIGINT AS v FROM lineitem WHERE l_partkey IS NOT NULL
  UNION ALL
  SELECT 'lineitem' AS t, 'l_suppkey' AS c, l_suppkey::BIGINT AS v FROM lineitem WHERE l_suppkey IS NOT NULL
  UNION ALL
  SELECT 'nation' AS t, 'n_nationkey' AS c, n_nationkey::BIGINT AS v FROM nation WHERE n_nationkey IS NOT NULL
  UNION ALL
  SELECT 'nation' AS t, 'n_regionkey' AS c, n_regionkey::BIGINT AS v FROM nation WHERE n_regionkey IS NOT NULL
  UNION ALL
  SELECT 'region' AS t, 'r_regionkey' AS c, r_regionkey::BIGINT AS v FROM region WHERE r_regionkey IS NOT NULL
),
d AS (SELECT t, c, v, count(*) AS n FROM cells GROUP BY ALL),
s AS (SELECT t, c, count(*) AS distinct_values, max(n) AS most FROM d GROUP BY ALL),
m AS (
  SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, count(*) AS matched_distinct
  FROM d a JOIN d b ON a.v = b.v AND a.t <> b.t
  GROUP BY ALL
)
SELECT m.child_table, m.child_column, m.parent_table, m.parent_column, k.distinct_values AS child_distinct, m.matched_distinct,
       m.matched_distinct / k.distinct_values AS containment, m.matched_distinct / p.distinct_values AS parent_coverage
FROM m JOIN s k ON k.t = m.child_table AND k.c = m.child_column
JOIN s p ON p.t = m.parent_table AND p.c = m.parent_column AND p.most = 1
WHERE m.matched_distinct / k.distinct_values >= 0.95

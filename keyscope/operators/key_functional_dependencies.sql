-- For each ordered pair of site keys: determinant values and those with several dependents.
SELECT 'city_id' AS determinant, 'state_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT city_id, count(DISTINCT state_id) AS nb FROM sites WHERE city_id IS NOT NULL AND state_id IS NOT NULL GROUP BY city_id)
UNION ALL
SELECT 'city_id' AS determinant, 'zip_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT city_id, count(DISTINCT zip_id) AS nb FROM sites WHERE city_id IS NOT NULL AND zip_id IS NOT NULL GROUP BY city_id)
UNION ALL
SELECT 'city_id' AS determinant, 'country_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT city_id, count(DISTINCT country_id) AS nb FROM sites WHERE city_id IS NOT NULL AND country_id IS NOT NULL GROUP BY city_id)
UNION ALL
SELECT 'state_id' AS determinant, 'city_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT state_id, count(DISTINCT city_id) AS nb FROM sites WHERE state_id IS NOT NULL AND city_id IS NOT NULL GROUP BY state_id)
UNION ALL
SELECT 'state_id' AS determinant, 'zip_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT state_id, count(DISTINCT zip_id) AS nb FROM sites WHERE state_id IS NOT NULL AND zip_id IS NOT NULL GROUP BY state_id)
UNION ALL
SELECT 'state_id' AS determinant, 'country_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT state_id, count(DISTINCT country_id) AS nb FROM sites WHERE state_id IS NOT NULL AND country_id IS NOT NULL GROUP BY state_id)
UNION ALL
SELECT 'zip_id' AS determinant, 'city_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT zip_id, count(DISTINCT city_id) AS nb FROM sites WHERE zip_id IS NOT NULL AND city_id IS NOT NULL GROUP BY zip_id)
UNION ALL
SELECT 'zip_id' AS determinant, 'state_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT zip_id, count(DISTINCT state_id) AS nb FROM sites WHERE zip_id IS NOT NULL AND state_id IS NOT NULL GROUP BY zip_id)
UNION ALL
SELECT 'zip_id' AS determinant, 'country_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT zip_id, count(DISTINCT country_id) AS nb FROM sites WHERE zip_id IS NOT NULL AND country_id IS NOT NULL GROUP BY zip_id)
UNION ALL
SELECT 'country_id' AS determinant, 'city_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT country_id, count(DISTINCT city_id) AS nb FROM sites WHERE country_id IS NOT NULL AND city_id IS NOT NULL GROUP BY country_id)
UNION ALL
SELECT 'country_id' AS determinant, 'state_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT country_id, count(DISTINCT state_id) AS nb FROM sites WHERE country_id IS NOT NULL AND state_id IS NOT NULL GROUP BY country_id)
UNION ALL
SELECT 'country_id' AS determinant, 'zip_id' AS dependent, count(*)::BIGINT AS determinant_values, count(*) FILTER (WHERE nb >= 2)::BIGINT AS violating_values, count(*) FILTER (WHERE nb >= 2) = 0 AS holds
  FROM (SELECT country_id, count(DISTINCT zip_id) AS nb FROM sites WHERE country_id IS NOT NULL AND zip_id IS NOT NULL GROUP BY country_id)

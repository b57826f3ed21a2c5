-- The non-decreasing function of the score nearest to the reviews' outcomes, at the score of every primary key.
WITH o AS (
  SELECT round(0.3 * least(1.0, log10(1.0 + num_fk_columns)) + 0.1 * coalesce(avg_fk_ratio, 0.0)
         + 0.3 * (CASE WHEN regexp_matches(lower(table_name), 'type|status|code|category|lookup|currency|country|region|nation') THEN 1.0 ELSE 0.0 END)
         + 0.3 * (CASE WHEN total_rows <= 1000 THEN 1.0 ELSE 0.0 END), 9) AS score,
         upper(trim(decision, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) AS decision
  FROM lookup_reviews
),
s AS (
  SELECT score, row_number() OVER (ORDER BY score) AS i, sum(count(*)) OVER (ORDER BY score) AS n, sum(count(*) FILTER (decision = 'YES')) OVER (ORDER BY score) AS yes
  FROM o WHERE decision IN ('YES', 'NO') GROUP BY score
),
blocks AS (
  SELECT a.i AS first, b.i AS last, (b.yes - coalesce(p.yes, 0)) / (b.n - coalesce(p.n, 0)) AS mean
  FROM s a JOIN s b ON b.i >= a.i LEFT JOIN s p ON p.i = a.i - 1
),
least AS (SELECT first, last, min(mean) OVER (PARTITION BY first ORDER BY last DESC) AS low FROM blocks),
fitted AS (SELECT s.i, any_value(s.score) AS score, max(low) AS p FROM s JOIN least ON least.last = s.i AND least.first <= s.i GROUP BY s.i),
k AS (SELECT *, round(pk_lookup_score, 9) AS score FROM @score_primary_keys@)
SELECT database_name, schema_name, table_name, column_name, pk_lookup_score,
       CASE WHEN score IS NOT NULL THEN coalesce((SELECT arg_max(p, f.score) FROM fitted f WHERE f.score <= k.score), (SELECT arg_min(p, f.score) FROM fitted f)) END AS lookup_probability
FROM k

-- Precision and recall of three score cut-offs against the reviews' decisions.
WITH r AS (
  SELECT upper(trim(decision, chr(32) || chr(9) || chr(10) || chr(13) || chr(160))) AS decision,
         total_rows <= 1000000 AND num_fk_columns >= 1 AS eligible,
         0.3 * least(1.0, log10(1.0 + num_fk_columns)) + 0.1 * coalesce(avg_fk_ratio, 0.0)
         + 0.3 * (CASE WHEN regexp_matches(lower(table_name), 'type|status|code|category|lookup|currency|country|region|nation') THEN 1.0 ELSE 0.0 END)
         + 0.3 * (CASE WHEN total_rows <= 1000 THEN 1.0 ELSE 0.0 END) AS score
  FROM lookup_reviews
),
n AS (
  SELECT c.cutoff::DOUBLE AS cutoff,
         count(*) FILTER (decision = 'YES') AS n_yes, count(*) FILTER (decision = 'NO') AS n_no,
         count(*) FILTER (decision = 'YES' AND eligible AND score >= c.cutoff) AS flagged_yes,
         count(*) FILTER (decision = 'NO' AND eligible AND score >= c.cutoff) AS flagged_no
  FROM (VALUES (0.5::DOUBLE), (0.6::DOUBLE), (0.75::DOUBLE)) c(cutoff) LEFT JOIN r ON true
  GROUP BY ALL
)
SELECT *, flagged_yes / nullif(flagged_yes + flagged_no, 0) AS precision, flagged_yes / nullif(n_yes, 0) AS recall FROM n

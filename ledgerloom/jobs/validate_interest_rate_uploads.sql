-- Violations of the rate-curve rule set per upload batch.
WITH t AS (SELECT * FROM ref_interest_rate), nulls AS (
  SELECT upload_batch_id, c.col AS column_name,
         CASE c.col WHEN 'effective_date' THEN count(*) FILTER (WHERE effective_date IS NULL)
                    WHEN 'interest_rate_code' THEN count(*) FILTER (WHERE interest_rate_code IS NULL)
                    WHEN 'term' THEN count(*) FILTER (WHERE term IS NULL)
                    WHEN 'term_mult' THEN count(*) FILTER (WHERE term_mult IS NULL)
                    ELSE count(*) FILTER (WHERE rate IS NULL) END AS n
  FROM t, (VALUES ('effective_date'), ('interest_rate_code'), ('term'), ('term_mult'), ('rate')) c(col)
  GROUP BY upload_batch_id, c.col
)
SELECT upload_batch_id, 'null_check' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, n AS violation_count, 'error' AS severity
FROM nulls WHERE n > 0
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'term', NULL, count(*), 'warning' FROM t WHERE term < 1 GROUP BY upload_batch_id
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'rate', NULL, count(*), 'warning'
FROM t WHERE rate < -1 OR rate > 10 GROUP BY upload_batch_id

-- Violations of the driver-distribution rule set per upload batch.
WITH t AS (SELECT * FROM ref_static_distribution), nulls AS (
  SELECT upload_batch_id, c.col AS column_name,
         CASE c.col WHEN 'driver_name' THEN count(*) FILTER (WHERE driver_name IS NULL)
                    WHEN 'distribution_id' THEN count(*) FILTER (WHERE distribution_id IS NULL)
                    WHEN 'target_dim' THEN count(*) FILTER (WHERE target_dim IS NULL)
                    WHEN 'ratio' THEN count(*) FILTER (WHERE ratio IS NULL)
                    ELSE count(*) FILTER (WHERE as_of_date IS NULL) END AS n
  FROM t, (VALUES ('driver_name'), ('distribution_id'), ('target_dim'), ('ratio'), ('as_of_date')) c(col)
  GROUP BY upload_batch_id, c.col
)
SELECT upload_batch_id, 'null_check' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, n AS violation_count, 'error' AS severity
FROM nulls WHERE n > 0
UNION ALL
SELECT upload_batch_id, 'ratio_sum', 'ratio', coalesce(driver_name, '') || '|' || coalesce(distribution_id, ''), count(*), 'error'
FROM t GROUP BY upload_batch_id, driver_name, distribution_id HAVING abs(sum(ratio) - 1) > 0.001
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'ratio', NULL, count(*), 'warning'
FROM t WHERE ratio < 0 OR ratio > 1 GROUP BY upload_batch_id

-- Violations of the ledger rule set per upload batch.
WITH t AS (SELECT * FROM proc_gl_data), nulls AS (
  SELECT upload_batch_id, c.col AS column_name,
         CASE c.col WHEN 'as_of_date' THEN count(*) FILTER (WHERE as_of_date IS NULL)
                    WHEN 'gl_account' THEN count(*) FILTER (WHERE gl_account IS NULL)
                    WHEN 'org_unit_id' THEN count(*) FILTER (WHERE org_unit_id IS NULL)
                    ELSE count(*) FILTER (WHERE balance IS NULL) END AS n
  FROM t, (VALUES ('as_of_date'), ('gl_account'), ('org_unit_id'), ('balance')) c(col)
  GROUP BY upload_batch_id, c.col
)
SELECT upload_batch_id, 'null_check' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, n AS violation_count, 'error' AS severity
FROM nulls WHERE n > 0
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'org_unit_id', org_unit_id, count(*), 'error'
FROM t WHERE org_unit_id IS NOT NULL AND org_unit_id NOT IN (SELECT org_unit_id FROM dim_org_unit)
GROUP BY upload_batch_id, org_unit_id
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'debit', NULL, count(*), 'warning' FROM t WHERE debit < 0 GROUP BY upload_batch_id
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'credit', NULL, count(*), 'warning' FROM t WHERE credit < 0 GROUP BY upload_batch_id

-- Violations of the customer-ratio rule set per upload batch.
WITH t AS (SELECT * FROM ref_static_allocation), nulls AS (
  SELECT upload_batch_id, c.col AS column_name,
         CASE c.col WHEN 'allocation_id' THEN count(*) FILTER (WHERE allocation_id IS NULL)
                    WHEN 'customer_id' THEN count(*) FILTER (WHERE customer_id IS NULL)
                    WHEN 'source_org_unit_id' THEN count(*) FILTER (WHERE source_org_unit_id IS NULL)
                    WHEN 'target_org_unit_id' THEN count(*) FILTER (WHERE target_org_unit_id IS NULL)
                    WHEN 'ratio' THEN count(*) FILTER (WHERE ratio IS NULL)
                    ELSE count(*) FILTER (WHERE as_of_date IS NULL) END AS n
  FROM t, (VALUES ('allocation_id'), ('customer_id'), ('source_org_unit_id'), ('target_org_unit_id'),
                  ('ratio'), ('as_of_date')) c(col)
  GROUP BY upload_batch_id, c.col
)
SELECT upload_batch_id, 'null_check' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, n AS violation_count, 'error' AS severity
FROM nulls WHERE n > 0
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'customer_id', customer_id, count(*), 'error'
FROM t WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
GROUP BY upload_batch_id, customer_id
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'source_org_unit_id', source_org_unit_id, count(*), 'error'
FROM t WHERE source_org_unit_id IS NOT NULL AND source_org_unit_id NOT IN (SELECT org_unit_id FROM dim_org_unit)
GROUP BY upload_batch_id, source_org_unit_id
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'target_org_unit_id', target_org_unit_id, count(*), 'error'
FROM t WHERE target_org_unit_id IS NOT NULL AND target_org_unit_id NOT IN (SELECT org_unit_id FROM dim_org_unit)
GROUP BY upload_batch_id, target_org_unit_id
UNION ALL
SELECT upload_batch_id, 'ratio_sum', 'ratio', coalesce(allocation_id, '') || '|' || coalesce(customer_id, ''), count(*), 'error'
FROM t GROUP BY upload_batch_id, allocation_id, customer_id HAVING abs(sum(ratio) - 1) > 0.001
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'ratio', NULL, count(*), 'warning'
FROM t WHERE ratio < 0 OR ratio > 1 GROUP BY upload_batch_id

-- Violations of the instrument rule set per upload batch.
WITH t AS (SELECT * FROM proc_inst_data), nulls AS (
  SELECT upload_batch_id, c.col AS column_name,
         CASE c.col WHEN 'as_of_date' THEN count(*) FILTER (WHERE as_of_date IS NULL)
                    WHEN 'account_id' THEN count(*) FILTER (WHERE account_id IS NULL)
                    WHEN 'customer_id' THEN count(*) FILTER (WHERE customer_id IS NULL)
                    WHEN 'product_code' THEN count(*) FILTER (WHERE product_code IS NULL)
                    WHEN 'org_unit_id' THEN count(*) FILTER (WHERE org_unit_id IS NULL)
                    ELSE count(*) FILTER (WHERE balance IS NULL) END AS n
  FROM t, (VALUES ('as_of_date'), ('account_id'), ('customer_id'), ('product_code'), ('org_unit_id'), ('balance')) c(col)
  GROUP BY upload_batch_id, c.col
)
SELECT upload_batch_id, 'null_check' AS rule, column_name, CAST(NULL AS VARCHAR) AS value, n AS violation_count, 'error' AS severity
FROM nulls WHERE n > 0
UNION ALL
SELECT upload_batch_id, 'unique_key', 'account_id', account_id, count(*), 'error'
FROM t WHERE account_id IS NOT NULL GROUP BY upload_batch_id, account_id HAVING count(*) > 1
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'customer_id', customer_id, count(*), 'error'
FROM t WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
GROUP BY upload_batch_id, customer_id
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'product_code', product_code, count(*), 'error'
FROM t WHERE product_code IS NOT NULL AND product_code NOT IN (SELECT product_code FROM dim_product)
GROUP BY upload_batch_id, product_code
UNION ALL
SELECT upload_batch_id, 'dimension_lookup', 'org_unit_id', org_unit_id, count(*), 'error'
FROM t WHERE org_unit_id IS NOT NULL AND org_unit_id NOT IN (SELECT org_unit_id FROM dim_org_unit)
GROUP BY upload_batch_id, org_unit_id
UNION ALL
SELECT upload_batch_id, 'numeric_range', 'interest_income', NULL, count(*), 'warning'
FROM t WHERE interest_income < 0 GROUP BY upload_batch_id

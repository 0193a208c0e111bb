-- Shares of the changed month-ends twice: of the rows that the last build knew, and of all.
WITH s AS (
  SELECT as_of_date, customer_id, org_unit_id, balance, loaded_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AS is_new FROM proc_inst_data
), changed AS (SELECT DISTINCT as_of_date FROM s WHERE is_new
), r AS (SELECT * FROM s WHERE balance <> 0 AND as_of_date IN (SELECT as_of_date FROM changed)
), a AS (SELECT * FROM ref_static_allocation WHERE status = 'APPROVED'
), shares AS (
  SELECT r.as_of_date, a.target_org_unit_id AS org, is_new, round(balance::DECIMAL(28,6) * ratio, 6) AS amount
  FROM r JOIN a ON a.customer_id = r.customer_id AND (a.as_of_date IS NULL OR a.as_of_date = r.as_of_date)
  UNION ALL
  SELECT as_of_date, org_unit_id, is_new, balance FROM r
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.customer_id = r.customer_id AND (a.as_of_date IS NULL OR a.as_of_date = r.as_of_date))
)
SELECT as_of_date, org AS org_unit_id, coalesce(sum(amount) FILTER (NOT is_new), 0) AS previous_balance, sum(amount) AS new_balance,
       coalesce(sum(amount) FILTER (is_new), 0) AS change
FROM shares GROUP BY 1, 2

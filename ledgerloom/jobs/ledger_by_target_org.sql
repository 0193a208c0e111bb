-- Ledger report of the balance shred of 2025-06-30 by target org.
WITH src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-06-30'
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
), lkp AS (
  SELECT customer_id AS l_cust, target_org_unit_id AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_allocation
  WHERE status = 'APPROVED' AND (as_of_date IS NULL OR as_of_date = DATE '2025-06-30')
), m AS (
  SELECT * FROM src JOIN lkp ON src.customer_id = lkp.l_cust
), e AS (
  SELECT 'DEBIT' AS entry_type, coalesce(account_id, '') AS source_account_id, coalesce(customer_id, '') AS customer_id,
         coalesce(product_code, '') AS product_code, coalesce(org_unit_id, '') AS source_org_unit_id,
         coalesce(l_target, '') AS target_org_unit_id, balance AS source_balance,
         round(balance * l_ratio, 6) AS allocated_balance, round(coalesce(interest_income, 0) * l_ratio, 6) AS allocated_income,
         l_ratio AS ratio_applied, false AS is_orphan
  FROM m
  UNION ALL
  SELECT 'CREDIT', coalesce(account_id, ''), coalesce(customer_id, ''), coalesce(product_code, ''), coalesce(org_unit_id, ''),
         coalesce(org_unit_id, ''), balance, -round(balance * l_ratio, 6), -round(coalesce(interest_income, 0) * l_ratio, 6),
         l_ratio, false
  FROM m
  UNION ALL
  SELECT 'DEBIT', coalesce(account_id, ''), coalesce(customer_id, ''), coalesce(product_code, ''), coalesce(org_unit_id, ''),
         coalesce(org_unit_id, ''), balance, balance, coalesce(interest_income, 0), 1, true
  FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_cust = src.customer_id)
)
SELECT target_org_unit_id, sum(allocated_balance) AS total_balance, sum(allocated_income) AS total_income, count(*) AS entries
FROM e GROUP BY target_org_unit_id

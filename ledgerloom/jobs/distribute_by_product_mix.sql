-- Product-mix driver distribution for 2025-09-30 (rule R-DIST).
WITH src AS (
  SELECT * FROM proc_inst_data
  WHERE as_of_date = DATE '2025-09-30'
    AND (coalesce(balance, 0) <> 0 OR coalesce(interest_income, 0) <> 0)
), lkp AS (
  SELECT product_code AS l_key, target_dim AS l_target, CAST(ratio AS DECIMAL(20,6)) AS l_ratio
  FROM ref_static_distribution
  WHERE driver_name = 'PRODUCT_MIX' AND status = 'APPROVED'
    AND (as_of_date IS NULL OR as_of_date = DATE '2025-09-30')
), m AS (
  SELECT * FROM src JOIN lkp ON src.product_code = lkp.l_key
)
SELECT as_of_date, 'DEBIT' AS entry_type, CAST(NULL AS VARCHAR) AS financial_element,
       'R-DIST' AS allocation_id, coalesce(account_id, '') AS source_account_id,
       coalesce(customer_id, '') AS customer_id, coalesce(product_code, '') AS product_code,
       coalesce(org_unit_id, '') AS source_org_unit_id, coalesce(l_target, '') AS target_org_unit_id,
       coalesce(transaction_number, '') AS transaction_number, balance AS source_balance,
       round(balance * l_ratio, 6) AS allocated_balance,
       round(coalesce(interest_income, 0) * l_ratio, 6) AS allocated_income,
       l_ratio AS ratio_applied, false AS is_orphan
FROM m
UNION ALL
SELECT as_of_date, 'CREDIT', NULL, 'R-DIST', coalesce(account_id, ''), coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''),
       coalesce(transaction_number, ''), balance, -round(balance * l_ratio, 6),
       -round(coalesce(interest_income, 0) * l_ratio, 6), l_ratio, false
FROM m
UNION ALL
SELECT as_of_date, 'DEBIT', NULL, 'R-DIST', coalesce(account_id, ''), coalesce(customer_id, ''),
       coalesce(product_code, ''), coalesce(org_unit_id, ''), coalesce(org_unit_id, ''),
       coalesce(transaction_number, ''), balance, balance, coalesce(interest_income, 0), 1, true
FROM src WHERE NOT EXISTS (SELECT 1 FROM lkp WHERE lkp.l_key = src.product_code)
